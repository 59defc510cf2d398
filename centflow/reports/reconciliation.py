"""Reconcile the source, ledger and target tables, and validate currency conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.money import total
from centflow.functions.times import truncate_to_day
from centflow.operators.joins import lookup_join, union_by_name
from centflow.rates.history import price_at_order_date
from centflow.rates.pricing import RateFeed, with_rate_representations

_DISCREPANCY_RULES = {
    "stray_ledger": "placed IS NULL AND mark IS NOT NULL",
    "stray_target": "placed IS NULL AND booked IS NOT NULL",
    "lost": "placed IS NOT NULL AND mark.processed AND booked IS NULL",
    "unmarked": "isnotnull(placed) AND isnotnull(booked) AND (mark IS NULL OR NOT mark.processed)",
    "parked": "placed IS NOT NULL AND mark IS NOT NULL AND mark.processed IS NULL",
    "email_differs": "placed.customer_email <> booked.customer_email",
    "date_differs": "placed.order_date <> booked.order_date",
    "amount_differs": "placed.amount <> booked.original_amount",
    "currency_differs": "placed.currency <> booked.original_currency",
}


def find_discrepancies(
    source_df: DataFrame, ledger_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return one row per order ID and discrepancy type across the three tables.

    The tables are unioned and grouped because two full outer joins would shuffle some rows twice.
    IDs are unique within each table, so partial aggregation before the shuffle would not help.
    """
    shared_cols = "customer_email, order_date"
    projections = (
        source_df.selectExpr(
            "order_id", f"struct({shared_cols}, amount, currency) AS placed"
        ),
        ledger_df.selectExpr("order_id", "struct(processed) AS mark"),
        target_df.selectExpr(
            "order_id",
            f"struct({shared_cols}, original_amount, original_currency) AS booked",
        ),
    )
    grouped = union_by_name(projections).repartition("order_id").groupBy("order_id")
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in ("placed", "mark", "booked")
    ]
    return _evaluate_rules(grouped.agg(*agg_exprs), _DISCREPANCY_RULES)


def control_totals(
    source_df: DataFrame, ledger_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Compare counts and sums of processed source orders with the target, by day and currency."""
    processed_df = source_df.join(
        ledger_df.filter("processed"), "order_id", "left_semi"
    )
    expected_df = processed_df.selectExpr("order_date", "currency", "amount AS sent")
    actual_df = target_df.selectExpr(
        "order_date", "original_currency AS currency", "original_amount AS held"
    )
    totals_df = (
        union_by_name([expected_df, actual_df])
        .groupBy(truncate_to_day("order_date").alias("order_day"), "currency")
        .agg(
            F.count("sent").alias("source_count"),
            F.count("held").alias("target_count"),
            total("sent").alias("source_amount"),
            total("held").alias("target_amount"),
        )
    )
    balanced_expr = (
        "source_count = target_count AND source_amount = target_amount AS balanced"
    )
    return totals_df.selectExpr("*", balanced_expr)


def find_conversion_errors(
    target_df: DataFrame, fallback_rates_df: DataFrame
) -> DataFrame:
    """Find target rows with a ``bad_rate``, ``wrong_amount`` or ``wrong_rate_date``.

    The stored rate has six decimal places, so the amount check allows a rounding tolerance of
    0.0000005 on the rate and half a cent on the booked amount. The bounds use multiplication
    instead of division to stay exact. A rate date is wrong if it matches a fallback date but the
    rate differs from the fallback rate.
    ``fallback_rates_df`` is the output of ``RateFeed.fallback_rates``.
    """
    rate_count = fallback_rates_df.count()
    rates_df = with_rate_representations(fallback_rates_df).selectExpr(
        "currency AS original_currency", "exchange_rate AS fallback_rate"
    )
    dates_df = fallback_rates_df.selectExpr(
        "rate_date", "true AS fallback_date"
    ).distinct()
    joined_df = lookup_join(
        target_df, rates_df, rate_count, ["original_currency"], "left"
    )
    joined_df = lookup_join(joined_df, dates_df, rate_count, ["rate_date"], "left")
    joined_df = joined_df.selectExpr(
        "*", "if(original_amount < 0, -amount_eur, amount_eur) AS booked"
    )
    rules = {
        "bad_rate": "exchange_rate <= 0",
        "wrong_amount": """
            exchange_rate > 0 AND abs(original_amount) NOT BETWEEN
                (booked - 0.005) * (exchange_rate - 0.0000005) AND
                (booked + 0.005) * (exchange_rate + 0.0000005)
        """,
        "wrong_rate_date": """
            exchange_rate > 0 AND fallback_date AND exchange_rate IS DISTINCT FROM fallback_rate
        """,
    }
    return _evaluate_rules(joined_df, rules)


def timing_differences(
    source_df: DataFrame, target_df: DataFrame, feed: RateFeed
) -> DataFrame:
    """Return each order's value as of its order date, and the booked amount minus that value."""
    priced_df = price_at_order_date(
        source_df.select("order_id", "order_date", "amount", "currency"), feed
    )
    joined_df = priced_df.join(
        target_df.selectExpr("order_id", "amount_eur AS booked"), "order_id", "left"
    )
    return joined_df.selectExpr(
        *priced_df.columns, "booked - amount_eur AS booked_difference"
    )


def _evaluate_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Evaluate named SQL conditions and return one row per order and matching rule."""
    rule_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    findings_df = df.selectExpr("order_id", f"explode(array({rule_exprs})) AS finding")
    return findings_df.filter("finding IS NOT NULL")
