"""Revenue reports in EUR. Each order is rounded to cents individually, and sums are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.money import TOTAL_TYPE, total
from centflow.functions.text import normalize_email
from centflow.functions.times import truncate_to_day, truncate_to_month
from centflow.mart.chains import MartSources
from centflow.operators.joins import salted_join
from centflow.rates.pricing import PriceList
from centflow.schemas import TableSpec, plain_fields
from centflow.sources.table import WriterStep, Table

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    key=("order_day",),
    fields=plain_fields(
        order_day="date",
        order_count="bigint",
        revenue_eur=TOTAL_TYPE,
        added_orders="bigint",
        added_eur=TOTAL_TYPE,
        last_increment="bigint",
    ),
)

_INCREMENTS_KEY = "increments"


def rollup(booked_df: DataFrame) -> DataFrame:
    """Aggregate order counts and revenue by day and currency, by day, by month and overall.

    Coarser grains are rolled up from the finest grain, so order rows are aggregated only once.
    """
    day_currency_df = booked_df.groupBy(
        truncate_to_day("order_date").alias("order_day"),
        F.col("original_currency").alias("currency"),
    ).agg(F.count("*").alias("orders"), total("amount_eur").alias("revenue"))
    grain = F.lit(["day_currency", "day", "month", "total"])[
        F.bit_count(F.grouping_id())
    ]
    with_month_df = day_currency_df.withColumn(
        "order_month", truncate_to_month("order_day")
    )
    rollup_df = with_month_df.rollup("order_month", "order_day", "currency").agg(
        grain.alias("grain"),
        F.sum("orders").alias("order_count"),
        total("revenue").alias("revenue_eur"),
    )
    return rollup_df.select("grain", *rollup_df.drop("grain").columns)


def add_to_daily_revenue(
    daily_table: Table, booked_df: DataFrame, increment_no: int
) -> bool:
    """Add newly transferred orders to the daily totals, upserting only the affected days.

    Increment numbers must increase. Returns False without writing if the increment was already
    applied.
    """
    step = WriterStep(_INCREMENTS_KEY, increment_no)
    if daily_table.has_applied(step):
        return False
    increment_df = booked_df.groupBy(
        truncate_to_day("order_date").alias("order_day")
    ).agg(F.count("*").alias("added_orders"), total("amount_eur").alias("added_eur"))
    existing_df = daily_table.read().select("order_day", "order_count", "revenue_eur")
    restated_df = increment_df.join(existing_df, "order_day", "left").selectExpr(
        *increment_df.columns,
        "coalesce(order_count, 0) + added_orders AS order_count",
        "coalesce(revenue_eur, 0) + added_eur AS revenue_eur",
        f"{increment_no}L AS last_increment",
    )
    daily_table.merge(upsert=restated_df, note=step)
    return True


def latest_restatement(daily_table: Table) -> DataFrame:
    """Return the stored daily totals with the latest increment's contribution to each day."""
    is_updated = f"last_increment = {daily_table.notes.get(_INCREMENTS_KEY, 0)}"
    return daily_table.read().selectExpr(
        "order_day",
        "order_count",
        "revenue_eur",
        f"if({is_updated}, added_orders, 0) AS added_orders",
        f"if({is_updated}, added_eur, 0) AS added_eur",
        f"""CASE WHEN NOT {is_updated} THEN 'unchanged'
                 WHEN added_orders = order_count THEN 'new'
                 ELSE 'restated'
            END AS day_state""",
    )


def revaluation(booked_df: DataFrame, prices: PriceList) -> DataFrame:
    """Revalue booked orders at current rates and report the gain by month and currency."""
    orders_df = booked_df.drop("exchange_rate", "rate_date")
    priced_df = prices.convert(orders_df, "original_amount", "original_currency")
    return priced_df.groupBy(
        truncate_to_month("order_date").alias("order_month"),
        F.col("original_currency").alias("currency"),
    ).agg(
        F.count("*").alias("order_count"),
        _count_unpriced(),
        total(F.expr("if(converted IS NULL, NULL, amount_eur)")).alias("booked_eur"),
        total("converted").alias("current_eur"),
        total(F.expr("converted - amount_eur")).alias("gain_eur"),
    )


def aggregate_revenue_by_day(orders_df: DataFrame, prices: PriceList) -> DataFrame:
    """Count source orders and sum their converted amounts by day and currency."""
    grouped = prices.convert(orders_df).groupBy(
        truncate_to_day("order_date").alias("order_day"), "currency"
    )
    return grouped.agg(
        F.count("*").alias("order_count"),
        _count_unpriced(),
        total("converted").alias("revenue_eur"),
    )


def get_top_customers(booked_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top customers by revenue, breaking ties by ascending email address.

    Spark applies the limit on ``place`` within each task before shuffling by month.
    """
    orders_df = booked_df.withColumn(
        "customer", normalize_email("customer_email")
    ).filter("customer <> ''")
    customers_df = orders_df.groupBy(
        truncate_to_month("order_date").alias("order_month"), "customer"
    ).agg(
        total("amount_eur").alias("revenue_eur"),
        F.count("*").alias("order_count"),
        F.count_distinct("original_currency").alias("currencies"),
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("revenue_eur"), "customer"
    )
    ranked_df = customers_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= top_n).select(
        "order_month", "place", "customer", "revenue_eur", "order_count", "currencies"
    )


def verified_payments(sources: MartSources, prices: PriceList) -> DataFrame:
    """Sum deduplicated, approved transactions that passed verification, by day and channel."""
    passed_df = sources.verification_rows.filter("verification_outcome = 'passed'")
    approved_df = sources.transaction_rows.filter("transaction_status = 'approved'")
    verified_df = approved_df.dropDuplicates(["transaction_id"]).join(
        passed_df.select("transaction_id").distinct(), "transaction_id"
    )
    payments_df = salted_join(
        verified_df, sources.orders(), ["order_id"], hot=sources.hot_orders
    )
    priced_df = prices.convert(payments_df, "transaction_amount", "order_currency")
    return priced_df.groupBy(
        truncate_to_day("transaction_created_at").alias("payment_day"),
        F.col("transaction_channel").alias("channel"),
    ).agg(
        F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("order_count"),
        _count_unpriced(),
        total("converted").alias("revenue_eur"),
    )


def _count_unpriced() -> Column:
    return F.expr("count_if(converted IS NULL) AS unpriced")
