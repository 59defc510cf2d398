"""Monitoring reports for the transfer: table profiles, rate previews, backlog and latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.money import total
from centflow.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_day,
    epoch_micros,
    instant,
    period_number,
)
from centflow.operators.joins import union_by_name
from centflow.orders.ledger import IS_PENDING, pending, with_ledger_state
from centflow.rates.catalog import get_latest_catalog
from centflow.rates.pricing import PriceList, RateFeed
from centflow.rates.responses import get_latest_quotes
from centflow.sources.literals import create_literal_df
from centflow.sources.table import Table

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def describe_table(table: Table) -> DataFrame:
    """Return one row per table column with its definition, row count and non-null count."""
    df = table.read()
    column_types = dict(df.dtypes)
    profile_exprs = [f"""struct(
            '{table.spec.name}' AS table_name,
            '{field.name}' AS column_name,
            {position} AS column_no,
            '{column_types[field.name]}' AS data_type,
            {field.required} AS is_required,
            nullif('{field.default or ""}', '') AS default_rule,
            count(*) AS row_count,
            count({field.name}) AS filled_count
        )""" for position, field in enumerate(table.spec.fields, start=1)]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").select(
        F.inline("columns")
    )


def preview_rates(
    source_df: DataFrame,
    ledger_df: DataFrame,
    catalog_responses_df: DataFrame,
    prices: PriceList,
) -> DataFrame:
    """Return the applicable exchange rate and pending order count for each known currency."""
    orders_df = with_ledger_state(source_df.select("order_id", "currency"), ledger_df)
    counts_df = orders_df.groupBy("currency").agg(
        F.expr(f"count_if({IS_PENDING}) AS pending_orders")
    )
    catalog_df = get_latest_catalog(catalog_responses_df)
    listed_df = catalog_df.selectExpr("explode(codes) AS currency", "true AS listed")
    zero_rate_df = create_literal_df(
        source_df.sparkSession, zip(prices.quoted_as_zero), "currency string"
    )
    return (
        union_by_name([prices.rates, listed_df, zero_rate_df, counts_df])
        .groupBy("currency")
        .agg(
            F.expr("count(listed) > 0 AS in_catalog"),
            F.expr("coalesce(max(rate_source), 'no_rate') AS rate_source"),
            F.expr("max(nullif(rate, 0)) AS rate"),
            F.expr("max(if(rate <> 0, rate_date, NULL)) AS rate_date"),
            F.expr("coalesce(sum(pending_orders), 0) AS pending_orders"),
        )
    )


def preview_transfer_counts(
    source_df: DataFrame, ledger_df: DataFrame, target_df: DataFrame, prices: PriceList
) -> DataFrame:
    """Count the orders a transfer would ``insert``, ``skip`` or ``reject``, by pricing status."""
    booked_df = target_df.selectExpr("order_id", "true AS booked")
    orders_df = prices.convert(
        pending(source_df, ledger_df).join(booked_df, "order_id", "left")
    )
    action_expr = "CASE WHEN converted IS NULL THEN 'reject' WHEN booked THEN 'skip' ELSE 'insert' END"
    return orders_df.groupBy(F.expr(action_expr).alias("action"), "status").agg(
        F.count("*").alias("order_count"),
        total("converted").alias("amount_eur"),
        F.min("order_date").alias("oldest_order_date"),
    )


def fallback_health(feed: RateFeed, target_df: DataFrame) -> DataFrame:
    """Return each fallback rate's relative ``drift`` from the latest quote, with booked totals."""
    booked_df = feed.booked_at_fallback(target_df).withColumnRenamed(
        "original_currency", "currency"
    )
    usage_df = (
        union_by_name([feed.fallback, booked_df])
        .groupBy("currency")
        .agg(
            F.max("rate").alias("fallback_rate"),
            F.count("order_id").alias("booked_orders"),
            total("amount_eur").alias("booked_eur"),
        )
    )
    return usage_df.join(
        get_latest_quotes(feed.responses), "currency", "left"
    ).selectExpr(
        "currency",
        "fallback_rate",
        "eur_rate AS latest_rate",
        "fetched_at AS quoted_at",
        "try_divide(fallback_rate, eur_rate) - 1 AS drift",
        "booked_orders",
        "booked_eur",
    )


def hourly_backlog(
    source_df: DataFrame, ledger_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count arrived, processed and pending orders for each hour from ``start`` up to ``end``.

    Parked orders and orders with a null arrival or transfer timestamp are excluded.
    """
    num_hours = (end - start) // timedelta(hours=1)
    orders_df = with_ledger_state(
        source_df.select("order_id", "created_at").dropna(), ledger_df
    ).filter(f"{IS_PENDING} OR (ledger_state = 'true' AND processed_at IS NOT NULL)")
    cleared_at_expr = (
        "if(ledger_state = 'true', greatest(processed_at, created_at), NULL)"
    )
    events_df = orders_df.selectExpr(
        f"stack(2, created_at, 1, 0, {cleared_at_expr}, 0, 1) AS (time, arrived, cleared)"
    ).withColumn("start", instant(start))
    hour = period_number(epoch_micros("time") - epoch_micros("start"), MICROS_PER_HOUR)
    # Bucket all events before the first hour into hour -1 to get the initial backlog.
    bucketed_df = events_df.filter(hour < num_hours).select(
        F.greatest(hour, F.lit(-1)), "arrived", "cleared"
    )
    hours_df = source_df.sparkSession.range(num_hours)
    zero_counts_df = hours_df.selectExpr("id AS hour", "0 AS arrived", "0 AS cleared")
    counts_df = (
        zero_counts_df.union(bucketed_df)
        .groupBy("hour")
        .agg(F.sum("arrived").alias("arrived"), F.sum("cleared").alias("cleared"))
    )
    # The unpartitioned window holds only one row per report hour, regardless of order volume.
    backlog = F.sum(F.col("arrived") - F.col("cleared")).over(Window.orderBy("hour"))
    hour_start = instant(start) + F.expr("hour * INTERVAL '1' HOUR")
    report_df = counts_df.withColumn("waiting", backlog).filter("hour >= 0")
    return report_df.select(
        hour_start.alias("hour_start"), "arrived", "cleared", "waiting"
    )


def delay_quantiles(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return approximate delay quantiles and the exact maximum, in seconds, per arrival day.

    The ``arrival`` stage measures order placement to ingestion, and ``transfer`` measures ingestion
    to loading into the target.
    """

    def compute_delays(
        df: DataFrame, stage: str, start_col: str, end_col: str
    ) -> DataFrame:
        delay_seconds = (
            epoch_micros(end_col) - epoch_micros(start_col)
        ) / MICROS_PER_SECOND
        non_null_df = df.dropna(subset=[start_col, end_col])
        return non_null_df.select(
            F.lit(stage), truncate_to_day("created_at"), delay_seconds
        )

    transferred_df = source_df.join(
        target_df.select("order_id", "transferred_at"), "order_id"
    )
    delays_df = compute_delays(source_df, "arrival", "order_date", "created_at").union(
        compute_delays(transferred_df, "transfer", "created_at", "transferred_at")
    )
    grouped = delays_df.toDF("stage", "created_day", "seconds").groupBy(
        "stage", "created_day"
    )
    quantiles = F.percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return grouped.agg(
        F.count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("seconds").alias("max_seconds"),
    )
