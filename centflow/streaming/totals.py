"""Streaming jobs that maintain the small latest-rates and daily-revenue tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.functions.money import TOTAL_TYPE
from centflow.functions.times import utc_now
from centflow.rates.pricing import RateFeed
from centflow.rates.responses import (
    UNUSABLE_RESPONSES,
    get_latest_quotes,
    get_unusable_responses,
)
from centflow.reports.revenue import aggregate_revenue_by_day
from centflow.schemas import TIME, TableSpec, plain_fields
from centflow.sources.scratch import stage
from centflow.sources.table import WriterStep, Table
from centflow.streaming.schedule import Schedule

LATEST_RATES = TableSpec(
    "latest_rates",
    key=("currency",),
    fields=plain_fields(
        currency="string",
        eur_rate="double",
        response_id="bigint",
        fetched_at=TIME,
        quotes="bigint",
    ),
)

RUNNING_REVENUE = TableSpec(
    "running_revenue",
    key=("order_day", "currency"),
    fields=plain_fields(
        order_day="date",
        currency="string",
        order_count="bigint",
        unpriced="bigint",
        revenue_eur=TOTAL_TYPE,
    ),
)


def track_latest_rates(
    responses: DataFrame, location: str, schedule: Schedule
) -> list[StreamingQuery]:
    """Upsert the latest EUR quote for each currency and quarantine unusable responses.

    Quotes are ordered by fetch time, not arrival time. The state holds one row per currency.
    """
    spark = responses.sparkSession

    def upsert(spec: TableSpec, batch_df: DataFrame, _step: WriterStep) -> None:
        table = Table(spark, location, spec)
        table.merge(upsert=batch_df)
        table.compact_if_outdated()

    latest_df = get_latest_quotes(responses)
    unusable_df = get_unusable_responses(responses)
    return [
        schedule.start(
            "latest_rates", latest_df, partial(upsert, LATEST_RATES), "update"
        ),
        schedule.start(
            "unusable_rates", unusable_df, partial(upsert, UNUSABLE_RESPONSES)
        ),
    ]


def track_revenue(
    orders: DataFrame,
    read_feed: Callable[[], RateFeed],
    location: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Convert incoming orders at current rates and add them to the totals for their order date.

    Totals are stored in the table rather than Spark's state store, so each micro-batch can reload
    the rates and late orders are always accepted. The table tracks applied batches, which makes
    replays idempotent.
    """
    spark = orders.sparkSession
    key = list(RUNNING_REVENUE.key)

    def merge_batch(batch_df: DataFrame, step: WriterStep) -> None:
        table = Table(spark, location, RUNNING_REVENUE)
        if table.has_applied(step):
            return
        batch_totals = stage(
            aggregate_revenue_by_day(batch_df, read_feed().price_list(utc_now()))
        ).rows
        combined_df = (
            table.read().join(batch_totals, key, "left_semi").unionByName(batch_totals)
        )
        sums = [F.sum(name).alias(name) for name in batch_totals.drop(*key).columns]
        table.merge(upsert=combined_df.groupBy(key).agg(*sums), note=step)
        table.compact_if_outdated()

    return schedule.start("revenue", orders, merge_batch)
