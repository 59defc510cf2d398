"""Process multiple hourly transfers and the ledger changes between them in a single pass.

Ledger changes split an order's history into intervals. In each pending interval, the first
eligible run that can convert the order marks it as processed. Runs share no other state, so
backfilling many hours takes the same number of table reads and writes as a single transfer.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.times import instant, to_timestamp_literal
from centflow.operators.joins import union_by_name
from centflow.orders.ledger import IS_PENDING, apply_changes, get_latest_changes
from centflow.orders.transfer import (
    as_target_rows,
    select_pending,
    stage_batch,
    update_quarantine,
)
from centflow.rates.pricing import PriceList, RateFeed
from centflow.schemas import ORDER_COLUMNS, ORDER_ID, TIME, Field, TableSpec
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep

logger = logging.getLogger(__name__)

LEDGER_MARKINGS = TableSpec(
    "ledger_markings",
    key=("order_id", "run_at"),
    fields=(ORDER_ID, Field("run_at", TIME)),
)

_LAST_RUN_KEY = "last_hourly_run"


def time_of(hour: int) -> datetime:
    """Convert a run number, in hours since the Unix epoch, to a datetime."""
    return datetime(1970, 1, 1) + timedelta(hours=hour)


def get_last_run_hour(store: OrderStore) -> int | None:
    """Return the hour of the last run committed to the ledger."""
    return store.ledger().notes.get(_LAST_RUN_KEY)


@scratch_scope()
def run_hours(
    store: OrderStore, feed: RateFeed, changes: DataFrame, hours: Sequence[int]
) -> None:
    """For each of the ascending ``hours``, apply the changes with that ``run_hour`` and transfer.

    Each run processes the orders created by its run time, using the rates as of that time, and
    quarantines those it cannot convert. A run with no usable rate response processes no orders.
    Orders marked as processed are recorded in ``LEDGER_MARKINGS``. All ledger updates are
    committed in one final write, so an interrupted call can safely be retried.
    """
    run_times = list(map(time_of, hours))
    step = WriterStep(_LAST_RUN_KEY, hours[-1])
    run_at = F.expr(
        f"{to_timestamp_literal(time_of(0))} + run_hour * INTERVAL '1' HOUR"
    )
    latest_changes_df = stage(
        get_latest_changes(changes.withColumn("run_at", run_at), per=["run_at"])
    ).rows
    selection = select_pending(store, arrived_by=run_times[-1])
    prices = feed.price_lists(run_times, store.base)
    intervals = stage(
        _price_pending_intervals(
            selection.candidates(also=latest_changes_df), latest_changes_df, prices
        )
    )
    processed_df = intervals.rows.filter("converted IS NOT NULL")

    markings = store.beside_source(LEDGER_MARKINGS)
    watermark = time_of(markings.notes.get(_LAST_RUN_KEY, hours[0] - 1))
    markings.append(
        processed_df.filter(F.col("run_at") > instant(watermark)), note=step
    )
    timestamp_cols = dict.fromkeys(["created_at", "transferred_at"], F.col("run_at"))
    inserts_df = as_target_rows(
        processed_df.filter("is_first_mark").withColumns(timestamp_cols), store.base
    )
    inserted_count = store.target().insert_absent(inserts_df, intervals.count).count
    update_quarantine(
        selection.quarantine,
        stage_batch(intervals.rows.filter("is_last"), run_times[-1]),
    )

    checkpoint = selection.note()
    updates_df = processed_df.selectExpr(
        "order_id",
        "run_at",
        "false AS deleted",
        "true AS processed",
        "run_at AS processed_at",
    )
    all_changes_df = union_by_name(
        df.withColumn("change_id", F.lit(i))
        for i, df in enumerate((latest_changes_df, updates_df))
    )
    apply_changes(
        selection.ledger, all_changes_df.withColumn("changed_at", F.col("run_at")), step
    )
    if run_times[-1] in prices.run_times:
        selection.ledger.leave_note(checkpoint)
    logger.info(
        "%d hourly runs up to %s inserted %d orders",
        len(run_times),
        run_times[-1],
        inserted_count,
    )


def _price_pending_intervals(
    orders_df: DataFrame, changes_df: DataFrame, prices: PriceList
) -> DataFrame:
    """Return the first successful conversion per pending interval, or the last failed attempt."""
    transition = F.expr("struct(run_at, deleted OR processed IS FALSE AS is_open)")
    transitions_df = changes_df.groupBy("order_id").agg(
        F.sort_array(F.collect_list(transition)).alias("turns")
    )
    run_times = F.array(*map(instant, prices.run_times)).cast(f"array<{TIME}>")
    attempts_df = (
        orders_df.join(transitions_df, "order_id", "left")
        .filter(f"{IS_PENDING} OR turns IS NOT NULL")
        .withColumn("run_at", F.explode(run_times))
        .withColumn(
            "spell",
            F.expr("try_element_at(filter(turns, t -> t.run_at <= run_at), -1)"),
        )
        .filter(
            f"coalesce(spell.is_open, {IS_PENDING}) AND coalesce(created_at <= run_at, true)"
        )
    )
    selected_run_sql = (
        "coalesce(min(if(converted IS NULL, NULL, run_at)), max(run_at)) AS run_at"
    )
    intervals_df = (
        prices.convert(attempts_df)
        .groupBy(*ORDER_COLUMNS, "spell")
        .agg(F.expr(selected_run_sql))
    )
    order_window = Window.partitionBy("order_id")
    first_processed_at = F.min(F.when(F.isnotnull("converted"), F.col("run_at"))).over(
        order_window
    )
    return prices.convert(intervals_df.drop("spell")).withColumns(
        {
            "is_first_mark": F.col("run_at") == first_processed_at,
            "is_last": F.col("run_at") == F.max("run_at").over(order_window),
        }
    )
