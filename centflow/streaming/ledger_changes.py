"""Streaming consumers for the changelog of ledger edits made by operators and their scripts.

Changes are applied in ``changed_at``, then ``change_id`` order. Each job stores the changes it has
received in a table, deduplicated by ``change_id``. Late changes are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.functions.times import (
    MICROS_PER_HOUR,
    Clock,
    epoch_micros,
    instant,
    period_number,
    utc_now,
)
from centflow.operators.joins import union_by_name
from centflow.operators.probes import prefilter_by_keys
from centflow.operators.sequences import with_position_and_neighbours
from centflow.orders.hourly_runs import get_last_run_hour, run_hours, time_of
from centflow.rates.pricing import RateFeed
from centflow.schemas import (
    LEDGER_CHANGES,
    ORDER_ID,
    TIME,
    Field,
    TableSpec,
    plain_fields,
)
from centflow.sources.scratch import stage
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep, Table
from centflow.streaming.schedule import Schedule, read_heartbeat_stream

# ``run_hour`` identifies the run before which a change is applied, in hours since the Unix epoch.
SCHEDULED_CHANGES = replace(
    LEDGER_CHANGES,
    name="scheduled_ledger_changes",
    fields=(*LEDGER_CHANGES.fields, Field("run_hour", "bigint")),
)

REOPENED_ORDERS = TableSpec(
    "reopened_orders",
    key=("order_id",),
    fields=(
        ORDER_ID,
        *plain_fields(
            reopenings="bigint", reopened_at=TIME, closed_at=TIME, state="string"
        ),
    ),
)

_RUNS_PER_PASS = 12

_STATE_EXPR = """
    CASE WHEN deleted OR NOT processed THEN 'pending' WHEN processed THEN 'done' ELSE 'parked' END
    AS state
"""


@dataclass(frozen=True)
class LedgerChangeConsumer:
    """Applies a change stream to the ledger and runs a transfer after each clock hour with changes.

    Assumes the stream is ordered. An hour is complete once a change from a later hour arrives, or
    once ``complete_until`` indicates that all its changes have arrived. A change that arrives after
    its hour's run is applied before the next run.
    """

    store: OrderStore
    read_feed: Callable[[], RateFeed]
    complete_until: Clock = utc_now

    def follow(self, changes: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start consuming the change stream, delegating the hourly runs to ``run_hours``."""
        events_df = union_by_name([changes, read_heartbeat_stream(self.store.spark)])
        return schedule.start("ledger_changes", events_df, self._take)

    def _take(self, batch_df: DataFrame, _step: WriterStep) -> None:
        scheduled_table = self.store.beside_source(SCHEDULED_CHANGES)
        last_run_hour = get_last_run_hour(self.store)
        event_hour = period_number(epoch_micros("changed_at"), MICROS_PER_HOUR)
        run_hour = F.greatest(event_hour, F.lit(last_run_hour)) + 1
        staged = stage(batch_df.filter("tick IS NULL").dropDuplicates(["change_id"]))
        if staged.count:
            scheduled_table.insert_absent(
                staged.rows.withColumn("run_hour", run_hour), staged.count
            )
        pending_df = scheduled_table.read().filter(
            "true" if last_run_hour is None else f"run_hour > {last_run_hour}"
        )
        hours = pending_df.agg(F.sort_array(F.collect_set("run_hour"))).first()[0]
        if hours and time_of(hours[-1]) > self.complete_until():
            hours.pop()
        for hour_chunk in batched(hours, _RUNS_PER_PASS):
            due_df = pending_df.filter(
                F.col("run_hour").between(hour_chunk[0], hour_chunk[-1])
            )
            run_hours(self.store, self.read_feed(), due_df, hour_chunk)


def track_reopenings(
    changes: DataFrame,
    read_source: Callable[[], DataFrame],
    ledger: DataFrame,
    location: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain a table of source orders that transitioned from done or parked back to pending.

    ``ledger`` is a snapshot taken before any of the changes. Changes may arrive out of order: each
    micro-batch recomputes only the affected orders, using their full history.
    """
    spark = changes.sparkSession

    def process_batch(batch_df: DataFrame, _step: WriterStep) -> None:
        changes_table, reopened_table = (
            Table(spark, location, spec) for spec in (LEDGER_CHANGES, REOPENED_ORDERS)
        )
        staged = stage(batch_df.dropDuplicates(["change_id"]))
        changes_table.insert_absent(staged.rows, staged.count)

        def filter_affected_orders(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, staged.rows, staged.count, ["order_id"])

        updates_df = find_reopened_orders(
            *map(filter_affected_orders, (changes_table.read(), read_source(), ledger))
        )
        reopened_table.merge(upsert=updates_df)
        reopened_table.compact_if_outdated()

    return schedule.start("reopenings", changes, process_batch)


def find_reopened_orders(
    changes: DataFrame, source: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute ``REOPENED_ORDERS`` rows from deduplicated changes. Further changes never remove a row.

    ``closed_at`` is when the order next became done or parked after its last reopening.
    """
    ledger_flags_df = ledger.selectExpr("order_id", "processed", "false AS deleted")
    initial_df = (
        source.select("order_id")
        .join(ledger_flags_df, "order_id", "left")
        .fillna({"deleted": True})
    )
    states_df = union_by_name([initial_df, changes]).selectExpr(
        "order_id", "changed_at", "change_id", _STATE_EXPR
    )
    transitions_df = with_position_and_neighbours(
        states_df, ["order_id"], ["changed_at", "change_id"], before={"was": "state"}
    )
    is_reopening = "was <> 'pending' AND state = 'pending'"
    is_closing = "was = 'pending' AND state <> 'pending'"
    orders_df = transitions_df.groupBy("order_id").agg(
        F.expr(f"count_if({is_reopening}) AS reopenings"),
        F.expr(f"max(if({is_reopening}, changed_at, NULL)) AS reopened_at"),
        F.expr(f"max(if({is_closing}, changed_at, NULL)) AS closed_at"),
        F.expr("max_by(state, position) AS state"),
        F.expr("bool_or(change_id IS NULL) AS in_source"),
    )
    closed_at = F.expr("if(state = 'pending', NULL, closed_at)")
    reopened_df = orders_df.filter("in_source AND reopenings > 0").drop("in_source")
    return reopened_df.withColumn("closed_at", closed_at)


def with_overdue(
    reopened_df: DataFrame,
    now: datetime,
    max_open_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Add an ``overdue`` flag for orders open longer than ``max_open_duration``, at close or as of ``now``."""
    open_duration = F.coalesce("closed_at", instant(now)) - F.col("reopened_at")
    return reopened_df.withColumn("overdue", open_duration > F.lit(max_open_duration))
