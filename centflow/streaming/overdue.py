"""Streaming monitor for orders that miss their transfer deadline.

A ledger row can arrive before its order or arbitrarily late, so state cannot be evicted with a
watermark. Instead, an order is evicted once both the order and the ledger row marking it as
transferred have arrived. The watch list therefore grows with the backlog, not the full history.
This assumes each order arrives exactly once, as it does from the source table.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.functions.times import Clock, to_timestamp_literal, utc_now
from centflow.operators.joins import union_by_name
from centflow.schemas import ORDER_ID, TIME, TableSpec, plain_fields
from centflow.sources.scratch import stage
from centflow.sources.table import WriterStep, Table
from centflow.streaming.schedule import Schedule, read_heartbeat_stream

OVERDUE_ORDERS = TableSpec(
    "overdue_orders",
    key=("order_id",),
    fields=(ORDER_ID, *plain_fields(deadline=TIME, state="string", processed_at=TIME)),
)

WATCH_LIST = TableSpec(
    "watched_orders",
    key=("order_id",),
    fields=(
        *OVERDUE_ORDERS.fields,
        *plain_fields(placed="boolean", done="boolean", parked="boolean"),
    ),
)


def watch_overdue(
    orders: DataFrame,
    ledger: DataFrame,
    location: str,
    schedule: Schedule,
    clock: Clock = utc_now,
    allowance: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Maintain a table of orders that were not transferred within ``allowance`` of ``created_at``.

    An overdue order is ``waiting`` until its transfer is seen. It then becomes ``late``, or is
    deleted if the transfer met the deadline. Deadlines are checked even when no data arrives.
    Only orders with new events or a newly expired deadline are evaluated and written.
    """
    spark = orders.sparkSession
    deadline = (F.col("created_at") + F.lit(allowance)).alias("deadline")
    order_events_df = orders.select("order_id", deadline, F.lit(True).alias("placed"))
    ledger_events_df = ledger.filter("processed IS NOT FALSE").selectExpr(
        "order_id",
        "processed_at",
        "processed IS TRUE AS done",
        "processed IS NULL AS parked",
    )

    def process_batch(batch_df: DataFrame, step: WriterStep) -> None:
        state_table = Table(spark, location, WATCH_LIST)
        if state_table.has_applied(step):
            return
        now = clock()
        staged = stage(batch_df.filter("tick IS NULL"))
        unreported_df = state_table.read().filter("state IS NULL AND NOT parked")
        expired_df = unreported_df.filter(f"deadline < {to_timestamp_literal(now)}")
        state_df = union_by_name(
            [expired_df, state_table.matching(staged.rows, staged.count)]
        )
        evaluated = stage(
            _evaluate_order_states(
                union_by_name([state_df.withColumn("held", F.lit(True)), staged.rows]),
                now,
            )
        )
        if not evaluated.count:
            return
        changed_df = evaluated.rows.filter("state IS DISTINCT FROM reported")
        Table(spark, location, OVERDUE_ORDERS).merge(
            upsert=changed_df.filter("state IS NOT NULL"),
            delete=changed_df.filter("state IS NULL"),
        )
        state_table.merge(
            upsert=evaluated.rows.filter("NOT (placed AND done)"),
            delete=evaluated.rows.filter("placed AND done AND held"),
            note=step,
            known_new="NOT held",
        )
        state_table.compact_if_outdated()

    return schedule.start(
        "overdue",
        union_by_name(
            [order_events_df, ledger_events_df, read_heartbeat_stream(spark)]
        ),
        process_batch,
    )


def _evaluate_order_states(df: DataFrame, now: datetime) -> DataFrame:
    """Aggregate to one row per order, with its current ``state`` and its last ``reported`` state."""
    flags = ("placed", "done", "parked", "held")
    orders_df = df.groupBy("order_id").agg(
        F.expr("max(deadline) AS deadline"),
        F.expr("max(if(done, processed_at, NULL)) AS processed_at"),
        F.expr("if(count(state) > 0, 'waiting', NULL) AS reported"),
        *(F.expr(f"count_if({flag}) > 0 AS {flag}") for flag in flags),
    )
    state_expr = f"""
        CASE WHEN deadline IS NULL OR deadline >= {to_timestamp_literal(now)} THEN NULL
             WHEN done THEN if(processed_at > deadline, 'late', NULL)
             WHEN NOT parked THEN 'waiting'
        END AS state
    """
    return orders_df.selectExpr("*", state_expr)
