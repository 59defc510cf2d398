"""Run the streaming jobs by replaying a snapshot in increments, restarting after each one."""

from datetime import datetime, timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.functions.money import total
from centflow.functions.times import epoch_micros
from centflow.operators.joins import union_by_name
from centflow.orders.generation import OrderGenerator
from centflow.orders.hourly_runs import LEDGER_MARKINGS
from centflow.orders.ledger import with_ledger_state
from centflow.plans.snapshot import (
    INPUT_SCHEMAS,
    MART_SOURCE_TABLES,
    RUN_TIME,
    Snapshot,
)
from centflow.sources.table import Table
from centflow.streaming import ledger_changes, orders, overdue, purchases, totals
from centflow.streaming.replay import Replay, run_replays
from centflow.streaming.schedule import Schedule

# Ratio of the source row count to the generated batch size.
_SOURCE_ORDERS_PER_GENERATED = 400


def stream_generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a batch of synthetic orders per valid catalog response and return all of them."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.new_table(orders.GENERATED_ORDERS)
    generator = _build_generator(snapshot)
    catalog_replay = _build_replay(snapshot, "currency_responses", F.col("response_id"))
    start_job = partial(
        orders.generate_per_poll, table, catalog_replay.stream, generator
    )
    run_replays(
        [catalog_replay], start_job, _run_to_completion_schedule(table.location)
    )
    return table.reopened().read()


def stream_transfer_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer source orders as they arrive and return the rows inserted into the target."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    initial_version = store.target().version
    transfers = orders.RecurringTransfer(
        store, partial(snapshot.rate_feed, now), clock=lambda: now
    )
    orders_replay = _build_replay(snapshot, "source_orders", epoch_micros("created_at"))
    start_job = partial(transfers.follow, orders_replay.stream)
    run_replays(
        [orders_replay], start_job, _run_to_completion_schedule(store.source_location)
    )
    return store.target().written_since(initial_version)


def run_schedules_together(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run generation and transfer concurrently, then count orders by origin and final state."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    generator = _build_generator(snapshot)
    initial_source = store.source()
    transfers = orders.RecurringTransfer(
        store, partial(snapshot.rate_feed, now), clock=lambda: now
    )
    catalog_replay = _build_replay(
        snapshot, "currency_responses", F.col("response_id"), increments=2
    )
    schedule = Schedule(
        f"{store.source_location}/checkpoints", retry_delay=timedelta(seconds=1)
    )
    start_jobs = partial(
        orders.generate_and_transfer,
        catalog_replay.stream,
        generator,
        schedule,
        transfers,
    )
    run_replays([catalog_replay], start_jobs, schedule)
    transfers.sweep(schedule).awaitTermination()

    initial_df = initial_source.read().selectExpr("order_id", "'given' AS origin")
    generated_df = (
        store.source()
        .written_since(initial_source.version)
        .selectExpr("order_id", "'generated'")
    )
    order_states_df = with_ledger_state(
        initial_df.union(generated_df), store.ledger().read()
    )
    joined_df = order_states_df.join(store.target().read(), "order_id", "left")
    return joined_df.groupBy("origin", "ledger_state").agg(
        F.count("*").alias("order_count"),
        F.count("amount_eur").alias("booked_orders"),
        total("amount_eur").alias("booked_eur"),
    )


def stream_ledger_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ledger changes with hourly transfers and return orders changed or marked processed."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    changes_replay = _build_replay(
        snapshot, "ledger_changes", epoch_micros("changed_at")
    )
    schedule = _run_to_completion_schedule(store.source_location)

    def get_watermark() -> datetime:
        return datetime.max if changes_replay.has_landed else datetime.min

    consumer = ledger_changes.LedgerChangeConsumer(
        store, snapshot.rate_feed, get_watermark
    )
    run_replays(
        [changes_replay], partial(consumer.follow, changes_replay.stream), schedule
    )
    log_specs = (ledger_changes.SCHEDULED_CHANGES, LEDGER_MARKINGS)
    events_by_order = union_by_name(
        store.beside_source(spec).read() for spec in log_specs
    ).groupBy("order_id")
    booked_df = store.target().read().select("order_id", "amount_eur", "transferred_at")
    return (
        events_by_order.agg(F.count("run_at").alias("times_marked"))
        .join(store.source().read(), "order_id", "left_semi")
        .join(store.ledger().read(), "order_id", "left")
        .join(booked_df, "order_id", "left")
    )


def stream_reopened_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Consume ledger changes in log order and return the reopened orders."""
    snapshot = Snapshot(spark, folder)
    location = snapshot.new_location()
    table_inputs = partial(snapshot.read, "source_orders"), snapshot.read(
        "orders_processed"
    )
    changes_replay = _build_replay(snapshot, "ledger_changes", F.col("change_id"))
    start_job = partial(
        ledger_changes.track_reopenings, changes_replay.stream, *table_inputs, location
    )
    run_replays([changes_replay], start_job, _run_to_completion_schedule(location))
    reopened_table = Table(spark, location, ledger_changes.REOPENED_ORDERS)
    return ledger_changes.with_overdue(reopened_table.read(), now)


def stream_ingest_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Validate and load incoming messages as they arrive, and return the outcome of each."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    messages_replay = _build_replay(snapshot, "incoming_orders", F.col("message_id"))
    start_job = partial(orders.ingest, store, messages_replay.stream, clock=lambda: now)
    run_replays(
        [messages_replay], start_job, _run_to_completion_schedule(store.source_location)
    )
    return store.beside_source(orders.RECEIPTS).read()


def stream_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest valid EUR rate per currency as responses arrive and return the table."""
    snapshot = Snapshot(spark, folder)
    location = snapshot.new_location()
    rates_replay = _build_replay(snapshot, "rate_responses", F.col("response_id"))
    start_job = partial(totals.track_latest_rates, rates_replay.stream, location)
    run_replays([rates_replay], start_job, _run_to_completion_schedule(location))
    return Table(spark, location, totals.LATEST_RATES).read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain EUR totals per order day and currency as orders arrive and return the table."""
    snapshot = Snapshot(spark, folder)
    location = snapshot.new_location()
    orders_replay = _build_replay(snapshot, "source_orders", epoch_micros("created_at"))
    start_job = partial(
        totals.track_revenue, orders_replay.stream, snapshot.rate_feed, location
    )
    run_replays([orders_replay], start_job, _run_to_completion_schedule(location))
    return Table(spark, location, totals.RUNNING_REVENUE).read()


def stream_overdue_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Monitor the order and ledger streams and return orders not transferred within two hours."""
    snapshot = Snapshot(spark, folder)
    location = snapshot.new_location()
    orders_replay = _build_replay(snapshot, "source_orders", epoch_micros("created_at"))
    ledger_replay = _build_replay(
        snapshot, "orders_processed", epoch_micros("processed_at")
    )
    start_job = partial(
        overdue.watch_overdue,
        orders_replay.stream,
        ledger_replay.stream,
        location,
        clock=lambda: now,
    )
    run_replays(
        [orders_replay, ledger_replay], start_job, _run_to_completion_schedule(location)
    )
    return Table(spark, location, overdue.OVERDUE_ORDERS).read()


def stream_purchases_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Join the mart's three source streams and return the new and stale chains."""
    snapshot = Snapshot(spark, folder)
    location = snapshot.new_location()
    replays = [
        _build_replay(snapshot, name, epoch_micros("updated_at"))
        for name in MART_SOURCE_TABLES
    ]
    streams = [replay.stream for replay in replays]
    start_job = partial(
        purchases.emit_due_chains, *streams, snapshot.read("purchases"), location
    )
    run_replays(replays, start_job, _run_to_completion_schedule(location))
    return Table(spark, location, purchases.DUE_CHAINS).read()


def _build_replay(
    snapshot: Snapshot, name: str, arrival_order: Column, increments: int = 3
) -> Replay:
    return Replay(snapshot.read(name), INPUT_SCHEMAS[name], arrival_order, increments)


def _run_to_completion_schedule(location: str) -> Schedule:
    return Schedule(f"{location}/checkpoints", retries=0)


def _build_generator(snapshot: Snapshot) -> OrderGenerator:
    return OrderGenerator(
        ceil(snapshot.read("source_orders").count() / _SOURCE_ORDERS_PER_GENERATED)
    )
