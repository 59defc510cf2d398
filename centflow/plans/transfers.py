"""Order transfer plans for each run mode, including failure recovery and data repair."""

import logging
from dataclasses import astuple
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.errors import UnpriceableOrdersError
from centflow.functions.money import TOTAL_TYPE
from centflow.functions.text import normalize_currency_code
from centflow.functions.times import instant
from centflow.operators.joins import union_by_name
from centflow.orders import backlog, catch_up, repairs
from centflow.orders.end_to_end import load_and_transfer
from centflow.orders.ledger import apply_changes, pending, with_ledger_state
from centflow.orders.transfer import (
    QUARANTINE,
    OnError,
    load_target,
    price_batch,
    transfer,
)
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.rates.pricing import RateFeed
from centflow.rates.responses import get_latest_responses
from centflow.reports.monitoring import preview_transfer_counts
from centflow.schemas import LEDGER, SOURCE, TARGET
from centflow.sources.literals import create_literal_df
from centflow.sources.scratch import scratch_scope
from centflow.sources.store import OrderStore

logger = logging.getLogger(__name__)

_RUN_INTERVAL = timedelta(hours=1)


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that the next transfer would process."""
    source, ledger, _ = Snapshot(spark, folder).order_tables()
    return pending(source, ledger)


def ledger_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its ledger state: absent, false, true or parked."""
    source, ledger, _ = Snapshot(spark, folder).order_tables()
    return with_ledger_state(source, ledger)


def transfer_preview(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the next transfer and count the orders it would insert, skip and reject."""
    snapshot = Snapshot(spark, folder)
    return preview_transfer_counts(
        *snapshot.order_tables(), snapshot.rate_feed(now).price_list(now)
    )


def batch_counts(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer all pending orders and return the run's metrics."""
    snapshot = Snapshot(spark, folder)
    report = transfer(
        snapshot.store_copy(), snapshot.rate_feed(now), now, OnError.QUARANTINE
    )
    schema = (
        f"attempted bigint, inserted bigint, rejected bigint, inserted_eur {TOTAL_TYPE}"
    )
    return create_literal_df(spark, [astuple(report)], schema)


def transfer_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer all pending orders, quarantining unpriceable ones, and return the target table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    transfer(store, snapshot.rate_feed(now), now, OnError.QUARANTINE)
    return store.target().read()


def transfer_orders_incremental(
    spark: SparkSession,
    folder: str,
    now: datetime = RUN_TIME,
    earlier_run: datetime = datetime(2025, 5, 31, 22),
    new_from: datetime = datetime(2025, 5, 31),
) -> DataFrame:
    """Run an initial transfer, add new orders and ledger changes, then run an incremental one.

    Returns each order in the second run with the ``cause`` that made it pending and its
    ``outcome``.
    """
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    feed = snapshot.rate_feed()
    orders = snapshot.read(SOURCE.name)
    store.create_tables(
        adopt={spec.name: snapshot.path(spec.name) for spec in (LEDGER, TARGET)}
    )
    is_new = F.coalesce(F.col("created_at") >= instant(new_from), F.lit(False))
    store.source().append(orders.filter(~is_new))
    transfer(store, feed.known_at(earlier_run), earlier_run, OnError.QUARANTINE)
    store.source().append(orders.filter(is_new))
    apply_changes(store.ledger(), snapshot.read("ledger_changes"))

    pending_ids = pending(store.source().read(), store.ledger().read()).select(
        "order_id"
    )
    retried = (
        store.beside_source(QUARANTINE)
        .read()
        .selectExpr("order_id", "'retry' AS cause")
    )
    causes = retried.union(orders.filter(is_new).selectExpr("order_id", "'new'"))
    loaded = store.target().read().selectExpr("order_id", "'skipped' AS known")
    transfer(store, feed.known_at(now), now, OnError.QUARANTINE)
    enriched = pending_ids.join(causes, "order_id", "left").join(
        loaded, "order_id", "left"
    )
    return _with_quarantine_reason(
        _join_target_and_ledger(enriched, store), store
    ).selectExpr(
        "order_id",
        "coalesce(cause, 'reset') AS cause",
        "coalesce(reason, known, 'inserted') AS outcome",
        "amount_eur",
        "transferred_at",
        "processed",
        "processed_at",
    )


def transfer_orders_strict(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer in fail mode, park unpriceable orders, rerun twice, and return metrics per run."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    feed = snapshot.rate_feed(now)
    runs = [_run_strict_transfer(1, store, feed, now)]
    repairs.park_unpriceable_orders(store, feed, now)
    runs += [_run_strict_transfer(run_no, store, feed, now) for run_no in (2, 3)]
    return union_by_name(runs)


def transfer_orders_restart(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a crash after the target write, rerun at newer rates, and return order states."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    feed = snapshot.rate_feed(now)
    orders = pending(store.source().read(), store.ledger().read())
    earlier_feed = feed.only(get_latest_responses(feed.responses, 2)[-1].response_id)
    with scratch_scope():
        load_target(store, price_batch(orders, earlier_feed.price_list(now), now))
    transfer(store, feed, now + _RUN_INTERVAL, OnError.QUARANTINE)
    return _join_target_and_ledger(orders.select("order_id"), store).select(
        "order_id",
        "amount_eur",
        "exchange_rate",
        "transferred_at",
        "processed",
        "processed_at",
    )


def transfer_orders_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill by replaying the hourly schedule and return the run that loaded each order."""
    snapshot = Snapshot(spark, folder)
    return catch_up.replay_schedule(snapshot.store_copy(), snapshot.rate_feed())


def orders_end_to_end(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline twice, starting from an empty store, and return each order's state."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    feed = snapshot.rate_feed(now)
    for run_time in (now, now + _RUN_INTERVAL):
        load_and_transfer(store, snapshot.read("incoming_orders"), feed, run_time)
    orders = store.source().read().select("order_id", "amount", "currency")
    return _join_target_and_ledger(orders, store).select(
        *orders.columns, "processed", "processed_at", "amount_eur", "rate_date"
    )


def drain_backlog(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME, portions: int = 4
) -> DataFrame:
    """Process the backlog oldest first in separately committed batches and return the batch log."""
    snapshot = Snapshot(spark, folder)
    batch_size = max(1, ceil(pending_orders(spark, folder).count() / portions))
    return backlog.drain(
        snapshot.store_copy(), snapshot.rate_feed(now), now, batch_size
    )


def reload_lost_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Requeue processed orders missing from the target, transfer, and return their outcomes."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    requeued = repairs.requeue_lost_orders(store)
    transfer(store, snapshot.rate_feed(now), now, OnError.QUARANTINE)
    return _with_quarantine_reason(
        _join_target_and_ledger(requeued, store), store
    ).selectExpr(
        "order_id",
        "coalesce(reason, 'reloaded') AS outcome",
        "amount_eur",
        "processed",
        "processed_at",
    )


def retry_rejected_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer, retry quarantined orders with normalized currencies, and return their outcomes."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    feed = snapshot.rate_feed(now)
    transfer(store, feed, now, OnError.QUARANTINE)
    rejected = (
        store.beside_source(QUARANTINE)
        .read()
        .select("order_id", "reason", normalize_currency_code("currency"))
        .toDF("order_id", "first_reason", "retry_currency")
    )
    repairs.retry_quarantine(store, feed, now + _RUN_INTERVAL)
    return _with_quarantine_reason(
        _join_target_and_ledger(rejected, store), store
    ).selectExpr(
        *rejected.columns,
        "coalesce(reason, 'loaded') AS outcome",
        "if(reason IS NULL, amount_eur, NULL) AS amount_eur",
    )


def reprice_fallback_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Reprice rows that used the fallback rate despite a recent quote and return the changes."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    version = store.target().version
    repairs.reprice_fallback_rows(store, snapshot.rate_feed(now), now)
    corrections = store.beside_target(repairs.CORRECTIONS).read()
    return corrections.join(store.target().written_since(version), "order_id").select(
        "order_id", "old_amount_eur", "amount_eur", "exchange_rate", "rate_date"
    )


def repair_rate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Repair live-rate rows that have a fallback rate date and return each candidate's outcome."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    candidates = repairs.repair_rate_dates(store, snapshot.rate_feed())
    return candidates.join(store.target().read(), "order_id").selectExpr(
        "order_id",
        "if(response_id IS NULL, 'untraced', 'repaired') AS outcome",
        "response_id",
        "rate_date",
        "exchange_rate",
        "amount_eur",
    )


def _join_target_and_ledger(orders: DataFrame, store: OrderStore) -> DataFrame:
    """Left join orders to the target and ledger tables on ``order_id``."""
    with_target = orders.join(store.target().read(), "order_id", "left")
    return with_target.join(store.ledger().read(), "order_id", "left")


def _with_quarantine_reason(orders: DataFrame, store: OrderStore) -> DataFrame:
    """Add the quarantine ``reason``, which is null for orders that are not quarantined."""
    quarantined = store.beside_source(QUARANTINE).read().select("order_id", "reason")
    return orders.join(quarantined, "order_id", "left")


def _run_strict_transfer(
    run_no: int, store: OrderStore, feed: RateFeed, now: datetime
) -> DataFrame:
    """Transfer in fail mode and return one row of run metrics and post-run table counts."""
    try:
        report = transfer(store, feed, now, OnError.FAIL)
        outcome = "loaded" if report.pending else "empty"
        counts = (report.pending, 0, report.attempted, report.inserted)
    except UnpriceableOrdersError as error:
        logger.warning("run %d was aborted: %s", run_no, error)
        outcome, counts = "aborted", (error.pending, error.unpriceable, 0, 0)
    count_cols = ("pending", "unpriceable", "attempted", "inserted")
    target_rows = store.target().read().selectExpr("true AS in_target")
    processed_rows = store.ledger().read().filter("processed").selectExpr("false")
    return target_rows.union(processed_rows).selectExpr(
        f"{run_no} AS run_no",
        f"'{outcome}' AS outcome",
        *(f"{count}L AS {name}" for name, count in zip(count_cols, counts)),
        "count_if(in_target) AS target_rows",
        "count_if(NOT in_target) AS ledger_true",
    )
