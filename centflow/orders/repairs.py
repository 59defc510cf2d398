"""Repair jobs for orders that earlier transfers lost, rejected or mispriced."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.money import AMOUNT_TYPE, STORED_RATE_TYPE
from centflow.functions.text import normalize_currency_code
from centflow.functions.times import epoch_micros, to_timestamp_literal
from centflow.operators.intervals import interval_join
from centflow.orders.ledger import (
    mark_processed,
    park_orders,
    pending,
    requeue_orders,
    with_ledger_state,
)
from centflow.orders.transfer import (
    QUARANTINE,
    TransferReport,
    load_target,
    price_batch,
    update_quarantine,
)
from centflow.rates.history import get_stored_rate_periods, join_quotes_as_of
from centflow.rates.pricing import RateFeed, apply_rate
from centflow.reports.reconciliation import find_conversion_errors
from centflow.schemas import ORDER_ID, TARGET, TIME, TableSpec, plain_fields
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.store import OrderStore

logger = logging.getLogger(__name__)

CORRECTIONS = TableSpec(
    "price_corrections",
    key=("order_id",),
    fields=(
        ORDER_ID,
        *plain_fields(
            old_amount_eur=AMOUNT_TYPE,
            old_exchange_rate=STORED_RATE_TYPE,
            old_rate_date=TIME,
            corrected_at=TIME,
        ),
    ),
)


def find_lost_orders(
    source_df: DataFrame, ledger_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return the IDs of source orders marked as processed but missing from the target."""
    processed_df = with_ledger_state(source_df.select("order_id"), ledger_df).filter(
        "ledger_state = 'true'"
    )
    return processed_df.join(target_df, "order_id", "left_anti")


def requeue_lost_orders(store: OrderStore) -> DataFrame:
    """Reset lost orders to pending so the next transfer picks them up, and return their IDs."""
    ledger = store.ledger()
    version = ledger.version
    lost_df = find_lost_orders(
        store.source().read(), ledger.read(), store.target().read()
    )
    logger.info("requeued %d lost orders", requeue_orders(ledger, lost_df))
    return ledger.written_since(version).select("order_id")


def park_unpriceable_orders(store: OrderStore, feed: RateFeed, now: datetime) -> int:
    """Park pending orders that would abort a transfer in fail mode, and return the count."""
    ledger = store.ledger()
    pending_df = pending(store.source().read(), ledger.read())
    priced_df = feed.price_list(now, store.base).convert(pending_df)
    return park_orders(ledger, priced_df.filter("converted IS NULL"))


@scratch_scope()
def retry_quarantine(
    store: OrderStore, feed: RateFeed, now: datetime
) -> TransferReport:
    """Reprice quarantined orders with normalized currency codes and load those that succeed.

    Priced orders are written to the target with the normalized code and removed from quarantine.
    The rest stay quarantined and pending, with an updated reason. The source is not modified.
    """
    ledger = store.ledger()
    quarantine = store.beside_source(QUARANTINE)
    quarantined = stage(quarantine.read())
    pending_df = pending(
        quarantined.rows, ledger.lookup(quarantined.rows, quarantined.count)
    ).withColumns(
        {
            "given_currency": F.col("currency"),
            "currency": normalize_currency_code("currency"),
        }
    )
    batch = price_batch(pending_df, feed.price_list(now, store.base), now)
    report = load_target(store, batch)
    raw_currency_batch = replace(
        batch, rows=batch.rows.withColumn("currency", F.col("given_currency"))
    )
    update_quarantine(quarantine, raw_currency_batch)
    if batch.priced_count:
        mark_processed(ledger, batch.priced(), now)
    logger.info("retry at %s: %s", now, report)
    return report


@scratch_scope()
def reprice_fallback_rows(
    store: OrderStore,
    feed: RateFeed,
    now: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> int:
    """Reprice EUR rows that used the fallback rate despite a recent quote, and return the count.

    A quote is recent if it was fetched at most ``max_age`` before the row was transferred. Old
    values are written to the correction log before the target is updated, so they cannot be lost.
    """
    target = store.beside_target(TARGET).require()
    log_renames = {
        name: f"old_{name}" for name in ("amount_eur", "exchange_rate", "rate_date")
    }
    candidates_df = feed.booked_at_fallback(target.read()).withColumnsRenamed(
        log_renames
    )
    candidates_df = candidates_df.withColumn("currency", F.col("original_currency"))
    quoted_df = join_quotes_as_of(candidates_df, "transferred_at", feed, "inner")
    recent_df = quoted_df.filter(
        F.col("transferred_at") - F.col("fetched_at") <= F.lit(max_age)
    )
    repriced = stage(
        apply_rate(recent_df, "original_amount").filter("converted IS NOT NULL")
    )
    if repriced.count:
        corrections_df = repriced.rows.selectExpr(
            "*", f"{to_timestamp_literal(now)} AS corrected_at"
        )
        store.beside_target(CORRECTIONS).insert_absent(corrections_df, repriced.count)
        target_renames = {"converted": "amount_eur", "fetched_at": "rate_date"}
        target.merge(upsert=repriced.rows.withColumnsRenamed(target_renames))
    logger.info("repriced %d orders", repriced.count)
    return repriced.count


def repair_rate_dates(store: OrderStore, feed: RateFeed) -> DataFrame:
    """Correct ``rate_date`` on EUR rows that have a live rate but the fallback rate's date.

    The new date comes from the latest usable response that quoted the stored rate, as of the row's
    transfer time. All rows are updated in a single write. Returns each flagged ``order_id`` with
    the matching ``response_id``, or null if there is no match and the row was left unchanged.
    """
    target = store.beside_target(TARGET).require()
    errors_df = find_conversion_errors(target.read(), feed.fallback_rates())
    date_errors = stage(errors_df.filter("finding = 'wrong_rate_date'"))
    candidates_df = target.matching(date_errors.rows, date_errors.count)
    periods_df = get_stored_rate_periods(feed).withColumnRenamed(
        "currency", "original_currency"
    )
    joined = stage(
        interval_join(
            candidates_df.join(date_errors.rows, "order_id", "left_semi"),
            epoch_micros("transferred_at"),
            periods_df,
            epoch_micros("fetched_at"),
            epoch_micros("quoted_again_at"),
            ["original_currency", "exchange_rate"],
            "left",
        )
    )
    matched_df = joined.rows.filter("response_id IS NOT NULL")
    repaired = target.merge(
        upsert=matched_df.withColumn("rate_date", F.col("fetched_at"))
    )
    logger.info("repaired %d of %d rate dates", repaired.count, joined.count)
    return joined.rows.select("order_id", "response_id")
