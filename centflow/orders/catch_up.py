"""Backfill missed runs, loading each order as its scheduled run would have."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.money import required_capacity, divisor_capacity
from centflow.functions.times import epoch_micros
from centflow.operators.first_fit import first_fit
from centflow.operators.intervals import interval_join
from centflow.operators.joins import lookup_join
from centflow.operators.sequences import with_position_and_neighbours
from centflow.orders.ledger import IS_PENDING, mark_processed, with_ledger_state
from centflow.orders.transfer import QUARANTINE, as_target_rows
from centflow.rates.pricing import RateFeed, apply_rate, with_rate_representations
from centflow.rates.responses import get_rebased_rates, get_usable_responses
from centflow.schemas import ORDER_COLUMNS, amount_column
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage
from centflow.sources.store import OrderStore

_MIN_TIMESTAMP = -(2**62)


def replay_schedule(store: OrderStore, feed: RateFeed) -> DataFrame:
    """Load the backlog as if a transfer had run on every usable rate response.

    Each order uses the rate and timestamp of the first run at or after its ``created_at`` that can
    convert it; a null ``created_at`` is eligible for every run. All runs are computed in one pass.
    Returns each pending order missing from the target, with its run and converted amount, if any.
    """
    ledger, target = store.ledger(), store.target()
    pending_df = with_ledger_state(store.source().read(), ledger.read()).filter(
        IS_PENDING
    )
    pending_df = pending_df.join(target.read(), "order_id", "left_anti")
    replayed_df = stage(_price_at_first_run(pending_df, feed, store.base)).rows
    converted_df = replayed_df.filter("converted IS NOT NULL")
    timestamped_df = converted_df.withColumn("created_at", F.col("transferred_at"))
    target.append(as_target_rows(timestamped_df, store.base))
    quarantine = store.beside_source(QUARANTINE)
    if quarantine.version:
        quarantine.merge(
            delete=quarantine.read().join(converted_df, "order_id", "left_semi")
        )
    mark_processed(ledger, converted_df, "transferred_at")
    return replayed_df.selectExpr(
        "order_id",
        "response_id",
        "transferred_at",
        "rate_source",
        "exchange_rate",
        f"converted AS {amount_column(store.base)}",
    )


def _price_at_first_run(
    orders_df: DataFrame, feed: RateFeed, base_currency: str
) -> DataFrame:
    responses_df = get_usable_responses(feed.responses, base_currency).select(
        "response_id", "fetched_at"
    )
    numbered_df = with_position_and_neighbours(
        responses_df,
        [],
        ["fetched_at", "response_id"],
        before={"previous_run": "fetched_at"},
    )
    runs = stage(numbered_df.withColumnRenamed("position", "slot"))
    run_rates = stage(_rates_by_run(runs, feed, base_currency))

    created_micros = F.coalesce(epoch_micros("created_at"), F.lit(_MIN_TIMESTAMP))
    run_intervals_df = runs.rows.selectExpr(
        "slot AS earliest", "previous_run", "fetched_at"
    )
    start = epoch_micros("previous_run") + 1
    end = epoch_micros("fetched_at") + 1
    with_earliest_run_df = interval_join(
        orders_df, created_micros, run_intervals_df, start, end, how="left"
    )

    # A small rate makes large amounts overflow, so defer those orders to a run with a higher rate.
    capacities_df = run_rates.rows.withColumn(
        "capacity", divisor_capacity(F.col("divisor"))
    )
    with_size_df = with_earliest_run_df.withColumn(
        "size", required_capacity(F.col("amount"))
    )
    assigned_df = first_fit(with_size_df, capacities_df, "currency").select(
        *ORDER_COLUMNS, "ledger_state", "slot"
    )
    joined_df = lookup_join(
        assigned_df, run_rates.rows, run_rates.count, ["currency", "slot"], "left"
    )
    run_cols = [
        "response_id",
        "transferred_at",
        "rate_source",
        "exchange_rate",
        "rate_date",
    ]
    return apply_rate(joined_df, "amount").select(
        *ORDER_COLUMNS, "ledger_state", "converted", *run_cols
    )


def _rates_by_run(runs: WriteResult, feed: RateFeed, base_currency: str) -> DataFrame:
    """Return the usable rate per run (``slot``) and currency, preferring live to fallback rates."""
    live_df = get_rebased_rates(feed.responses, base_currency).filter("rate <> 0")
    live_df = lookup_join(
        live_df, runs.rows.drop("fetched_at"), runs.count, ["response_id"]
    ).selectExpr(
        "slot",
        "currency",
        "struct('live' AS rate_source, rate, fetched_at AS rate_date) AS live",
    )
    fallback_df = feed.fallback_rates(base_currency).selectExpr(
        f"explode(sequence(0L, {runs.count}L)) AS slot",
        "currency",
        "struct(rate_source, rate, rate_date) AS fallback",
    )
    joined_df = live_df.join(fallback_df, ["slot", "currency"], "full")
    resolved_df = joined_df.withColumn("chosen", F.coalesce("live", "fallback"))
    rates_df = with_rate_representations(
        resolved_df.select("slot", "currency", "chosen.*")
    )
    valid_rates_df = rates_df.filter("rate <> 0 AND exchange_rate IS NOT NULL")
    run_times_df = runs.rows.selectExpr(
        "slot", "response_id", "fetched_at AS transferred_at"
    )
    return lookup_join(valid_rates_df, run_times_df, runs.count, ["slot"])
