"""Plans for currency catalogs, exchange rate history and currency conversion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.rates import history
from centflow.rates.catalog import build_catalog_history
from centflow.reports.monitoring import fallback_health, preview_rates
from centflow.reports.reconciliation import timing_differences
from centflow.schemas import amount_column


def currency_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every currency code the service has offered and when it was available."""
    return build_catalog_history(Snapshot(spark, folder).read("currency_responses"))


def rate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write all usable rate responses to a EUR rate history table and return it."""
    snapshot = Snapshot(spark, folder)
    responses_df = snapshot.read("rate_responses")
    return history.write_rate_history(responses_df, snapshot.new_location()).read()


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write a gap-filled daily EUR rate table and return it."""
    snapshot = Snapshot(spark, folder)
    responses_df = snapshot.read("rate_responses")
    return history.write_daily_rates(responses_df, snapshot.new_location()).read()


def effective_rates(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return each currency's effective rate as of ``now`` and its pending order count."""
    snapshot = Snapshot(spark, folder)
    source_df, ledger_df, _ = snapshot.order_tables()
    price_list = snapshot.rate_feed(now).price_list(now)
    return preview_rates(
        source_df, ledger_df, snapshot.read("currency_responses"), price_list
    )


def convert_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Convert every order to EUR at the latest rates, with any failure reason in ``status``."""
    snapshot = Snapshot(spark, folder)
    priced_df = (
        snapshot.rate_feed(now).price_list(now).convert(snapshot.read("source_orders"))
    )
    return priced_df.selectExpr(
        "order_id",
        "amount AS original_amount",
        "currency AS original_currency",
        "status",
        "converted AS amount_eur",
        "exchange_rate",
        "rate_date",
    )


def convert_orders_other_base(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME, base: str = "USD"
) -> DataFrame:
    """Convert every order to another base currency, rebasing both live and fallback rates."""
    snapshot = Snapshot(spark, folder)
    priced_df = (
        snapshot.rate_feed(now)
        .price_list(now, base)
        .convert(snapshot.read("source_orders"))
    )
    amount = priced_df["converted"].alias(amount_column(base))
    return priced_df.select("order_id", "status", amount, "exchange_rate")


def convert_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every order at the rate as of its order date and compare with the booked amount."""
    snapshot = Snapshot(spark, folder)
    source_df, _, target_df = snapshot.order_tables()
    return timing_differences(source_df, target_df, snapshot.rate_feed())


def rate_feed_gaps(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Find periods when a currency had no live rate, and the orders that arrived during them."""
    snapshot = Snapshot(spark, folder)
    return history.find_feed_gaps(
        snapshot.read("rate_responses"), snapshot.read("source_orders"), now
    )


def rate_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes that deviate sharply from recent rates, and the orders converted with them."""
    snapshot = Snapshot(spark, folder)
    return history.find_rate_jumps(
        snapshot.read("rate_responses"), snapshot.read("orders_eur")
    )


def fallback_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each static fallback rate's drift from the market rate and the volume booked at it."""
    snapshot = Snapshot(spark, folder)
    return fallback_health(snapshot.rate_feed(), snapshot.read("orders_eur"))
