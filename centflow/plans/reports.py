"""Revenue reports and data quality checks on the order tables."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.functions.times import instant
from centflow.operators.sampling import stratified_sample
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.reports import anomalies, monitoring, reconciliation, revenue


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report booked revenue by day and currency, with daily, monthly and grand totals."""
    return revenue.rollup(Snapshot(spark, folder).read("orders_eur"))


def restate_daily_revenue(
    spark: SparkSession, folder: str, since: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Store daily revenue as of ``since``, merge later transfers, and return the restatement."""
    snapshot = Snapshot(spark, folder)
    booked_df = snapshot.read("orders_eur")
    daily_table = snapshot.new_table(revenue.DAILY_REVENUE)
    is_later = F.col("transferred_at") >= instant(since)
    revenue.add_to_daily_revenue(
        daily_table, booked_df.filter(~is_later | F.isnull("transferred_at")), 1
    )
    revenue.add_to_daily_revenue(daily_table, booked_df.filter(is_later), 2)
    return revenue.latest_restatement(daily_table)


def revalue_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report the exchange gain or loss on booked orders per month and currency."""
    snapshot = Snapshot(spark, folder)
    return revenue.revaluation(
        snapshot.read("orders_eur"), snapshot.rate_feed(now).price_list(now)
    )


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's top 20 customers by EUR revenue."""
    return revenue.get_top_customers(Snapshot(spark, folder).read("orders_eur"))


def reconcile_stores(spark: SparkSession, folder: str) -> DataFrame:
    """List all discrepancies between the source, ledger and target tables."""
    return reconciliation.find_discrepancies(*Snapshot(spark, folder).order_tables())


def daily_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile transferred order totals against the target by day and currency."""
    return reconciliation.control_totals(*Snapshot(spark, folder).order_tables())


def audit_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Find target rows with an invalid or inconsistent amount, rate or rate date."""
    snapshot = Snapshot(spark, folder)
    fallback_rates = snapshot.rate_feed().fallback_rates()
    return reconciliation.find_conversion_errors(
        snapshot.read("orders_eur"), fallback_rates
    )


def audit_sample(
    spark: SparkSession, folder: str, share: Fraction = Fraction(2, 100), seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of converted orders, stratified to cover every currency."""
    booked_df = Snapshot(spark, folder).read("orders_eur")
    audit_columns = [
        "order_id",
        "original_currency",
        "original_amount",
        "amount_eur",
        "exchange_rate",
    ]
    return stratified_sample(
        booked_df.select(audit_columns), "original_currency", "order_id", share, seed
    )


def backlog_by_hour(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 3, 1),
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Return hourly counts of new, transferred and pending orders."""
    source_df, ledger_df, _ = Snapshot(spark, folder).order_tables()
    return monitoring.hourly_backlog(source_df, ledger_df, start, now)


def resubmitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders resubmitted under a new ID."""
    return anomalies.find_resubmissions(Snapshot(spark, folder).read("source_orders"))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount is an outlier for their currency."""
    return anomalies.find_amount_outliers(Snapshot(spark, folder).read("source_orders"))
