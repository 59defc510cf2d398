"""Plans for change detection and maintenance of the purchases mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centflow.mart import changes, upkeep
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.reports.revenue import verified_payments
from centflow.schemas import PURCHASES


def purchases_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Find the joined source rows that are missing or stale in the mart."""
    snapshot = Snapshot(spark, folder)
    return changes.compute_delta(snapshot.mart_sources(), snapshot.read("purchases"))


def mart_three_way_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all chains with the ``purchases_delta`` schema, as input for a full load."""
    snapshot = Snapshot(spark, folder)
    return changes.compute_delta(
        snapshot.mart_sources(), snapshot.read("purchases"), keep="true"
    )


def mart_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts in ``purchases_delta``: orders not yet in the mart."""
    snapshot = Snapshot(spark, folder)
    return changes.compute_delta(
        snapshot.mart_sources(), snapshot.read("purchases"), changes.IS_NEW
    )


def mart_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updates in ``purchases_delta``: rows that changed after an upload."""
    snapshot = Snapshot(spark, folder)
    return changes.compute_delta(
        snapshot.mart_sources(), snapshot.read("purchases"), changes.IS_STALE
    )


def purchases_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of changed chains uploaded to the mart, and their upload lag."""
    snapshot = Snapshot(spark, folder)
    return changes.compute_freshness(
        snapshot.mart_sources(), snapshot.read("purchases")
    )


def purchases_change_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize why each order appears in ``purchases_delta``."""
    snapshot = Snapshot(spark, folder)
    return changes.summarize_change_reasons(
        snapshot.mart_sources(), snapshot.read("purchases")
    )


def purchases_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or mismatched mart chains that timestamp-based change detection misses."""
    snapshot = Snapshot(spark, folder)
    return changes.find_missed_changes(
        snapshot.mart_sources(), snapshot.read("purchases")
    )


def incomplete_chains(spark: SparkSession, folder: str) -> DataFrame:
    """List records excluded from the mart because a parent or child record is missing."""
    return changes.find_broken_links(Snapshot(spark, folder).mart_sources())


def purchases_rebuild(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build the mart from scratch and return it."""
    snapshot = Snapshot(spark, folder)
    mart = snapshot.new_table(PURCHASES)
    upkeep.rebuild(mart, snapshot.mart_sources(), now)
    return mart.read()


def purchases_refresh(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge the new and changed orders into the mart and return it."""
    snapshot = Snapshot(spark, folder)
    mart = snapshot.mart_copy()
    upkeep.refresh(mart, snapshot.mart_sources(), now)
    return mart.read()


def purchases_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delete mart rows whose chain no longer exists in the sources, and return those chains."""
    snapshot = Snapshot(spark, folder)
    deletion_log = snapshot.new_table(upkeep.DELETED_PURCHASES)
    return upkeep.prune_deleted_chains(
        snapshot.mart_copy(), deletion_log, snapshot.mart_sources()
    )


def purchases_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the mart, keeping the latest upload of each chain, and return it."""
    mart = Snapshot(spark, folder).mart_copy()
    upkeep.keep_latest_uploads(mart)
    return mart.read()


def purchases_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 history of each chain from the mart's uploads and return it."""
    snapshot = Snapshot(spark, folder)
    history = snapshot.new_table(upkeep.PURCHASES_HISTORY)
    upkeep.write_history(history, snapshot.read("purchases"))
    return history.read()


def purchases_revenue_eur(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report verified payments in EUR per day and channel."""
    snapshot = Snapshot(spark, folder)
    return verified_payments(
        snapshot.mart_sources(), snapshot.rate_feed(now).price_list(now)
    )
