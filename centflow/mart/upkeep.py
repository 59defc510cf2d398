"""Mart maintenance jobs. Each uses a single write, so an interruption leaves the mart unchanged."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.times import instant
from centflow.mart.chains import CHAIN_VALUE_COLUMNS, MartSources
from centflow.mart.changes import (
    NEEDS_REFRESH,
    join_chains_to_mart,
    find_deleted_chains,
)
from centflow.operators.joins import find_hot_keys, lookup_join
from centflow.operators.probes import prefilter_by_keys
from centflow.operators.sequences import with_position_and_neighbours
from centflow.schemas import CHAIN_IDS, PURCHASES, TIME, Field, TableSpec, plain_fields
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.table import Table

logger = logging.getLogger(__name__)

DELETED_PURCHASES = TableSpec(
    "deleted_purchases",
    key=CHAIN_IDS,
    fields=PURCHASES.fields + plain_fields(reason="string"),
)

PURCHASES_HISTORY = TableSpec(
    "purchases_history",
    key=(*CHAIN_IDS, "version_no"),
    fields=(
        *PURCHASES.fields_named(*CHAIN_IDS),
        Field("version_no", "int"),
        *PURCHASES.fields_named(*CHAIN_VALUE_COLUMNS),
        *plain_fields(valid_from=TIME, valid_to=TIME),
    ),
)


@dataclass(frozen=True)
class RefreshReport:
    """Order and row counts for an incremental refresh."""

    orders_refreshed: int
    rows_removed: int
    rows_written: int


@dataclass(frozen=True)
class CompactionReport:
    """Mart row counts before and after compaction."""

    rows_before: int
    rows_after: int


def rebuild(mart: Table, sources: MartSources, now: datetime) -> int:
    """Overwrite the mart with one row per current chain and return the row count."""
    return mart.replace(sources.chains().withColumn("uploaded_at", instant(now))).count


@scratch_scope()
def refresh(mart: Table, sources: MartSources, now: datetime) -> RefreshReport:
    """For each order with a new or stale chain, replace all its rows with its current chains.

    Entire orders are replaced because a single leftover early upload would keep its order stale
    indefinitely. The write is incremental: the rest of the mart is not rewritten.
    """
    mart_df = mart.read()
    changed_orders = stage(
        join_chains_to_mart(sources, mart_df)
        .filter(NEEDS_REFRESH)
        .select("order_id")
        .distinct()
    )
    candidates = (
        prefilter_by_keys(
            mart_df, changed_orders.rows, changed_orders.count, ["order_id"]
        )
        .groupBy(*CHAIN_IDS)
        .count()
    )
    outdated = stage(
        lookup_join(
            candidates, changed_orders.rows, changed_orders.count, ["order_id"]
        ),
        copies=F.expr("coalesce(sum(count), 0)"),
    )
    current = sources.chains_of(changed_orders.rows, changed_orders.count).withColumn(
        "uploaded_at", instant(now)
    )
    merge_result = mart.merge(upsert=current, delete=outdated.rows)
    report = RefreshReport(
        changed_orders.count,
        outdated.metrics["copies"],
        merge_result.metrics["upserted"],
    )
    logger.info("refresh at %s: %s", now, report)
    return report


def prune_deleted_chains(
    mart: Table, archive: Table, sources: MartSources
) -> DataFrame:
    """Move the rows of deleted chains to ``archive`` and return those chains.

    Rows are archived before they are deleted. Archiving is an upsert, so it is safe to retry.
    """
    mart_df = mart.read()
    deleted = stage(find_deleted_chains(sources, mart_df))
    # Joining on a struct makes the id comparison null-safe.
    chain_key = F.struct(*CHAIN_IDS).alias("chain")
    reasons = deleted.rows.select(chain_key, "reason")
    archive.merge(
        upsert=lookup_join(
            mart_df.select("*", chain_key), reasons, deleted.count, ["chain"]
        )
    )
    mart.merge(delete=deleted.rows)
    return deleted.rows


def keep_latest_uploads(mart: Table) -> CompactionReport:
    """Compact the mart to the latest upload of each chain. Null timestamps sort as oldest."""
    mart_df = mart.read()
    latest = mart_df.groupBy(*CHAIN_IDS).agg(
        F.max(F.struct("uploaded_at", *CHAIN_VALUE_COLUMNS)).alias("latest")
    )
    compacted = mart.replace(latest.select(*CHAIN_IDS, "latest.*"))
    report = CompactionReport(mart_df.count(), compacted.count)
    logger.info("compaction: %s", report)
    return report


@scratch_scope()
def write_history(history: Table, purchases: DataFrame) -> int:
    """Write each chain's versions with validity periods (SCD Type 2) and return the row count.

    An upload starts a new version if its values differ from those of the previous upload.
    """
    valid_purchases = purchases.dropna(subset=[*CHAIN_IDS, "uploaded_at"])
    hot_keys = find_hot_keys(valid_purchases, CHAIN_IDS)
    uploads = valid_purchases.groupBy(
        *CHAIN_IDS, F.col("uploaded_at").alias("valid_from")
    ).agg(F.max(F.struct(*CHAIN_VALUE_COLUMNS)).alias("state"))
    order_by = ["valid_from"]
    with_previous = with_position_and_neighbours(
        uploads, CHAIN_IDS, order_by, before={"previous": "state"}, hot=hot_keys
    )
    changes = with_previous.filter("state IS DISTINCT FROM previous").drop(
        "previous", "position"
    )
    versions = with_position_and_neighbours(
        changes, CHAIN_IDS, order_by, after={"valid_to": "valid_from"}, hot=hot_keys
    )
    return history.replace(
        versions.selectExpr("*", "state.*", "position AS version_no")
    ).count
