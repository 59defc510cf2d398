"""Order table maintenance: file compaction and archiving of settled orders."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.times import instant
from centflow.operators.joins import union_by_name
from centflow.schemas import LEDGER, SOURCE, TableSpec
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep, Table

logger = logging.getLogger(__name__)

ARCHIVE = TableSpec(
    "archived_orders",
    key=SOURCE.key,
    fields=SOURCE.fields + LEDGER.fields_named("processed", "processed_at"),
)

_CLEARED_FOR_ARCHIVE_KEY = "cleared_for_archive"


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file and row counts before and after compaction."""

    table: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_store(store: OrderStore) -> list[CompactionReport]:
    """Compact the source, ledger and target tables, each in one write that leaves rows unchanged."""

    def count_files_and_rows(table: Table) -> tuple[int, int]:
        df = table.read()
        return len(df.inputFiles()), df.count()

    reports = []
    for table in (store.source(), store.ledger(), store.target()):
        counts_before = count_files_and_rows(table)
        table.compact()
        reports.append(
            CompactionReport(
                table.spec.name, *counts_before, *count_files_and_rows(table)
            )
        )
        logger.info("%s", reports[-1])
    return reports


def get_settled_orders(
    source_df: DataFrame, ledger_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return processed orders whose values match the target, joined with their ledger rows."""
    processed_df = source_df.join(ledger_df.filter("processed"), "order_id").alias(
        "placed"
    )
    # IS TRUE keeps the compared values out of the join key, so each table is shuffled once, by ID.
    match_condition = """placed.order_id = booked.order_id AND (
        placed.customer_email = booked.customer_email AND placed.order_date = booked.order_date
        AND amount = original_amount AND currency = original_currency
    ) IS TRUE"""
    return processed_df.join(
        target_df.alias("booked"), F.expr(match_condition), "left_semi"
    )


@scratch_scope()
def archive_settled(store: OrderStore, created_before: datetime) -> int:
    """Move old settled orders from the source and ledger to the archive, and return their count.

    The archive is written first and the ledger last, so an interruption never loses an order or
    makes it pending again. The next run completes the interrupted one and removes from the archive
    any order that is no longer settled.
    """
    source = store.source()
    ledger = store.ledger()
    archive = store.beside_source(ARCHIVE)
    old_orders_df = source.read().filter(F.col("created_at") < instant(created_before))
    settled = stage(
        get_settled_orders(old_orders_df, ledger.read(), store.target().read())
    )
    cleared_version = ledger.notes.get(_CLEARED_FOR_ARCHIVE_KEY, 0)
    still_in_source = (
        archive.written_since(cleared_version).join(
            source.read(), "order_id", "left_semi"
        ),
        archive.matching(settled.rows, settled.count).join(
            settled.rows, "order_id", "left_semi"
        ),
    )
    archive.merge(settled.rows, delete=union_by_name(still_in_source), known_new="true")
    source.merge(delete=settled.rows)
    if archive.version > cleared_version:
        ledger.merge(
            delete=archive.written_since(cleared_version),
            note=WriterStep(_CLEARED_FOR_ARCHIVE_KEY, archive.version),
        )
    logger.info("archived %d orders", settled.count)
    return settled.count
