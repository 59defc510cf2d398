"""Incremental selection of pending orders, avoiding a full-history join on every run.

After a transfer, every order visible to it is either settled in the ledger or quarantined. The
transfer bookmarks the table versions this applies to, in the same commit as its ledger updates.
From then on, an order can be pending only if it was written after the bookmark, was deferred by the
arrival cutoff, was quarantined, or had its ledger row reset or deleted. If a table has changes that
its write history does not capture, such as a rewrite or a new file in an adopted folder, selection
falls back to a full scan of the source.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.times import instant
from centflow.operators.copies import deduplicate_rows
from centflow.operators.joins import can_broadcast, union_by_name
from centflow.operators.probes import sparse_join
from centflow.orders.ledger import IS_PENDING, with_ledger_state
from centflow.schemas import ORDER_COLUMNS
from centflow.sources.scratch import stage
from centflow.sources.table import CommitTag, Table

_SWEPT_KEY = "swept"
_ARRIVED_BY_KEY = "arrived_by"


class PendingOrderSelection:
    """Selects pending orders from three open tables, skipping any created after ``arrived_by``."""

    def __init__(
        self,
        source: Table,
        ledger: Table,
        quarantine: Table,
        arrived_by: datetime | None = None,
    ):
        self.source = source
        self.ledger = ledger
        self.quarantine = quarantine
        self._arrived_by = arrived_by

    def pending(self) -> DataFrame:
        """Return pending orders, reading incrementally from the last transfer when possible."""
        return (
            self.candidates().filter(IS_PENDING).select(*ORDER_COLUMNS, "ledger_state")
        )

    def candidates(self, also: DataFrame | None = None) -> DataFrame:
        """Return source rows with ``ledger_state``, covering all that are pending or in ``also``."""
        checkpoint = self.ledger.notes.get(_SWEPT_KEY, {})
        versions = [
            table.version_at(checkpoint.get(table.spec.name))
            for table in self._tables()
        ]
        if None in versions:
            return with_ledger_state(
                self._arrived(self.source.read()), self.ledger.read()
            )
        source_version, ledger_version, quarantine_version = versions
        backlog_dfs = []
        if previous_cutoff := checkpoint.get(_ARRIVED_BY_KEY):
            cutoff_ts = instant(datetime.fromisoformat(previous_cutoff))
            backlog_dfs.append(
                self.source.read().filter(F.col("created_at") > cutoff_ts)
            )
        reopened = stage(self._reopened_ids(ledger_version, quarantine_version, also))
        if reopened.count:
            backlog_dfs.append(self.source.matching(reopened.rows, reopened.count))
        orders_df, max_rows = self._each_once(
            self.source.written_since(source_version), backlog_dfs
        )
        ledger_df = self.ledger.matching(orders_df, max_rows)
        return sparse_join(
            orders_df, max_rows, ledger_df, ["order_id"], with_ledger_state
        )

    def note(self) -> CommitTag:
        """Return the ledger commit tag to write once all orders are processed or quarantined."""
        bookmarks = {table.spec.name: table.bookmark for table in self._tables()}
        return _SWEPT_KEY, bookmarks | {
            _ARRIVED_BY_KEY: self._arrived_by and self._arrived_by.isoformat()
        }

    def _tables(self) -> tuple[Table, ...]:
        return self.source, self.ledger, self.quarantine

    def _reopened_ids(
        self, ledger_version: int, quarantine_version: int, also: DataFrame | None
    ) -> DataFrame:
        candidate_dfs = (
            self.ledger.written_since(ledger_version).filter("NOT processed"),
            self.ledger.deleted_since(ledger_version),
            self.quarantine.read(),
            self.quarantine.deleted_since(quarantine_version),
            also,
        )
        return union_by_name(
            df.select("order_id") for df in candidate_dfs if df is not None
        )

    def _each_once(
        self, written_df: DataFrame, backlog_dfs: list[DataFrame]
    ) -> tuple[DataFrame, int]:
        """Return deduplicated new and backlog orders up to the cutoff, and a row count upper bound.

        A large set of new orders is read in place to avoid shuffling or copying it.
        """
        new_df = self._arrived(written_df)
        older_dfs = list(map(self._arrived, backlog_dfs))
        new_count = new_df.count()
        if can_broadcast(new_df, new_count):
            staged_orders = stage(union_by_name([new_df, *older_dfs]).distinct())
            return staged_orders.rows, staged_orders.count
        staged = list(map(stage, older_dfs))
        combined_df = union_by_name([new_df, *(part.rows for part in staged)])
        return deduplicate_rows(combined_df, ["order_id"]), new_count + sum(
            part.count for part in staged
        )

    def _arrived(self, orders_df: DataFrame) -> DataFrame:
        if self._arrived_by is None:
            return orders_df
        created_at = F.col("created_at")
        return orders_df.filter(
            created_at.isNull() | (created_at <= instant(self._arrived_by))
        )
