"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and an interrupted append or overwrite leaves a table
partially written. Each write therefore goes to its own directory and becomes visible only once a
small version file references it::

    <location>/<table>/data/write=<random>/...parquet
    <location>/<table>/versions/0000000003.json

Data files are immutable, so a DataFrame is a stable snapshot and a retried task recomputes the same
rows. Updates and deletes are merge-on-read: only the affected rows are written, and reads apply
them with a single anti join. Segments of similar size are compacted as they accumulate.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property
from math import inf, log
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.errors import (
    ConcurrentWriteError,
    ConstraintError,
    MissingTableError,
    SettingsError,
)
from centflow.functions.times import instant, truncate_to_month
from centflow.operators.constraints import build_conform_exprs, count_violations
from centflow.operators.joins import (
    NO_HOT_KEYS,
    broadcast_if_small,
    can_broadcast,
    lookup_join,
    union_by_name,
)
from centflow.operators.probes import prefilter_by_keys, sparse_join
from centflow.schemas import TableSpec
from centflow.sources.files import Folder, FreshFolder, WriteResult
from centflow.sources.literals import create_literal_df
from centflow.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

MONTH_COLUMN = "order_month"

_COMPACTION_FAN_IN = 8
_ROWS_PER_FILE = 2_000_000
_MIN_CHANGES_TO_COMPACT = 10_000

# A key and a small JSON value, committed atomically with a write as table metadata.
CommitTag = tuple[str, Any]


class WriterStep(NamedTuple):
    """A commit tag holding a writer's sequence number, used to detect replayed writes."""

    writer: str
    number: int


class _Segment(NamedTuple):
    """A data directory of ``rows`` rows up to ``version``; ``changes`` counts upserts and deletes."""

    folder: str
    version: int
    changes: int
    rows: int = 1

    @property
    def size_class(self) -> int:
        return int(log(self.rows, _COMPACTION_FAN_IN))


@dataclass(frozen=True)
class _Manifest:
    """The files that make up a table. Each full rewrite starts a new ``generation``."""

    parts: tuple[_Segment, ...] = ()
    adopted: str | None = None
    generation: str = field(default_factory=lambda: uuid4().hex)

    @property
    def changes(self) -> int:
        return sum(segment.changes for segment in self.parts)


class Table:
    """A snapshot of a table taken when it was opened, plus the writes made through this instance.

    Uses optimistic concurrency control: a write raises ``ConcurrentWriteError`` if another writer
    has committed since, so checks against the snapshot, such as key uniqueness, hold at commit time.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self.path = f"{location.rstrip('/')}/{spec.name}"
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._content = _Manifest(generation="unwritten")
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Folder(spark, f"{self.path}/versions")
        if latest_file := self._versions.last_name("*.json"):
            metadata = json.loads(self._versions.read_text(latest_file))
            self.spec = TableSpec.from_dict(metadata["spec"])
            self.version = metadata["version"]
            self.notes = metadata["notes"]
            segments = tuple(_Segment(*segment) for segment in metadata["parts"])
            self._content = _Manifest(
                segments, metadata["adopted"], metadata["generation"]
            )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table by path, loading the schema from its metadata."""
        location, _, name = path.rstrip("/").rpartition("/")
        return cls(spark, location or ".", TableSpec(name, (), ())).require()

    def create(self, adopt: str | None = None) -> Self:
        """Create the table if it does not exist.

        ``adopt`` is the path of external Parquet data to start from. It is not copied or modified.
        """
        if self.version == 0:
            if adopt and self.spec.monthly_by:
                raise SettingsError(
                    "a table divided by month cannot adopt files; append the rows"
                )
            external_path = Folder(self.spark, adopt).absolute_path() if adopt else None
            self._publish(_Manifest(adopted=external_path), None)
        return self

    def require(self) -> Self:
        """Raise if the table does not exist, so that a mistyped location is not read as empty."""
        if self.version == 0:
            raise MissingTableError(f"there is no table at {self.path}")
        return self

    def reopened(self) -> Self:
        """Return a new instance of this table at its latest version."""
        return type(self)(self.spark, self.location, self.spec)

    def has_applied(self, step: WriterStep) -> bool:
        """Return whether this step, or a later one from the same writer, has been committed."""
        return step.writer in self.notes and self.notes[step.writer] >= step.number

    @property
    def bookmark(self) -> str:
        """An identifier for the current version that remains valid across sessions."""
        return f"{self._foundation()}@{self.version}"

    def version_at(self, bookmark: str | None) -> int | None:
        """Return the bookmarked version, or None if an incremental read from it is not possible.

        Rewriting or recreating the table, or changing its external files, invalidates a bookmark.
        The external file listing is cached on the first call, so call this before reading the data.
        """
        base_id, _, version = (bookmark or "").partition("@")
        return int(version) if base_id == self._foundation() else None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        return self._rows(self._content).selectExpr(*self.spec.columns)

    def matching(self, batch_df: DataFrame, max_rows: int) -> DataFrame:
        """Return the current rows that may match a batch of up to ``max_rows`` rows on a unique key.

        Both the rows and their updates are prefiltered by the batch's keys during the scan, so a
        small batch avoids shuffling the table's history, regardless of the number of updates.
        """
        df = self._rows(
            self._content,
            lambda scan_df: prefilter_by_keys(
                scan_df, batch_df, max_rows, self.spec.key
            ),
            max_rows,
        )
        return df.selectExpr(*self.spec.columns)

    def lookup(self, batch_df: DataFrame, max_rows: int) -> DataFrame:
        """Return the ``matching`` rows for a join, with a broadcast hint if the batch is small."""
        return broadcast_if_small(self.matching(batch_df, max_rows), max_rows)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read ``[start, end)`` from a table partitioned by month, using partition pruning."""
        if not self.spec.monthly_by:
            raise SettingsError(f"{self.path} is not divided by month")
        inclusive_end = end - timedelta(microseconds=1)
        month_filter = F.col(MONTH_COLUMN).between(
            truncate_to_month(instant(start)), truncate_to_month(instant(inclusive_end))
        )
        time_filter = F.col(self.spec.monthly_by).between(
            instant(start), instant(inclusive_end)
        )
        return (
            self._rows(self._content)
            .filter(month_filter & time_filter)
            .select(*self.spec.columns, MONTH_COLUMN)
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were inserted, updated or rewritten after ``version``."""
        changed_df = self._rows(self._since(version)).filter(f"_version > {version}")
        return changed_df.selectExpr(*self.spec.columns)

    def deleted_since(self, version: int) -> DataFrame:
        """Return the keys deleted after ``version``, including duplicates and reinserted keys."""
        deletes_df = self._scan(self._since(version)).filter("_change = 'delete'")
        return deletes_df.filter(f"_version > {version}").selectExpr(*self.spec.key)

    def append(
        self,
        rows: DataFrame,
        now: datetime | None = None,
        note: CommitTag | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Append rows whose keys the caller guarantees are new. Missing columns use their defaults."""
        return self._commit(
            self._content, self._write(self._conformed(rows, now), metrics), note
        )

    def insert(self, rows: DataFrame, now: datetime | None = None) -> WriteResult:
        """Insert all rows, or raise ``ConstraintError`` and insert none if any violates a constraint.

        Validation runs on the written files, so the input is evaluated once and may be nondeterministic.
        """
        result = self._write(self._conformed(rows, now), {})
        if violations := count_violations(
            result.rows, result.count, self.read(), self.spec
        ):
            result.folder.remove()
            raise ConstraintError(self.spec.name, result.count, violations)
        return self._commit(self._content, result, None)

    @scratch_scope()
    def insert_absent(
        self,
        rows: DataFrame,
        max_rows: int,
        now: datetime | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Insert rows whose key is not in the table. Expects up to ``max_rows`` rows with distinct keys."""
        key_cols = list(self.spec.key)
        existing_keys_df = self.matching(rows, max_rows).select(key_cols)
        new_df = sparse_join(
            rows,
            max_rows,
            existing_keys_df,
            key_cols,
            lambda left, right: left.join(right, key_cols, "left_anti"),
        )
        return self.append(new_df, now, **metrics)

    def merge(
        self,
        upsert: DataFrame | None = None,
        delete: DataFrame | None = None,
        note: CommitTag | None = None,
        known_new: str = "false",
    ) -> WriteResult:
        """Atomically delete the rows matching a key in either input and insert ``upsert``.

        ``known_new`` is a SQL predicate selecting the ``upsert`` rows whose keys are guaranteed to
        be new, so reads can skip checking for rows they supersede. The ``upserted`` metric is the
        row count of ``upsert``.
        """
        change_dfs = []
        if upsert is not None:
            change_dfs.append(
                self._conformed(upsert, change=f"if({known_new}, NULL, 'upsert')")
            )
        if delete is not None:
            change_dfs.append(delete.selectExpr(*self.spec.key, "'delete' AS _change"))
        metrics = {"upserted": F.expr("count_if(_change IS DISTINCT FROM 'delete')")}
        return self._commit(
            self._content, self._write(union_by_name(change_dfs), metrics), note
        )

    def replace(self, rows: DataFrame, note: CommitTag | None = None) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._commit(_Manifest(), self._write(self._conformed(rows), {}), note)

    def leave_note(self, note: CommitTag) -> None:
        """Record a commit tag in a metadata-only commit."""
        self._publish(self._content, note)

    def compact(self) -> None:
        """Rewrite the current rows into one segment, with a file count based on the row count.

        Does nothing if the table is already compacted. External data is copied into the table, and
        its directory is no longer read.
        """
        df, manifest = self.read(), self._content
        num_files = _target_file_count(df.count())
        is_compacted = (
            len(manifest.parts) <= 1 and not manifest.changes and not manifest.adopted
        )
        if not is_compacted or (
            not self.spec.monthly_by and len(df.inputFiles()) > num_files
        ):
            self.replace(df.coalesce(num_files))
        if manifest.adopted:
            logger.warning(
                "%s no longer reads the files in %s", self.path, manifest.adopted
            )

    def compact_if_outdated(self) -> None:
        """Compact once upserts and deletes reach a third of the written rows, amortizing the rewrite."""
        total_rows = sum(segment.rows for segment in self._content.parts)
        if self._content.changes >= max(total_rows / 3, _MIN_CHANGES_TO_COMPACT):
            self.compact()

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference: superseded, failed or in-progress writes.

        Cleanup is left to the owner's retention policy, since readers of older versions may need them.
        """
        referenced = {segment.folder for segment in self._content.parts}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def _foundation(self) -> str:
        return self._content.generation + (
            self._adopted_digest if self._content.adopted else ""
        )

    @cached_property
    def _adopted_digest(self) -> str:
        return Folder(self.spark, self._content.adopted).listing_digest()

    def _since(self, version: int) -> _Manifest:
        return _Manifest(
            tuple(
                segment for segment in self._content.parts if segment.version > version
            )
        )

    def _rows(
        self,
        manifest: _Manifest,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_keys: float = inf,
    ) -> DataFrame:
        """Read the manifest's rows, excluding those superseded by its later upserts and deletes."""
        df = prefilter(self._scan(manifest))
        if not manifest.changes:
            return df
        # Required keys are unique. Other keys may be null or skewed, so join them as a salted struct.
        is_unique = all(
            column.required for column in self.spec.fields_named(*self.spec.key)
        )
        join_keys = list(self.spec.key) if is_unique else ["_key"]
        extra_cols = {} if is_unique else {"_key": F.struct(*self.spec.key)}
        changes_manifest = _Manifest(
            tuple(segment for segment in manifest.parts if segment.changes)
        )
        changes_df = prefilter(
            self._scan(changes_manifest).filter("_change IS NOT NULL")
        ).withColumns(extra_cols)
        df = df.filter("_change IS DISTINCT FROM 'delete'").withColumns(extra_cols)
        latest_df = changes_df.groupBy(join_keys).agg(
            F.max("_version").alias("_changed_in")
        )
        max_rows = min(manifest.changes, max_keys)
        hot_keys = NO_HOT_KEYS if is_unique else None
        is_superseded = "coalesce(_version, 0) < _changed_in"
        if max_keys == inf or can_broadcast(latest_df, max_rows):
            return lookup_join(
                df,
                latest_df,
                max_rows,
                join_keys,
                "left_anti",
                hot_keys,
                F.expr(is_superseded),
            )
        # Spark would push an anti join below the batch's Bloom filter and shuffle the full history.
        joined_df = lookup_join(df, latest_df, max_rows, join_keys, "left", hot_keys)
        return joined_df.filter(f"({is_superseded}) IS NOT TRUE").drop("_changed_in")

    def _scan(self, manifest: _Manifest) -> DataFrame:
        schema = f"{self.spec.ddl}, _change string, _version bigint"
        reader = self.spark.read
        if self.spec.monthly_by:
            schema += f", write string, {MONTH_COLUMN} date"
            reader = reader.option("basePath", self._data.path)
        paths = [f"{self._data.path}/{segment.folder}" for segment in manifest.parts]
        paths += [manifest.adopted] if manifest.adopted else []
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return reader.schema(schema).parquet(*paths)

    def _conformed(
        self, rows: DataFrame, now: datetime | None = None, change: str = "NULL"
    ) -> DataFrame:
        return rows.selectExpr(
            *build_conform_exprs(rows, self.spec, now), f"string({change}) AS _change"
        )

    def _write(self, rows: DataFrame, metrics: dict[str, Column]) -> WriteResult:
        """Write the next version's data files, which are invisible to readers until committed."""
        rows = rows.selectExpr("*", f"{self.version + 1}L AS _version")
        return self._write_folder(rows, metrics)

    def _write_folder(self, rows: DataFrame, metrics: dict[str, Column]) -> WriteResult:
        time_col = self.spec.monthly_by
        if time_col:
            # Range partitioning by time and key balances tasks even when months are skewed, and
            # gives each file a narrow date range for pruning with Parquet statistics.
            rows = rows.withColumn(
                MONTH_COLUMN, truncate_to_month(time_col)
            ).repartitionByRange(time_col, *self.spec.key)
            rows = rows.sortWithinPartitions(MONTH_COLUMN, time_col)
        folder = FreshFolder(self.spark, self._data.path, "write=")
        metrics = metrics | {"_changes": F.count("_change")}
        return folder.write(rows, metrics, MONTH_COLUMN if time_col else None)

    def _commit(
        self, manifest: _Manifest, result: WriteResult, note: CommitTag | None
    ) -> WriteResult:
        if result.count:
            manifest = replace(manifest, parts=self._with_part(manifest.parts, result))
        else:
            result.folder.remove()
        if note or manifest != self._content:
            self._publish(manifest, note)
        return result

    def _with_part(
        self, segments: tuple[_Segment, ...], result: WriteResult
    ) -> tuple[_Segment, ...]:
        """Add a segment, running size-tiered compaction once its tier is full.

        Rows keep their versions, so compaction does not affect read results. The segment count
        grows logarithmically, and large segments are never rewritten to absorb small ones.
        """
        change_count = result.metrics["_changes"]
        new_segment = _Segment(
            result.folder.name, self.version + 1, change_count, result.count
        )
        tier = tuple(
            segment
            for segment in (*segments, new_segment)
            if segment.size_class == new_segment.size_class
        )
        if len(tier) < _COMPACTION_FAN_IN:
            return (*segments, new_segment)
        df = self._scan(_Manifest(tier)).select(
            *self.spec.columns, "_change", "_version"
        )
        compacted = self._write_folder(
            df.coalesce(_target_file_count(sum(segment.rows for segment in tier))), {}
        )
        return self._with_part(
            tuple(segment for segment in segments if segment not in tier), compacted
        )

    def _publish(self, manifest: _Manifest, note: CommitTag | None) -> None:
        version = self.version + 1
        tags = self.notes | dict([note] if note else [])
        metadata = {
            "version": version,
            "spec": asdict(self.spec),
            "notes": tags,
        } | asdict(manifest)
        if not self._versions.publish_text(
            f"{version:010d}.json", json.dumps(metadata)
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed after version {self.version} was read"
            )
        self.version, self.notes, self._content = version, tags, manifest


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read a path containing either a ``Table`` or plain Parquet data with any schema."""
    is_table = Folder(spark, f"{path.rstrip('/')}/versions").last_name("*.json")
    return Table.at(spark, path).read() if is_table else spark.read.parquet(path)


def _target_file_count(row_count: int) -> int:
    return row_count // _ROWS_PER_FILE + 1
