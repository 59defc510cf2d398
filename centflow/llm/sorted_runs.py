"""An LSM-style store of keyed rows, organized as levels of sorted runs with tiered compaction.

Each run is a regular Spark table, bucketed and sorted by the key. Joining a batch to the runs and
compacting runs therefore shuffles only the batch, regardless of the size of the runs.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from centflow.errors import ConcurrentWriteError
from centflow.session import get_shuffle_partitions
from centflow.sources.files import Folder, FreshFolder
from centflow.sources.literals import create_literal_df


@dataclass(frozen=True)
class Run:
    """A folder of sorted buckets. ``level`` is the number of times its rows have been compacted."""

    folder: str
    level: int


class SortedRuns:
    """The sorted runs stored under a path, as of the last committed ``add``.

    ``merge`` reduces the rows of several runs to those to retain for each key. It is applied
    whenever a level reaches ``runs_per_level`` runs, so a row is rewritten once per level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        runs_per_level: int,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._schema = schema
        self._key = key
        self._merge = merge
        self._runs_per_level = runs_per_level
        self._folder = Folder(spark, Folder(spark, path).absolute_path())
        self._written_here: dict[Run, FreshFolder] = {}
        latest_manifest_name = self._folder.last_name("*.json")
        manifest = (
            json.loads(self._folder.read_text(latest_manifest_name))
            if latest_manifest_name
            else {}
        )
        self.batches: int = manifest.get("batches", 0)
        self.runs = [Run(**run) for run in manifest.get("runs", [])]
        self._buckets: int = manifest.get("buckets", get_shuffle_partitions(spark))

    def anti_join(self, df: DataFrame, condition: Column) -> DataFrame:
        """Return the rows of ``df`` whose key matches no stored row satisfying ``condition``."""
        for run in self.runs:
            keys_df = self._read([run]).filter(condition).select(self._key)
            df = df.join(keys_df.hint("merge"), self._key, "left_anti")
        return df

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as a new run and compact full levels in a single atomic commit.

        Runs written by this instance are deleted once compacted, so read again after this call.
        """
        runs, level = [*self.runs, self._write(df, 0)], 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self._runs_per_level
        ):
            level += 1
            compacted_run = self._write(self._merge(self._read(level_runs)), level)
            runs = [*(run for run in runs if run not in level_runs), compacted_run]
        batch_count = self.batches + 1
        manifest = {
            "batches": batch_count,
            "buckets": self._buckets,
            "runs": list(map(asdict, runs)),
        }
        if not self._folder.publish_text(
            f"{batch_count:010d}.json", json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self._folder.path} already has a batch {batch_count}"
            )
        self.batches, self.runs = batch_count, runs
        for run in set(self._written_here) - set(runs):
            self._written_here.pop(run).remove()

    def read(self) -> DataFrame:
        """Read all runs and merge them into one DataFrame."""
        return self._merge(self._read(self.runs))

    def _write(self, df: DataFrame, level: int) -> Run:
        folder = FreshFolder(self._spark, self._folder.path, f"level-{level}-")
        with self._passing_table() as table_name:
            writer = df.write.bucketBy(self._buckets, self._key).sortBy(self._key)
            writer.saveAsTable(table_name, format="parquet", path=folder.path)
        run = Run(folder.name, level)
        self._written_here[run] = folder
        return run

    def _read(self, runs: list[Run]) -> DataFrame:
        """Read runs as one bucketed table, so each task reads the same bucket from every run.

        A union is unsafe here: Spark 4.1 can plan it as bucket-aligned and then only concatenate
        the partitions.
        """
        if not runs:
            return create_literal_df(self._spark, [], self._schema)
        folders = ",".join(run.folder for run in runs)
        location = f"{self._folder.path}/{{{folders}}}".replace("'", r"\'")
        with self._passing_table() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet CLUSTERED BY ({self._key})"
                f" SORTED BY ({self._key}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary name for an external table, which Spark needs for bucketing metadata.

        The table is dropped on exit, but its files are kept.
        """
        table_name = f"centflow_run_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
