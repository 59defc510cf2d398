"""Directory operations on any Spark-supported file system: local, HDFS or an object store."""

from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from centflow.sources.literals import create_literal_df


class Folder:
    """A Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._path_class(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme, for use in any session."""
        return self._file_system.makeQualified(self._path_class(self.path)).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        statuses = self._file_system.globStatus(self._entry(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, or None, without fetching the other names."""
        statuses = self._file_system.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the directory."""
        return self._file_system.getContentSummary(
            self._path_class(self.path)
        ).getLength()

    def listing_digest(self) -> str:
        """Return a recursive listing hash that changes if a file is added, removed or rewritten."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path_class(self.path))

    def move(self, name: str, destination: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        if not self._file_system.rename(self._entry(name), destination._entry(name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically via a rename. Return False if ``name`` already exists."""
        final_path = self._entry(name)
        if self._file_system.exists(final_path):
            return False
        temp_path = self._entry(f".draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._file_system.exists(final_path) and self._file_system.rename(
            temp_path, final_path
        )


@dataclass(frozen=True)
class WriteResult:
    """The location, schema, row count and observed metrics of a Parquet write."""

    folder: "FreshFolder"
    schema: str
    count: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back as a DataFrame."""
        if not self.count:
            return create_literal_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


class FreshFolder(Folder):
    """A directory with a unique random name. The library deletes only directories of this type."""

    def __init__(self, spark: SparkSession, parent_path: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent_path}/{self.name}")

    def write(
        self, df: DataFrame, metrics: dict[str, Column], partition_by: str | None = None
    ) -> WriteResult:
        """Write ``df`` as Parquet, computing the row count and metrics in the same pass."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        writer = df.observe(
            observation, F.expr("count(1) AS _count"), *metric_exprs
        ).write
        writer.parquet(self.path, partitionBy=partition_by)
        observed_metrics = dict(observation.get)
        schema = ", ".join(f"`{name}` {column_type}" for name, column_type in df.dtypes)
        return WriteResult(
            self, schema, observed_metrics.pop("_count"), observed_metrics
        )

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path_class(self.path), True)
