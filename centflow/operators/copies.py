"""Operators to drop exact duplicates, or carry them through joins as a single row with a count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.operators.joins import hashable_columns, union_by_name
from centflow.operators.probes import split_by_candidate_keys
from centflow.session import get_shuffle_partitions
from centflow.sources.scratch import stage

_COPIES_PER_CHUNK = 10_000
_MICROSECOND_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT = {
    "timestampFormat": f"{_MICROSECOND_PATTERN}XXX",
    "timestampNTZFormat": _MICROSECOND_PATTERN,
}


def deduplicate_rows(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop exact duplicates from a large table that is mostly unique on ``key_columns``.

    Key hashes are shuffled instead of full rows. Rows with a duplicate hash are then compared on
    all columns, so the result is exact.
    """
    hashed = rows.withColumn("_key_hash", F.xxhash64(*key_columns))
    duplicate_hashes = stage(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    if not duplicate_hashes.count:
        return rows
    candidates, unique = split_by_candidate_keys(
        hashed, duplicate_hashes.rows, duplicate_hashes.count, ["_key_hash"]
    )
    return union_by_name(
        [candidates.drop("_key_hash").distinct(), unique.drop("_key_hash")]
    )


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in column ``name``."""
    hashable = hashable_columns(rows)
    unhashable = [column for column in rows.columns if column not in hashable]
    json_keys = [
        F.to_json(F.struct(column), _TIMESTAMP_FORMAT) for column in unhashable
    ]
    first_values = [F.first(column).alias(column) for column in unhashable]
    counted = rows.groupBy(*hashable, *json_keys).agg(
        F.count("*").alias(name), *first_values
    )
    return counted.select(*rows.columns, name)


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a zero-based index in ``copy_no``.

    Each row's copies are first split into chunks and repartitioned, so no single task has to
    generate a very large number of copies.
    """
    with_counts = rows.withColumn("_times", num_copies.cast("bigint")).filter(
        "_times > 0"
    )
    chunks = with_counts.withColumn(
        "_first",
        F.expr(f"explode(sequence(0L, greatest(_times - 1, 0), {_COPIES_PER_CHUNK}L))"),
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, _times) - 1))"
    )
    return repartitioned.withColumn("copy_no", copy_index).drop("_times", "_first")
