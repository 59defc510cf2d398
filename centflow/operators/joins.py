"""Salted joins for skewed keys and size-checked broadcast joins."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.session import (
    get_broadcast_row_limit,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

_HOT_KEY_SAMPLE_HITS = 100
_FEWEST_LISTED_KEYS = 1000
_MOST_LISTED_KEYS = 50_000
_SALTS_AT_THRESHOLD = 8
_MAX_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes and salt counts of the keys that have too many rows for one task."""

    hashes: tuple[int, ...] = ()
    salts: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key_cols: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key. Null keys can also be hot."""
        return _key_hash_in(key_cols, self.hashes)

    def salts_of(self, key_cols: Sequence[str]) -> Column:
        """Return the salt count for each row's key, or 1 if the key is not hot."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in zip(self.hashes, self.salts):
            hashes_by_salt_count[salt_count].append(key_hash)
        cases = (
            F.when(_key_hash_in(key_cols, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Estimate the hot keys and their salt counts from a sample of the key columns.

    The estimate only affects partitioning, never results. The limit on returned keys is at least
    the shuffle partition count, subject to a cap on plan size, so an omitted key has fewer rows
    than an average partition. Salt counts scale with key frequency, in powers of two.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)

    def get_salt_count(sample_count: int) -> int:
        target_salts = _SALTS_AT_THRESHOLD * sample_count / (threshold * fraction)
        return min(
            2 ** round(log2(target_salts)), _MAX_SALTS_PER_PARTITION * num_partitions
        )

    key_counts_df = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(F.xxhash64(*key_cols).alias("hash"))
        .count()
    )
    hot_keys_df = key_counts_df.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    counts_by_hash = dict(
        hot_keys_df.take(
            min(max(num_partitions, _FEWEST_LISTED_KEYS), _MOST_LISTED_KEYS)
        )
    )
    return HotKeys(
        tuple(counts_by_hash), tuple(map(get_salt_count, counts_by_hash.values()))
    )


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash and group by: those without maps or variants."""
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``max_rows`` is within the broadcast row limit. Assumes narrow rows."""
    return max_rows <= get_broadcast_row_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is within the broadcast row limit."""
    return F.broadcast(df) if can_broadcast(df, max_rows) else df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed table to one with few rows per key, salting the hot keys.

    The salt is a hash of each row's values and input partition ID, so it spreads even exact
    duplicates and is reproducible on task retry. Matching lookup rows are replicated for every
    salt value. ``how`` is inner, left, left_semi or left_anti. ``hot`` is either the hot keys
    or a DataFrame upstream of ``skewed_df`` from which they are cheaper to estimate.
    """
    if not isinstance(hot, HotKeys):
        hot = find_hot_keys(skewed_df if hot is None else hot, on)
    if not hot:
        return _join(skewed_df, lookup_df, on, how, condition)
    salt_count = hot.salts_of(on)
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *hashable_columns(skewed_df)), salt_count
    )
    all_salts = F.sequence(F.lit(0), salt_count - 1)
    skewed_df = skewed_df.withColumn("_salt", row_salt)
    lookup_df = lookup_df.withColumn("_salt", F.explode(all_salts))
    return _join(skewed_df, lookup_df, [*on, "_salt"], how, condition).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    max_lookup_rows: int,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    if can_broadcast(lookup_df, max_lookup_rows):
        return _join(df, F.broadcast(lookup_df), on, how, condition)
    return salted_join(df, lookup_df, on, how, hot, condition)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _key_hash_in(key_cols: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"xxhash64({', '.join(key_cols)}) IN ({hash_literals})")


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left_df.join(right_df, list(on), how)
    key_aliases = {name: f"_right_{name}" for name in on}
    keys_match = F.expr(
        " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), keys_match & condition, how
    )
    return joined_df.drop(*key_aliases.values())
