"""Joins between a batch and a table that may be thousands of times larger.

A regular join would shuffle years of history for every hourly increment. These operators
broadcast the batch's keys to prefilter the table before joining.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.operators import bloom
from centflow.operators.joins import HotKeys, can_broadcast, salted_join, union_by_name
from centflow.session import get_broadcast_row_limit
from centflow.sources.scratch import stage

# At this multiple of its design capacity, a Bloom filter still rejects 75% of non-matching rows.
_MAX_FILTER_OVERLOAD = 4

Join = Callable[[DataFrame, DataFrame], DataFrame]


def prefilter_by_keys(
    table_df: DataFrame, batch_df: DataFrame, max_batch_rows: int, on: Sequence[str]
) -> DataFrame:
    """Filter a table to the rows that may match the batch's join keys, without a shuffle.

    Small batches broadcast an eight-byte hash per key, regardless of key length, with almost no
    false positives. Batches up to 50 times larger broadcast a Bloom filter with a 0.5% false
    positive rate. Up to four times that many keys use the same filter size, with more false
    positives. Beyond that, the table is returned unfiltered.
    """
    # Cast to the table's key types, since equal numbers of different types hash differently.
    dtypes = dict(table_df.dtypes)
    keys_df = batch_df.selectExpr(
        *(f"try_cast({name} AS {dtypes[name]}) AS {name}" for name in on)
    )
    if can_broadcast(batch_df, max_batch_rows):
        key_hashes_df = F.broadcast(keys_df.select(F.xxhash64(*on).alias("_wanted")))
        return table_df.join(
            key_hashes_df, F.xxhash64(*on) == F.col("_wanted"), "left_semi"
        )
    num_shards = _bloom_filter_shard_count(batch_df, max_batch_rows)
    if not num_shards:
        return table_df
    bloom_filter = bloom.build_filter(keys_df, on, num_shards)
    return (
        bloom.might_contain(table_df, on, bloom_filter, num_shards, "_in")
        .filter("_in")
        .drop("_in")
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of the keys."""
    num_shards = _bloom_filter_shard_count(keys_df, max_keys)
    if not num_shards:
        return df, df.limit(0)
    bloom_filter = stage(bloom.build_filter(keys_df, on, num_shards)).rows
    dtypes = dict(keys_df.dtypes)
    key_exprs = [f"try_cast({name} AS {dtypes[name]})" for name in on]
    flagged_df = bloom.might_contain(df, key_exprs, bloom_filter, num_shards, "_in")
    return flagged_df.filter("_in").drop("_in"), flagged_df.filter("NOT _in").drop(
        "_in"
    )


def sparse_join(
    batch_df: DataFrame,
    max_batch_rows: int,
    matches_df: DataFrame,
    on: Sequence[str],
    join_fn: Join,
) -> DataFrame:
    """Compute ``join_fn(batch_df, matches_df)`` for a batch in which most rows have no match.

    ``matches_df`` is the output of ``prefilter_by_keys``, and the result of ``join_fn`` for each
    batch row must depend only on that row's matches. For large batches, the matches are counted
    first: small sets are broadcast, and larger ones are shuffled with only the candidate batch rows.
    """
    if can_broadcast(batch_df, max_batch_rows):
        return join_fn(batch_df, F.broadcast(matches_df))
    if not _bloom_filter_shard_count(batch_df, max_batch_rows):
        return join_fn(batch_df, matches_df)
    staged = stage(matches_df)
    if can_broadcast(staged.rows, staged.count):
        return join_fn(batch_df, F.broadcast(staged.rows))
    if 2 * staged.count > max_batch_rows:
        return join_fn(batch_df, staged.rows)
    candidates_df, unmatched_df = split_by_candidate_keys(
        batch_df, staged.rows, staged.count, on
    )
    # Stage the candidates, or Spark would push an anti join below the filter and shuffle the whole batch.
    return union_by_name(
        [
            join_fn(stage(candidates_df).rows, staged.rows),
            join_fn(unmatched_df, staged.rows.limit(0)),
        ]
    )


def probe_join(
    batch_df: DataFrame,
    max_batch_rows: int,
    table_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Join a batch of at most ``max_batch_rows`` rows to a table of any size with unique keys.

    See ``salted_join`` for ``how`` and ``hot``.
    """
    matches_df = prefilter_by_keys(table_df, batch_df, max_batch_rows, on)
    if can_broadcast(batch_df, max_batch_rows):
        # Safe to broadcast: table keys are unique, so each batch row has at most one match.
        return batch_df.join(F.broadcast(matches_df), list(on), how)
    return salted_join(batch_df, matches_df, on, how, hot)


def _bloom_filter_shard_count(keys_df: DataFrame, max_keys: int) -> int:
    """Return the shard count for a broadcast Bloom filter, or 0 if there are too many keys."""
    required_shards = bloom.required_shard_count(max_keys)
    max_shards = get_broadcast_row_limit(keys_df.sparkSession) // bloom.ROWS_PER_SHARD
    return (
        min(required_shards, max_shards)
        if required_shards <= _MAX_FILTER_OVERLOAD * max_shards
        else 0
    )
