"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond a single machine.

All bits for a key are in one 64-bit word (a blocked filter; see Putze, Sanders and Singler, 2007).
Building takes one ``bit_or`` per word, and a membership test is a single-row lookup. At 16 bits per
key, the false positive rate is about 1 in 200.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.operators.joins import broadcast_if_small

_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6
_WORDS_PER_SHARD = 512
# A shard takes as much memory as this many narrow rows of a broadcast table.
ROWS_PER_SHARD = 40


def required_shard_count(key_count: int) -> int:
    """Return the number of 4 KB shards needed for a filter over ``key_count`` keys."""
    return max(1, ceil(key_count / (_KEYS_PER_WORD * _WORDS_PER_SHARD)))


def build_filter(
    df: DataFrame, key_columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Build a Bloom filter over ``key_columns``: one row per ``shard``, with a ``words`` array."""
    key_masks = _with_word_and_mask(df, key_columns, num_shards).select(
        "_word", "_mask"
    )
    zero_masks = df.sparkSession.range(num_shards * _WORDS_PER_SHARD).selectExpr(
        "id", "0L"
    )
    words = (
        key_masks.union(zero_masks)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("_word", "bits")))
    shard = F.expr(f"_word div {_WORDS_PER_SHARD} AS shard")
    return words.groupBy(shard).agg(sorted_words["bits"].alias("words"))


def might_contain(
    df: DataFrame,
    key_columns: Sequence[str],
    bloom_filter: DataFrame,
    num_shards: int,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, which is false only if the row's key is definitely not in the filter.

    Distinct keys hash evenly over the shards, so the join is balanced with or without a broadcast.
    """
    hashed = _with_word_and_mask(df, key_columns, num_shards)
    hashed = hashed.withColumn("shard", F.expr(f"_word div {_WORDS_PER_SHARD}"))
    joined = hashed.join(
        broadcast_if_small(bloom_filter, num_shards * ROWS_PER_SHARD), "shard", "left"
    )
    all_bits_set = F.expr(f"(words[int(_word % {_WORDS_PER_SHARD})] & _mask) = _mask")
    return joined.select(*df.columns, all_bits_set.alias(output_column))


def _with_word_and_mask(
    df: DataFrame, key_columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Add each key's word index and its bitmask within that word."""
    bit_exprs = [
        f"shiftleft(1L, int((_hash >> {6 * i}) & 63))" for i in range(_BITS_SET_PER_KEY)
    ]
    key_sql = ", ".join(key_columns)
    hashed = df.selectExpr("*", f"xxhash64('bits', {key_sql}) AS _hash")
    return hashed.selectExpr(
        *df.columns,
        f"pmod(xxhash64({key_sql}), {num_shards * _WORDS_PER_SHARD}L) AS _word",
        f"{' | '.join(bit_exprs)} AS _mask",
    )
