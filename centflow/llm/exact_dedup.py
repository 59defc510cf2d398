"""Exact deduplication that resolves the largest duplicate groups without shuffling them.

Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and
blank texts form one group. Each group keeps the longest original text, with ties broken by smallest
ID. Identical rows all count towards the group size, but at most one of them is kept.

A Misra-Gries summary finds candidate heavy-hitter digests. An exact count verifies them and selects
each group's winning row, which is broadcast. Only the remaining digests are shuffled, and none of
those accounts for more than ``1 / (counters + 1)`` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key
from centflow.llm.expressions import WHITESPACE_PATTERN
from centflow.llm.heavy_hitters import misra_gries
from centflow.session import get_shuffle_partitions
from centflow.sources.files import WriteResult
from centflow.sources.scratch import scratch_scope, stage, stage_result

_COUNTERS_PER_PARTITION = 4
_MIN_COUNTERS = 256
_MAX_COUNTERS = 100_000


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``counters`` bounds the broadcast size and does not affect the result. It defaults to four per
    shuffle partition, capped at 100,000, so that no shuffled group dominates its partition.
    """
    digests = _stage_digests(docs)
    joined = digests.rows.join(
        _find_heavy_hitter_winners(digests, counters), "digest", "left"
    )
    frequent_df = joined.filter("winner IS NOT NULL").withColumns(
        {
            "keep_id": F.col("winner.doc_id"),
            "kept": F.col("row_id") == F.col("winner.row_id"),
        }
    )
    rank_window = _dedup_window(F.col("row_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_df = joined.filter("winner IS NULL").withColumns(
        {
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    text_sha256 = F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    result = frequent_df.unionByName(infrequent_df)
    return result.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all original columns."""
    with scratch_scope():
        winners = _find_heavy_hitter_winners(_stage_digests(docs), counters)
    candidates = (
        _with_digest(docs)
        .join(winners, "digest", "left")
        .filter(
            "winner IS NULL OR (doc_id <=> winner.doc_id AND -length = winner.shortness)"
        )
    )
    ranked = candidates.withColumn(
        "place", F.row_number().over(_dedup_window(F.col("doc_key")))
    )
    return ranked.filter("place = 1").select("document.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2(F.regexp_replace("text", WHITESPACE_PATTERN, ""), 256))
    return with_doc_key(docs).withColumns(
        {"digest": digest, "length": F.length("text")}
    )


def _stage_digests(docs: DataFrame) -> WriteResult:
    """Stage digests with a ``row_id`` that distinguishes identical rows and is stable once written."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    return stage(_with_digest(docs).select("doc_id", "digest", "length", row_id))


def _dedup_sort_keys() -> list[Column]:
    """Return sort keys that rank the row to keep first: longest text, then smallest ID, nulls last."""
    negative_length = (-F.col("length")).alias("shortness")
    return [negative_length, F.isnull("doc_id").alias("unnamed"), F.col("doc_id")]


def _dedup_window(tiebreaker: Column) -> WindowSpec:
    return Window.partitionBy("digest").orderBy(*_dedup_sort_keys(), tiebreaker)


def _find_heavy_hitter_winners(digests: WriteResult, counters: int | None) -> DataFrame:
    """Return a broadcast of ``digest``, ``group_size`` and ``winner`` for up to ``counters`` groups."""
    if counters is None:
        target_counters = _COUNTERS_PER_PARTITION * get_shuffle_partitions(
            digests.rows.sparkSession
        )
        counters = min(max(target_counters, _MIN_COUNTERS), _MAX_COUNTERS)
    hashed = digests.rows.withColumn("item", F.xxhash64("digest"))
    candidates = misra_gries(hashed, digests.count, counters)
    heavy_hitters = (
        hashed.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(*_dedup_sort_keys(), "row_id")).alias("winner"),
        )
        .filter(F.col("group_size") > max(1, digests.count // (counters + 1)))
    )
    return F.broadcast(stage_result(heavy_hitters).rows)
