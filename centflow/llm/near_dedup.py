"""Near-duplicate clustering using SimHash over word shingles.

Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle
size forms a single shingle. Null, empty or blank text has fingerprint zero and is matched like any
other. A bit set in exactly half of the shingle hashes resolves to 0. Clustering is transitive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.components import connected_components
from centflow.llm.documents import DOC_KEY_TYPE, limit_partitions, with_doc_key
from centflow.llm.expressions import ascii_lower, bind, map_ngrams, extract_words
from centflow.llm.vantage_trees import find_similarity_edges
from centflow.operators.joins import lookup_join
from centflow.sources.scratch import scratch_scope, stage, stage_result


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``, or null if all ids in the component are null. Duplicate rows get the same
    result. ``shard_rows`` affects only task size.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, shard_rows)
    return clustered.selectExpr(
        "doc_key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int | None = None,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns."""
    clustered = _cluster_documents(docs, shingle_words, max_distance, shard_rows)
    representatives = clustered.filter("doc_key = leader").select("doc_key").distinct()
    deduped = (
        with_doc_key(docs).select("doc_key", "document").dropDuplicates(["doc_key"])
    )
    return deduped.join(representatives, "doc_key").select("document.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_key`` and ``fingerprint``, hashing shingles with XXH64 (Spark's seed of 42)."""

    def hash_words(*words: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", *words))

    def hash_shingles(words: Column) -> Column:
        shingle_hashes = map_ngrams(
            words, shingle_words, lambda shingle, _: hash_words(*shingle)
        )
        is_short = F.size(words).between(1, shingle_words - 1)
        return F.when(is_short, F.array(hash_words(words))).otherwise(shingle_hashes)

    def compute_simhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))

    hashes = bind(extract_words(ascii_lower(F.col("text"))), hash_shingles).alias(
        "hashes"
    )
    rows = with_doc_key(docs).select("doc_key", hashes)
    return rows.mapInArrow(
        compute_simhashes, f"doc_key {DOC_KEY_TYPE}, fingerprint long"
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return, for each list, the bits set in more than half of its hashes."""
    sizes = hash_lists.value_lengths().to_numpy()
    non_empty = sizes > 0
    offsets = (np.cumsum(sizes) - sizes)[non_empty]
    hashes = hash_lists.flatten().to_numpy().astype("<i8", copy=False)
    fingerprints = np.zeros(len(sizes), np.uint64)
    for byte in range(8):
        byte_plane = np.ascontiguousarray(hashes.view(np.uint8)[byte::8])
        for bit in range(8):
            bit_counts = np.add.reduceat(
                (byte_plane >> bit) & 1, offsets, dtype=np.int32
            )
            is_set = (bit_counts > sizes[non_empty] // 2).astype(np.uint64)
            fingerprints[non_empty] |= is_set << (8 * byte + bit)
    return pa.array(fingerprints.view(np.int64))


@scratch_scope()
def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int | None
) -> DataFrame:
    """Return each row's ``doc_key``, ``fingerprint`` and cluster representative key (``leader``).

    Rows that share a fingerprint are collapsed to a single point before the similarity search.
    """
    fingerprints = stage(_compute_fingerprints(docs, shingle_words))
    min_key = F.min(F.struct(F.isnull("doc_key.id").alias("unnamed"), "doc_key")).alias(
        "first"
    )
    distinct = fingerprints.rows.groupBy("fingerprint").agg(
        min_key, F.count("*").alias("holders")
    )
    points = stage(limit_partitions(distinct, fingerprints.count))
    edges = find_similarity_edges(
        points.rows, points.count, max_distance, shard_rows=shard_rows
    )
    nodes = connected_components(edges)
    components = nodes.rows.withColumnRenamed("node", "fingerprint")
    duplicates = stage(
        lookup_join(points.rows, components, nodes.count, ["fingerprint"], "left")
        .filter("holders > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = duplicates.rows.groupBy("component").agg(
        F.min("first")["doc_key"].alias("leader")
    )
    cluster_lookup = lookup_join(
        duplicates.rows.drop("first"), representatives, duplicates.count, ["component"]
    )
    clustered = lookup_join(
        fingerprints.rows,
        cluster_lookup.drop("component"),
        duplicates.count,
        ["fingerprint"],
        "left",
    )
    return stage_result(
        clustered.withColumn("leader", F.coalesce("leader", "doc_key"))
    ).rows
