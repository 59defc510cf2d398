"""Exact Hamming-distance similarity search over 64-bit fingerprints using vantage-point trees.

Each node has a radius and a vantage point chosen from its fingerprints. By the triangle inequality,
two points within ``reach`` of each other differ by at most ``reach`` in their distance from it.
Both therefore fall in the outer branch, beyond the radius, or in the inner branch, which overlaps
the boundary by ``reach``. No comparisons across branches are needed. Spark splits nodes until they
fit in a task, and each task builds the rest of its subtree in ``shard_search``.

Distances over 64 bits concentrate around 32, so with a reach of 3 every split would replicate 29%
of a node. Each tree therefore uses its own subset of the bits: with two trees, a pair that differs
in three bits differs in at most one bit in one of them. A split then replicates 14%. Candidate
pairs are always verified on all bits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import limit_partitions
from centflow.llm.shard_search import find_component_roots, split
from centflow.operators.joins import lookup_join, union_by_name
from centflow.session import get_shuffle_partitions
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage

_SMALLEST_SHARD, _LARGEST_SHARD = 1 << 14, 1 << 21
_POINT_COLUMNS = ("mask", "node", "fingerprint")
_LEVELS_PER_PASS = 6
_SPLITS_PER_PASS = 2**_LEVELS_PER_PASS - 1
_SAMPLE_POINTS = 4096
# Target slightly less than the shard size, or sampling error would often force another pass.
_SAMPLING_MARGIN = 0.85


def find_similarity_edges(
    fingerprints_df: DataFrame,
    row_count: int,
    max_distance: int,
    num_trees: int = 2,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_distance``.

    The input has ``row_count`` distinct ``fingerprint`` values. Each shard emits at most one edge
    per fingerprint. ``num_trees`` and ``shard_rows`` do not affect the connected components.
    """
    if shard_rows is None:
        rows_per_partition = row_count // get_shuffle_partitions(
            fingerprints_df.sparkSession
        )
        shard_rows = min(max(rows_per_partition, _SMALLEST_SHARD), _LARGEST_SHARD)
    reach = max_distance // num_trees
    masks = np.uint64(
        [sum(1 << bit for bit in range(n, 64, num_trees)) for n in range(num_trees)]
    )
    mask_array = F.array(
        *(F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist())
    )
    points_df = fingerprints_df.withColumn("mask", F.explode(mask_array)).withColumn(
        "node", F.col("mask")
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        mask = shard["mask"][0].as_py() % (1 << 64)
        roots = points[
            find_component_roots(points.view(np.uint64), mask, reach, max_distance)
        ]
        return pa.table({"a": roots, "b": points}).filter(roots != points)

    shards_df = partition_into_shards(
        points_df.select(*_POINT_COLUMNS), num_trees * row_count, reach, shard_rows
    )
    return shards_df.groupBy("mask", "node").applyInArrow(
        search_shard, "a long, b long"
    )


def partition_into_shards(
    points_df: DataFrame, row_count: int, reach: int, shard_rows: int
) -> DataFrame:
    """Partition ``row_count`` points until each ``node`` holds at most about ``shard_rows``.

    Each pass descends several tree levels. The splits of an oversized node are chosen from a
    sample, which affects only how balanced the branches are: every split is exact for all points.
    """
    shard_dfs = []
    while True:
        node_sizes_df = points_df.groupBy("node").agg(F.count("*").alias("size"))
        oversized_nodes = stage(
            limit_partitions(
                node_sizes_df.filter(F.col("size") > shard_rows), row_count
            )
        )
        if not oversized_nodes.count:
            return union_by_name([*shard_dfs, points_df])
        shard_dfs.append(
            lookup_join(
                points_df,
                oversized_nodes.rows,
                oversized_nodes.count,
                ["node"],
                "left_anti",
            )
        )
        subtrees = stage(
            limit_partitions(
                _build_subtrees(points_df, oversized_nodes, reach, shard_rows),
                row_count,
            )
        )
        joined_df = lookup_join(
            points_df, subtrees.rows, subtrees.count * _SPLITS_PER_PASS, ["node"]
        )
        target_indices = F.when(
            F.isnull("splits"), _assign_tiles(shard_rows)
        ).otherwise(_route_to_leaves(reach))
        routed_df = joined_df.withColumn("place", F.explode(target_indices)).selectExpr(
            "mask",
            "xxhash64(node, place) AS node",
            "fingerprint",
            "splits IS NULL AS arrived",
        )
        staged = stage(routed_df, going_on=F.expr("count_if(NOT arrived)"))
        shard_dfs.append(staged.rows.filter("arrived").select(*_POINT_COLUMNS))
        points_df = staged.rows.filter("NOT arrived").select(*_POINT_COLUMNS)
        row_count = staged.metrics["going_on"]


def _build_subtrees(
    points_df: DataFrame, oversized_nodes: WriteResult, reach: int, shard_rows: int
) -> DataFrame:
    """Return each oversized ``node`` with its ``size`` and ``splits`` (null if it cannot be split).

    ``splits`` is an array-backed binary tree: index n has children 2n + 1 and 2n + 2, and leaves
    are null.
    """

    def build_subtree(sample: pa.Table) -> pa.Table:
        mask, node, size = (
            sample[name][0].as_py() for name in ("mask", "node", "size")
        )
        rng = np.random.default_rng(0)
        splits = [None] * _SPLITS_PER_PASS
        points_by_index = {
            0: np.sort(sample["fingerprint"].to_numpy() & mask).view(np.uint64)
        }
        max_leaf_samples = max(
            1, _SAMPLING_MARGIN * shard_rows * sample.num_rows / size
        )
        for index in range(_SPLITS_PER_PASS):
            points = points_by_index.get(index, ())
            if len(points) > max_leaf_samples and (
                node_split := split(points, reach, rng)
            ):
                splits[index] = {
                    "vantage": node_split.vantage.view(np.int64),
                    "radius": node_split.radius,
                }
                points_by_index[2 * index + 1], points_by_index[2 * index + 2] = (
                    points[branch] for branch in node_split.branches
                )
        splits_type = pa.list_(pa.struct({"vantage": pa.int64(), "radius": pa.int32()}))
        splits_array = pa.array([splits if splits[0] else None], splits_type)
        return pa.table({"node": [node], "size": [size], "splits": splits_array})

    joined_df = lookup_join(
        points_df, oversized_nodes.rows, oversized_nodes.count, ["node"]
    )
    sampled_df = joined_df.filter(
        f"pmod(xxhash64(node, fingerprint), size) < {_SAMPLE_POINTS}"
    )
    schema = "node long, size long, splits array<struct<vantage: long, radius: int>>"
    return sampled_df.groupBy("node").applyInArrow(build_subtree, schema)


def _route_to_leaves(reach: int) -> Column:
    """Return a point's leaf indices in ``splits``, following the inner branch, the outer or both."""

    def descend(index: Column) -> Column:
        node_split = F.col("splits")[index]
        differing_bits = (
            F.col("fingerprint")
            .bitwiseAND(F.col("mask"))
            .bitwiseXOR(node_split["vantage"])
        )
        excess_distance = F.bit_count(differing_bits) - node_split["radius"]
        first_child, last_child = (
            2 * index + 1 + (excess_distance > limit).cast("int")
            for limit in (reach, 0)
        )
        return F.when(node_split.isNull(), F.array(index)).otherwise(
            F.sequence(first_child, last_child)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_LEVELS_PER_PASS)),
        F.array(F.lit(0)),
        lambda indices, _: F.flatten(F.transform(indices, descend)),
    )


def _assign_tiles(shard_rows: int) -> Column:
    """Return a point's tile indices in a dense cluster (an oversized node that cannot be split).

    The cluster is hashed into buckets, and each pair of buckets gets its own shard. This covers
    every pair of points while keeping each shard small enough for a task.
    """
    num_buckets = F.ceil(2 * F.col("size") / shard_rows)
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda other_bucket: F.least(bucket, other_bucket) * num_buckets
        + F.greatest(bucket, other_bucket),
    )
