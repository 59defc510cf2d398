"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks as its representative the node with the smallest hash among
itself and its neighbors. In expectation this removes at least a quarter of the nodes of any graph,
so even a long chain converges in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import limit_partitions
from centflow.operators.joins import lookup_join
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage


def connected_components(edges_df: DataFrame) -> WriteResult:
    """Return ``node`` and ``component`` for each endpoint (``a``, ``b``), ignoring self-loops.

    Each component is labeled with one of its nodes. To limit skew, high-degree nodes are aggregated
    map-side before any shuffle and salted in joins. Each iteration is staged to shared storage.
    """
    edges = stage(_normalize_edges(edges_df))
    iterations = [_select_representatives(edges, 0)]
    while (edges := _contract_edges(edges, iterations[-1])).count:
        iterations.append(_select_representatives(edges, len(iterations)))
    labels = iterations.pop()
    for representatives in reversed(iterations):
        final_labels = labels.rows.selectExpr("node AS component", "component AS final")
        joined = lookup_join(
            representatives.rows, final_labels, labels.count, ["component"], "left"
        )
        labels = stage(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )


def _select_representatives(edges: WriteResult, seed: int) -> WriteResult:
    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    min_endpoint = F.least(*hashed_endpoints)
    candidates = edges.rows.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    representatives = candidates.groupBy("node").agg(
        F.min("first")["node"].alias("component")
    )
    return stage(limit_partitions(representatives, 2 * edges.count))


def _contract_edges(edges: WriteResult, representatives: WriteResult) -> WriteResult:
    df = edges.rows
    for endpoint in "ab":
        joined = lookup_join(
            df,
            representatives.rows.withColumnRenamed("node", endpoint),
            representatives.count,
            [endpoint],
        )
        df = joined.withColumnRenamed("component", f"head_{endpoint}")
    contracted = _normalize_edges(df.selectExpr("head_a AS a", "head_b AS b"))
    return stage(limit_partitions(contracted.distinct(), edges.count))
