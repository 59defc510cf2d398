"""Tests for joining results back to their source documents."""

from centflow.llm.documents import with_doc_key, join_results
from tests.building import collect_sorted
from tests.test_operators import compute_max_partition_share


def test_join_results_spreads_skewed_key_and_matches_correctly(spark, huge):
    docs = spark.range(0, 3200, numPartitions=32).selectExpr(
        "if(id % 10 = 0, id, NULL) AS doc_id",
        "if(id % 100 = 1, 'other', 'same') AS text",
    )
    keyed_df = with_doc_key(docs)
    results_df = (
        keyed_df.filter("text = 'same'")
        .selectExpr("doc_key", "text AS result")
        .distinct()
    )
    joined_df = join_results(keyed_df, results_df)
    counts = collect_sorted(joined_df.groupBy("document.text", "result").count())
    assert counts == [("other", None, 32), ("same", "same", 3168)]
    assert (
        compute_max_partition_share(joined_df.filter("result IS DISTINCT FROM 'other'"))
        < 0.6
    )
