"""Test the generic operators against brute-force results on random data with one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from centflow.operators import bloom
from centflow.operators.copies import repeat_rows, deduplicate_rows
from centflow.operators.first_fit import first_fit
from centflow.operators.intervals import interval_join
from centflow.operators.joins import (
    NO_HOT_KEYS,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from centflow.operators.medians import weighted_median
from centflow.operators.probes import prefilter_by_keys, probe_join, sparse_join
from centflow.operators.sampling import stratified_sample
from centflow.operators.sequences import with_position_and_neighbours
from centflow.session import BROADCAST_ROWS_KEY, HOT_KEY_ROWS_KEY
from tests.building import get_physical_plan, collect_sorted, count_shuffled_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def sample_skewed_key(rng: random.Random, num_other_keys: int = 60) -> int:
    return 0 if rng.random() < 0.4 else rng.randint(1, num_other_keys)


def compute_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(frame, draw, huge, how):
    skewed_df = frame(
        "key int, n int",
        [(sample_skewed_key(draw) if n % 9 else None, n % 150) for n in range(200)],
    )
    lookup_df = frame(
        "key int, label string", [(0, "a"), (0, "b"), (None, "c"), (3, "d"), (99, "e")]
    )
    assert collect_sorted(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_detected_and_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000).selectExpr("if(id < 50000, 0, id) AS key", "id")
    lookup_df = spark.range(60_000).toDF("key")
    assert len(find_hot_keys(skewed_df, ["key"]).hashes) == 1
    assert not find_hot_keys(lookup_df, ["key"])
    assert compute_max_partition_share(skewed_df.join(lookup_df, "key")) > 0.8
    assert (
        compute_max_partition_share(salted_join(skewed_df, lookup_df, ["key"])) < 0.45
    )


def test_salt_count_scales_with_key_frequency(spark, configure):
    configure({HOT_KEY_ROWS_KEY: "100", "spark.sql.shuffle.partitions": "500"})
    df = spark.range(3400).selectExpr("if(id < 3200, 0, if(id < 3300, 1, id)) AS key")
    salt_counts = df.select("key", find_hot_keys(df, ["key"]).salts_of(["key"])).filter(
        "key <= 3300"
    )
    assert sorted(set(salt_counts.collect())) == [(0, 256), (1, 8), (3300, 1)]


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, huge):
    duplicates_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "id div 3200 AS key"
    )
    assert (
        compute_max_partition_share(
            salted_join(duplicates_df, spark.range(5).toDF("key"), ["key"])
        )
        < 0.6
    )


def test_lookup_join_broadcasts_only_up_to_threshold(spark, huge, configure):
    configure({BROADCAST_ROWS_KEY: "10"})
    df, lookup_df = spark.range(5), spark.range(10)
    assert "Broadcast" in get_physical_plan(lookup_join(df, lookup_df, 10, ["id"]))
    assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup_df, 11, ["id"]))


@pytest.mark.parametrize(
    ("bound", "filtered", "shuffled"),
    [(1000, False, False), (100, True, True), (0, False, True)],
)
def test_probe_join_strategies_match_plain_join(
    spark, huge, configure, bound, filtered, shuffled
):
    configure({BROADCAST_ROWS_KEY: str(bound)})
    batch_df = spark.range(300).selectExpr(
        "int(nullif(id div 2 * 50, 100)) AS key", "id"
    )
    stored_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = probe_join(batch_df, 300, stored_df, ["key"], "left", NO_HOT_KEYS)
    plan = get_physical_plan(joined_df)
    assert ("bit_or" in plan, "SortMergeJoin" in plan) == (filtered, shuffled)
    assert collect_sorted(joined_df) == collect_sorted(
        batch_df.join(stored_df, "key", "left")
    )


def test_prefilter_drops_rows_when_batch_exceeds_max_filter_size(spark, configure):
    configure({BROADCAST_ROWS_KEY: str(bloom.ROWS_PER_SHARD)})
    assert bloom.required_shard_count(3000) > 1
    candidates = collect_sorted(
        prefilter_by_keys(spark.range(9000), spark.range(3000), 3000, ["id"])
    )
    assert candidates[:3000] == [(n,) for n in range(3000)] and len(candidates) < 3300


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    ("bound", "matches", "divided", "shuffled"),
    [
        (1000, 200, False, False),
        (100, 50, False, False),
        (100, 200, True, True),
        (100, 900, False, True),
        (0, 200, False, True),
    ],
)
def test_sparse_join_strategies_match_plain_join(
    spark, huge, configure, how, bound, matches, divided, shuffled
):
    configure({BROADCAST_ROWS_KEY: str(bound)})
    batch_df = spark.range(1000).selectExpr(
        "int(nullif(id div 3, 6)) AS key", "id div 2 AS n"
    )
    stored_df = spark.range(matches).selectExpr(
        "nullif(id div 2 * 3, 9) AS key", "-id AS value"
    )
    joined_df = sparse_join(
        batch_df,
        1000,
        stored_df,
        ["key"],
        lambda left, right: left.join(right, "key", how),
    )
    plan = get_physical_plan(joined_df)
    assert ("Union" in plan, "SortMergeJoin" in plan) == (divided, shuffled)
    assert collect_sorted(joined_df) == collect_sorted(
        batch_df.join(stored_df, "key", how)
    )


def test_sparse_join_skips_shuffle_for_definite_non_matches(spark, huge, configure):
    configure({BROADCAST_ROWS_KEY: "40", "spark.sql.adaptive.enabled": "false"})
    batch_df = spark.range(1000)
    stored_df = spark.range(50)
    unmatched_df = sparse_join(
        batch_df,
        1000,
        stored_df,
        ["id"],
        lambda left, right: left.join(right, "id", "left_anti"),
    )
    assert collect_sorted(unmatched_df) == [(n,) for n in range(50, 1000)]
    assert count_shuffled_rows(unmatched_df, "id") < 120


def test_deduplicate_rows_drops_only_exact_duplicates(frame, any_size):
    unique_rows = [(n, "a") for n in range(50)]
    for extra_rows in (
        [],
        [(1, "a"), (1, "a"), (2, "b"), (None, "a"), (None, "a"), (None, None)],
    ):
        df = frame("key int, note string", unique_rows + extra_rows)
        assert collect_sorted(deduplicate_rows(df, ["key"])) == collect_sorted(
            df.distinct()
        )


@pytest.mark.parametrize("key", [["key"], []])
def test_position_and_neighbours_match_python_reference(frame, draw, any_size, key):
    rows = [
        (sample_skewed_key(draw) or None, n, n if draw.random() < 0.03 else None)
        for n in range(300)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if key else "all"].append(row)
    expected = {}
    for group in groups.values():
        values = [value for _, _, value in group if value is not None]
        for index, (_, n, _) in enumerate(group):
            preceding = [v for v in values if v < n]
            following = [v for v in values if v > n]
            expected[n] = (
                index + 1,
                max(preceding, default=None),
                min(following, default=None),
            )
    draw.shuffle(rows)
    result = with_position_and_neighbours(
        frame("key int, n int, x int", rows), key, ["n"], {"a": "x"}, {"z": "x"}
    )
    assert collect_sorted(result, "n", "position", "a", "z") == [
        (n, *expected[n]) for n in range(300)
    ]


def test_salted_join_and_window_are_deterministic_after_shuffle_output_loss(
    spark, huge
):
    skewed_df = spark.range(500).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = salted_join(skewed_df, spark.range(500).toDF("key"), ["key"])
    numbered_df = with_position_and_neighbours(
        joined_df, ["key"], ["id"], before={"previous": "id"}
    )
    first_result = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(first_result) == 500 and sorted(numbered_df.collect()) == first_result


def test_interval_join_matches_brute_force(frame, draw, any_size):
    intervals = [
        (sample_skewed_key(draw, 3), n, draw.randint(-50, 500)) for n in range(60)
    ]
    intervals = [
        (key, n, start, start + draw.choice([0, 1, 5, 90]))
        for key, n, start in intervals
    ]
    intervals += [(0, 60, None, 0), (1, 61, 400, None), (2, 62, None, None)]
    timestamps = [
        None,
        -(10**15),
        10**15,
        *(bound for interval in intervals for bound in interval[2:]),
    ]
    points = [
        (sample_skewed_key(draw, 4), n, ts) for n, ts in enumerate(timestamps * 2)
    ]
    expected = []
    for key, point_id, ts in points:
        matching_ids = [
            interval_id
            for interval_key, interval_id, start, end in intervals
            if interval_key == key and ts is not None
            if (start is None or start <= ts) and (end is None or ts < end)
        ]
        expected += [(point_id, interval_id) for interval_id in matching_ids or [None]]
    joined_df = interval_join(
        frame("key int, point int, at bigint", points),
        F.col("at"),
        frame("key int, span int, a bigint, z bigint", intervals),
        F.col("a"),
        F.col("z"),
        on=["key"],
        how="left",
    )
    assert collect_sorted(joined_df, "point", "span") == expected


def test_first_fit_matches_linear_scan(frame, draw):
    slot_ids = [n for n in range(200) if n % 70 < 30]
    slots = [(key, n, int(draw.paretovariate(1))) for key in (0, 1) for n in slot_ids]
    items = [
        (n, sample_skewed_key(draw, 2), draw.randint(0, 210), draw.randint(1, 40))
        for n in range(300)
    ]
    expected = []
    for n, key, start, size in items:
        eligible_slots = [
            slot
            for k, slot, capacity in slots
            if k == key and slot >= start and capacity >= size
        ]
        expected.append((n, min(eligible_slots, default=None)))
    assigned_df = first_fit(
        frame("n int, key int, earliest bigint, size bigint", items),
        frame("key int, slot bigint, capacity bigint", slots),
        "key",
    )
    assert collect_sorted(assigned_df, "n", "slot") == expected


@pytest.mark.parametrize("width", [0.5, 1000.0])
def test_weighted_median_is_exact(frame, draw, width):
    rows = [
        (sample_skewed_key(draw), draw.randint(-40, 40) / 4, draw.randint(1, 3))
        for _ in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight
    medians = weighted_median(
        frame("key int, x double, weight bigint", rows), "key", "x", width
    )
    assert collect_sorted(medians) == sorted(
        (k, statistics.median(v), len(v)) for k, v in values_by_key.items()
    )


def test_repeat_rows_spreads_large_counts_across_partitions(frame):
    df = frame("name string, times int", [("none", 0), ("one", 1), ("many", 200_001)])
    repeated_df = repeat_rows(df, F.col("times"))
    counts = repeated_df.groupBy("name").agg(
        F.count_distinct("copy_no"), F.count("*"), F.max("copy_no")
    )
    assert collect_sorted(counts) == [
        ("many", 200_001, 200_001, 200_000),
        ("one", 1, 1, 0),
    ]
    assert compute_max_partition_share(repeated_df) < 0.5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_shards = bloom.required_shard_count(20_000)
    bloom_filter = bloom.build_filter(spark.range(20_000), ["id"], num_shards)
    probed_df = bloom.might_contain(
        spark.range(70_000), ["id"], bloom_filter, num_shards, "maybe"
    )
    count_exprs = (
        "count_if(maybe AND id < 20000)",
        "count_if(maybe AND id >= 20000)",
        "count(maybe)",
    )
    true_positives, false_positives, non_null_count = probed_df.selectExpr(
        *count_exprs
    ).first()
    assert (true_positives, non_null_count) == (20_000, 70_000)
    assert false_positives < 0.01 * 50_000


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, any_size
):
    df = spark.range(5101).selectExpr(
        "id", "int(sign(id - 5000)) + id div 5051 AS stratum"
    )
    sample = collect_sorted(
        stratified_sample(df, "stratum", "id", Fraction(2, 100), seed=1)
    )
    assert Counter(row[1:] for row in sample) == {
        (-1, 5000, 100): 100,
        (0, 1, 1): 1,
        (1, 50, 1): 1,
        (2, 50, 1): 1,
    }
    assert abs(sum(row[0] < 2500 for row in sample) - 50) <= 30
    repartitioned_df = df.repartition(7)
    assert (
        collect_sorted(
            stratified_sample(repartitioned_df, "stratum", "id", Fraction(2, 100), 1)
        )
        == sample
    )
