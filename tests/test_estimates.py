"""Validate sketches against exact results and models against held-out data."""

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from centflow.models import verification, volume
from centflow.plans import estimates, reports
from centflow.plans.snapshot import Snapshot
from centflow.reports import revenue, summaries
from tests.building import NOW, make_target_row, collect_sorted, write_snapshot
from tests.colliding import generate_colliding_tables
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    """Return the path to sample tables with enough history for model training."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, sample, tmp_path_factory) -> str:
    """Return the path to the sample tables or to small random ones with nulls, ties and duplicates."""
    if request.param == "sample":
        return sample
    return write_snapshot(
        tmp_path_factory.mktemp("tables"), generate_colliding_tables(seed=2)
    )


def test_customer_estimates_are_within_five_percent(spark, tables):
    exact = run_sql(
        """
        WITH orders AS (
            SELECT order_date::DATE AS day, lower(trim(customer_email, ' ')) AS customer
            FROM source_orders WHERE customer <> ''
        )
        SELECT day, count(*) AS orders, count(DISTINCT customer) AS own,
               (SELECT count(DISTINCT customer) FROM orders e
                WHERE e.day BETWEEN orders.day - 29 AND orders.day) AS recent
        FROM orders GROUP BY day ORDER BY day
        """,
        tables,
    ).to_pylist()
    estimated = collect_sorted(estimates.approx_distinct_customers(spark, tables))
    for (day, order_count, *approx_counts), expected in zip(
        estimated, exact, strict=True
    ):
        assert (day, order_count) == (expected["day"], expected["orders"])
        assert approx_counts == pytest.approx(
            [expected["own"], expected["recent"]], rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact = run_sql(
        """
        WITH delays AS (
            SELECT 'arrival' AS stage, created_at, epoch_us(created_at) - epoch_us(order_date) AS us
            FROM source_orders
            UNION ALL
            SELECT 'transfer', s.created_at, epoch_us(transferred_at) - epoch_us(s.created_at)
            FROM source_orders s JOIN orders_eur USING (order_id)
        )
        SELECT stage, created_at::DATE AS day, list(us / 1e6 ORDER BY us) AS delays
        FROM delays WHERE us IS NOT NULL GROUP BY ALL ORDER BY stage, day
        """,
        tables,
    )["delays"].to_pylist()
    estimated = collect_sorted(estimates.approx_delay_quantiles(spark, tables))
    for (_, _, count, *quantiles, max_delay), delays in zip(
        estimated, exact, strict=True
    ):
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert delays[min_rank - 1] <= quantile <= delays[max_rank - 1]


def test_loaded_keys_filter_is_compact_and_has_no_false_negatives(spark, tables):
    snapshot = Snapshot(spark, tables)
    source_df, _, target_df = snapshot.order_tables()
    filter_table = snapshot.new_table(summaries.LOADED_KEYS)
    report = summaries.write_loaded_keys_filter(filter_table, target_df)
    single_shard_bytes = 5000
    assert 0 < report.size_in_bytes <= max(4 * report.keys, single_shard_bytes)
    loaded_keys = {key for (key,) in collect_sorted(target_df, "order_id")}
    probe_results = summaries.probe_loaded_keys_filter(
        source_df, filter_table
    ).collect()
    counts = Counter(
        (key in loaded_keys, might_contain) for key, might_contain in probe_results
    )
    assert set(counts) <= {(True, True), (False, True), (False, False)}
    assert counts[False, True] <= 0.02 * counts[False, False]


def test_audit_sample_takes_two_percent_of_each_currency(spark, tables):
    target_df = Snapshot(spark, tables).read("orders_eur")
    total_counts = Counter(
        currency for (currency,) in collect_sorted(target_df, "original_currency")
    )
    sample_counts = Counter(
        row.original_currency for row in reports.audit_sample(spark, tables).collect()
    )
    assert sample_counts == {
        currency: math.ceil(count / 50) for currency, count in total_counts.items()
    }


def test_revenue_increment_is_idempotent_and_rewrites_only_affected_days(snapshot_of):
    snapshot = snapshot_of(
        orders_eur=[make_target_row(1), make_target_row(2, order_date=NOW)]
    )
    orders_df = snapshot.read("orders_eur")
    revenue_table = snapshot.new_table(revenue.DAILY_REVENUE)
    increment_df = orders_df.filter("month(order_date) = 6")
    revenue.add_to_daily_revenue(revenue_table, orders_df, 1)
    assert revenue.add_to_daily_revenue(revenue_table, increment_df, 2)
    assert not revenue.add_to_daily_revenue(revenue_table.reopened(), increment_df, 2)
    rewritten_df = revenue_table.reopened().written_since(1)
    assert collect_sorted(rewritten_df, "order_day", "order_count", "revenue_eur") == [
        (NOW.date(), 2, 10)
    ]


def test_forecast_outperforms_per_currency_mean_baseline(spark, sample):
    forecast = estimates.forecast_order_volume(spark, sample).toArrow()
    [metrics] = run_sql(
        """
        WITH training AS (SELECT * FROM source_orders WHERE created_at < TIMESTAMP '2025-05-18'),
        days AS (SELECT DATE '2025-05-18' - min(created_at)::DATE AS n FROM training),
        means AS (SELECT currency, count(*) / (SELECT n FROM days) AS mean FROM training GROUP BY 1)
        SELECT sum((predicted_orders - actual_orders) ** 2) AS model,
               sum((mean - actual_orders) ** 2) AS baseline,
               count(*) = 14 * (SELECT count(*) FROM means) AS complete,
               bool_and(actual_orders = (
                   SELECT count(*) FROM source_orders o
                   WHERE o.currency = forecast.currency AND created_at::DATE = forecast_day
               )) AS true_counts
        FROM forecast JOIN means USING (currency)
        """,
        sample,
        forecast=forecast,
    ).to_pylist()
    assert metrics["complete"] and metrics["true_counts"]
    assert metrics["model"] < metrics["baseline"]


def test_forecast_recovers_seasonality_and_trend_without_data_leakage(
    frame, snapshot_of
):
    def compute_order_count(day: int) -> int:
        return (100 + day) * (2 if day % 7 else 1)

    history = [
        ("AAA", date(2025, 3, day), compute_order_count(day)) for day in range(1, 25)
    ]
    counts_df = frame(
        "currency string, day date, orders bigint", [*history, ("AAA", NOW.date(), 999)]
    )
    model = snapshot_of().new_table(volume.VOLUME_MODEL)
    volume.fit(model, counts_df, date(2025, 3, 24))
    forecast_df = volume.predict(model.read(), date(2025, 3, 25), date(2025, 3, 31))
    predicted = [
        order_count
        for _, order_count in collect_sorted(
            forecast_df, "forecast_day", "predicted_orders"
        )
    ]
    assert predicted == pytest.approx(
        [compute_order_count(day) for day in range(25, 32)], rel=0.01
    )


def test_segments_are_compact_converged_and_deterministic(spark, sample, configure):
    customers = estimates.customer_segments(spark, sample).collect()
    configure({"spark.sql.shuffle.partitions": "7"})
    assert sorted(estimates.customer_segments(spark, sample).collect()) == sorted(
        customers
    )
    features = [
        (c.recency_days, math.log(c.order_count), math.log(c.spend_eur))
        for c in customers
    ]
    points = (features - np.mean(features, axis=0)) / np.std(features, axis=0)
    labels = np.array([customer.segment for customer in customers])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_identical_customers_share_one_segment(spark, snapshot_of):
    snapshot = snapshot_of(
        orders_eur=[
            make_target_row(1),
            make_target_row(2),
            make_target_row(3),
            make_target_row(4, "-1.00"),
        ]
    )
    assert (
        collect_sorted(estimates.customer_segments(spark, snapshot.folder), "segment")
        == [(0,)] * 3
    )


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_failure_model_auc_is_at_least_kind_and_channel_baseline(spark, sample):
    scores = estimates.verification_failure_model(spark, sample).toArrow()
    comparison = run_sql(
        """
        WITH decided AS (
            SELECT DISTINCT v.id, v.kind, t.channel, v.outcome = 'failed' AS truth,
                   v.created_at < TIMESTAMP '2025-05-10' AS is_training
            FROM mart_verifications v
            JOIN mart_transactions t ON t.id = v.transaction_id
            JOIN mart_orders o ON o.id = t.order_id
            WHERE v.outcome IN ('passed', 'failed') AND v.created_at IS NOT NULL
        ),
        later AS (
            SELECT id, truth,
                   coalesce(avg(truth::INT) FILTER (is_training) OVER (PARTITION BY kind, channel),
                            avg(truth::INT) FILTER (is_training) OVER ()) AS past_rate
            FROM decided QUALIFY NOT is_training
        )
        SELECT * FROM later FULL JOIN scores ON id = verification_id
        """,
        sample,
        scores=scores,
    ).to_pydict()
    labels = comparison["failed"]
    probabilities = comparison["failure_probability"]
    assert labels == comparison["truth"] and all(
        0 <= value <= 1 for value in probabilities
    )
    assert compute_roc_auc(probabilities, labels) >= compute_roc_auc(
        comparison["past_rate"], labels
    )


def test_failure_model_scores_null_and_unseen_inputs(frame, tmp_path):
    schema = (
        "failed boolean, verification_kind string, transaction_channel string, "
        "order_currency string, verification_created_at timestamp_ntz, "
        "transaction_amount int, order_amount int"
    )
    training_rows = [(False, "device", "card", "USD", NOW, 5, 5)] * 20
    edge_cases = [
        (True, *[None] * 6),
        (False, "new", "new", "NEW", datetime.max, -1, 0),
    ]
    verification.fit(frame(schema, training_rows), str(tmp_path))
    scored_df = verification.score(frame(schema, edge_cases), str(tmp_path))
    assert [
        0 < value < 1 for (value,) in collect_sorted(scored_df, "failure_probability")
    ] == [True, True]


def test_held_out_labels_do_not_leak_into_failure_scores(spark, snapshot_of):
    rows_by_table = generate_colliding_tables(seed=2)
    opposite_outcomes = {"passed": "failed", "failed": "passed"}
    flipped_rows = [
        (
            row | {"outcome": opposite_outcomes.get(row["outcome"])}
            if (row["created_at"] or NOW) >= datetime(2025, 5, 10)
            else row
        )
        for row in rows_by_table["mart_verifications"]
    ]
    snapshots = snapshot_of(**rows_by_table), snapshot_of(
        **rows_by_table | {"mart_verifications": flipped_rows}
    )
    scores, flipped_scores = (
        collect_sorted(
            estimates.verification_failure_model(spark, snapshot.folder).drop("failed")
        )
        for snapshot in snapshots
    )
    assert scores and scores == flipped_scores
