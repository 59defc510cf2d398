"""Tests for mart change detection and maintenance."""

import pytest

from centflow.errors import MissingColumnError
from centflow.mart import changes, upkeep
from centflow.plans.snapshot import MART_SOURCE_TABLES
from centflow.schemas import PURCHASES
from tests.building import (
    HOUR,
    MAY,
    NOW,
    Stopped,
    get_physical_plan,
    make_mart_source_row,
    collect_sorted,
    make_mart_row,
)

NEW, CURRENT, BETWEEN_UPLOADS, UNDATED, PARTLY_STALE, UNVERIFIED, GONE = range(1, 8)
NEWER_TRANSACTION_ID = 50


def make_linked_ids(row_id: int) -> tuple[int, int, int]:
    return (row_id, row_id, row_id)


@pytest.fixture
def snapshot(snapshot_of):
    timestamps = {n: None if n == NEW else MAY for n in range(NEW, GONE)}
    return snapshot_of(
        mart_orders=[make_mart_source_row(n, ts) for n, ts in timestamps.items()]
        + [make_mart_source_row(NEW, None)],
        mart_transactions=[
            make_mart_source_row(n, ts, order_id=n) for n, ts in timestamps.items()
        ]
        + [
            make_mart_source_row(
                NEWER_TRANSACTION_ID, MAY + HOUR, order_id=PARTLY_STALE
            )
        ],
        mart_verifications=[
            make_mart_source_row(n, None, transaction_id=n)
            for n in (*range(NEW, UNVERIFIED), NEWER_TRANSACTION_ID)
        ],
        purchases=[
            make_mart_row(make_linked_ids(CURRENT), MAY),
            make_mart_row(make_linked_ids(CURRENT), MAY),
            make_mart_row(make_linked_ids(BETWEEN_UPLOADS), MAY - HOUR),
            make_mart_row(make_linked_ids(BETWEEN_UPLOADS), MAY + HOUR),
            make_mart_row(make_linked_ids(UNDATED), None),
            make_mart_row((PARTLY_STALE, None, None), MAY),
            make_mart_row(make_linked_ids(GONE), MAY),
            make_mart_row(make_linked_ids(GONE), MAY),
        ],
    )


def test_delta_compares_each_chain_with_every_upload(snapshot, any_size):
    delta = changes.compute_delta(snapshot.mart_sources(), snapshot.read("purchases"))
    expected = [NEW, NEW, BETWEEN_UPLOADS, NEWER_TRANSACTION_ID]
    assert collect_sorted(delta, "transaction_id") == [
        (transaction_id,) for transaction_id in expected
    ]


def test_delta_plan_has_five_shuffles_and_prunes_mart_columns(snapshot, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        changes.compute_delta(snapshot.mart_sources(), snapshot.read("purchases"))
    )
    assert plan.count("Exchange hashpartitioning") == 5
    assert "ReadSchema: struct<order_id:bigint,uploaded_at:timestamp_ntz>" in plan


def test_refresh_applies_delta_atomically_and_is_idempotent(
    snapshot, stop_before_writing
):
    mart = snapshot.mart_copy()
    sources = snapshot.mart_sources()
    stop_before_writing(PURCHASES.name)
    with pytest.raises(Stopped):
        upkeep.refresh(mart, sources, NOW)
    assert collect_sorted(mart.reopened().read()) == collect_sorted(
        snapshot.read("purchases")
    )

    assert upkeep.refresh(mart, sources, NOW) == upkeep.RefreshReport(3, 3, 4)
    assert changes.compute_delta(sources, mart.read()).isEmpty()
    version = mart.version
    assert upkeep.refresh(mart, sources, NOW + HOUR) == upkeep.RefreshReport(0, 0, 0)
    assert mart.version == version


def test_rebuild_leaves_no_missed_changes(snapshot):
    mart = snapshot.mart_copy()
    sources = snapshot.mart_sources()
    assert upkeep.rebuild(mart, sources, NOW) == mart.read().count() == 6
    assert changes.find_missed_changes(sources, mart.read()).isEmpty()


def test_pruned_rows_are_archived_exactly_once_after_retry(
    snapshot, stop_before_writing
):
    mart = snapshot.mart_copy()
    sources = snapshot.mart_sources()
    deleted_table = snapshot.new_table(upkeep.DELETED_PURCHASES)
    stop_before_writing(PURCHASES.name)
    with pytest.raises(Stopped):
        upkeep.prune_deleted_chains(mart, deleted_table, sources)
    upkeep.prune_deleted_chains(mart, deleted_table, sources)
    assert collect_sorted(deleted_table.read(), "reason") == [
        ("null_id",),
        ("order_gone",),
        ("order_gone",),
    ]
    combined_df = mart.read().union(deleted_table.read().drop("reason"))
    assert collect_sorted(combined_df) == collect_sorted(snapshot.read("purchases"))


def test_compaction_is_idempotent(snapshot):
    mart = snapshot.mart_copy()
    assert upkeep.keep_latest_uploads(mart) == upkeep.CompactionReport(8, 5)
    compacted_rows = collect_sorted(mart.read())
    assert upkeep.keep_latest_uploads(mart) == upkeep.CompactionReport(5, 5)
    assert collect_sorted(mart.read()) == compacted_rows


def test_extra_columns_pass_through_without_affecting_joins(snapshot, any_size):
    extra_columns = (
        "map('k', array(1)) AS `odd. name`",
        "TIMESTAMP_NTZ '2030-01-01' AS uploaded_at",
        "false AS in_mart",
    )
    orders, transactions, verifications = map(snapshot.read, MART_SOURCE_TABLES)
    source_dfs = (
        orders.union(orders).selectExpr("*", "-1 AS transaction_id", *extra_columns),
        transactions.selectExpr("*", "-1 AS transaction_id", *extra_columns),
        verifications.selectExpr(
            "transaction_id", "updated_at", "-1 AS order_id", *extra_columns
        ),
    )
    mart = snapshot.read("purchases").select("order_id", "uploaded_at")
    result = changes.compute_delta_from_tables(*source_dfs, mart)
    baseline = collect_sorted(
        changes.compute_delta(snapshot.mart_sources(), mart),
        "order_id",
        "transaction_id",
    )
    assert collect_sorted(result, "order_id", "transaction_id") == sorted(baseline * 2)
    row = result.first()
    assert len(row) == sum(len(df.columns) for df in source_dfs)
    assert (row["order_odd. name"], row["verification_order_id"]) == ({"k": [1]}, -1)
    with pytest.raises(MissingColumnError, match="purchases have no uploaded_at"):
        changes.compute_delta_from_tables(*source_dfs, mart.drop("uploaded_at"))
