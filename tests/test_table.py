"""Tests for table storage and temporary staging."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from centflow.errors import (
    ConcurrentWriteError,
    ConstraintError,
    MissingTableError,
    SettingsError,
)
from centflow.schemas import LEDGER, SOURCE, TableSpec, plain_fields
from centflow.session import BROADCAST_ROWS_KEY
from centflow.sources import scratch
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep, Table
from tests.building import (
    NOW,
    Stopped,
    collect_by_order,
    make_ledger_row,
    order,
    order_id,
    get_physical_plan,
    collect_sorted,
    count_shuffled_rows,
)

NOTES_SPEC = TableSpec("notes", ("id",), plain_fields(id="int", note="string"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), NOTES_SPEC)


@pytest.fixture
def notes(frame):
    return lambda *rows: frame(NOTES_SPEC.ddl, list(rows))


def test_writes_apply_in_order_and_compaction_preserves_rows(table, notes, any_size):
    table.append(notes((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.merge(
        upsert=notes((1, "new"), (4, "e")), delete=notes((1, ""), (2, ""), (None, ""))
    )
    table.append(notes((2, "back")))
    table.merge(upsert=notes((4, "again")))
    expected = [(1, "new"), (2, "back"), (3, "c"), (4, "again")]
    assert collect_sorted(table.reopened().read()) == expected
    assert collect_sorted(table.written_since(2)) == [(2, "back"), (4, "again")]

    table.compact()
    assert collect_sorted(Table.at(table.spark, table.path).read()) == expected
    assert "Join" not in get_physical_plan(table.read())
    assert len(table.unused_folders()) == 4


def test_small_writes_are_auto_compacted_without_changing_rows(spark, table, notes):
    base_folder = table.append(
        spark.range(100, 1100).selectExpr("id", "'old' AS note")
    ).folder.name
    for n in range(20):
        table.merge(upsert=notes((n % 7, str(n))), delete=notes((100 + n, "")))
    df = table.reopened().read()
    folders = {Path(file).parent.name for file in df.inputFiles()}
    assert base_folder in folders and len(folders) == 1 + 2 + 4
    assert collect_sorted(df.filter("id < 121")) == sorted(
        (n % 7, str(n)) for n in range(13, 20)
    ) + [(120, "old")]
    assert collect_sorted(table.written_since(16), "note") == [
        (str(n),) for n in range(15, 20)
    ]
    assert collect_sorted(table.deleted_since(16)) == [
        (100 + n,) for n in range(15, 20)
    ]


def test_range_read_returns_single_month_after_auto_compaction(snapshot_of):
    orders = [
        order(month, order_date=datetime(2025, month, 2)) for month in range(1, 9)
    ]
    snapshot = snapshot_of(source_orders=orders)
    source = snapshot.new_table(replace(SOURCE, monthly_by="order_date"))
    for month in range(1, 9):
        source.append(snapshot.read(SOURCE.name).filter(f"month(order_date) = {month}"))
    april_df = source.read_range(datetime(2025, 4, 1), datetime(2025, 5, 1))
    assert (len(source.unused_folders()), set(collect_by_order(april_df))) == (8, {4})


def test_small_lookup_avoids_full_table_shuffle_after_repeated_upserts(
    spark, tmp_path, frame, huge, configure
):
    configure({BROADCAST_ROWS_KEY: "2"})
    ledger = Table(spark, str(tmp_path), LEDGER)
    for processed in (None, False, True):
        ledger.merge(
            frame(LEDGER.ddl, [(order_id(n), processed, None) for n in range(9)])
        )
    batch_df = frame("order_id string", [(order_id(3),)])
    matched_df = batch_df.join(ledger.lookup(batch_df, 1), "order_id")
    plan = get_physical_plan(matched_df)
    assert (
        "SortMergeJoin" in get_physical_plan(ledger.read())
        and "SortMergeJoin" not in plan
    )
    for exchange_subplan in plan.split(" Exchange")[1:]:
        assert "LeftSemi" in exchange_subplan.partition("FileScan")[0]
    assert collect_by_order(matched_df, "processed") == {3: True}


def test_large_lookup_avoids_full_table_shuffle(
    spark, tmp_path, frame, huge, configure
):
    configure({BROADCAST_ROWS_KEY: "40", "spark.sql.adaptive.enabled": "false"})

    def make_ledger_df(order_numbers: range, processed: bool | None = None):
        return frame(
            LEDGER.ddl, [(order_id(n), processed, None) for n in order_numbers]
        )

    ledger = Table(spark, str(tmp_path), LEDGER)
    ledger.append(make_ledger_df(range(500), False))
    ledger.merge(
        upsert=make_ledger_df(range(20, 120), True), delete=make_ledger_df(range(5))
    )
    matched_df = ledger.matching(make_ledger_df(range(50)), 50)
    assert collect_by_order(matched_df, "processed") == {
        n: n >= 20 for n in range(5, 50)
    }
    assert count_shuffled_rows(matched_df, "order_id") < 150


def test_reader_is_isolated_from_later_overwrite(table, notes):
    table.append(notes((1, "old")))
    old_version_df = table.read()
    table.replace(notes((1, "new")))
    assert (collect_sorted(old_version_df), collect_sorted(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_interrupted_write_leaves_table_unchanged(table, notes, stop_before_writing):
    table.append(notes((1, "kept")))
    stop_before_writing("notes")
    with pytest.raises(Stopped):
        table.replace(notes((2, "lost")))
    assert collect_sorted(table.reopened().read()) == [(1, "kept")]


def test_stale_writer_raises_concurrent_write_error(table, notes):
    stale_table = table.reopened()
    table.insert_absent(notes((1, "first")), 1)
    with pytest.raises(ConcurrentWriteError):
        stale_table.insert_absent(notes((1, "second")), 1)
    assert collect_sorted(table.reopened().read()) == [(1, "first")]


def test_empty_write_records_only_writer_step(table, notes):
    table.append(notes())
    assert (table.version, table.unused_folders()) == (0, [])
    table.append(notes(), note=WriterStep("feed", 0))
    assert [table.reopened().has_applied(WriterStep("feed", n)) for n in (0, 1)] == [
        True,
        False,
    ]
    assert not table.has_applied(WriterStep("other", 0))


def test_merge_and_compaction_leave_external_files_unchanged(snapshot_of, frame):
    snapshot = snapshot_of(
        orders_processed=[make_ledger_row(1, False), make_ledger_row(2, None)]
    )
    file = Path(snapshot.path(LEDGER.name))
    original_bytes = file.read_bytes()
    ledger = snapshot.store_copy().ledger()
    ledger.merge(upsert=frame(LEDGER.ddl, [(order_id(1), True, NOW)]))
    ledger.compact()
    assert collect_by_order(ledger.read(), "processed") == {1: True, 2: None}
    assert file.read_bytes() == original_bytes


def test_defaults_fill_omitted_columns_only(snapshot_of, frame):
    snapshot = snapshot_of(source_orders=[order(1, created_at=None), order(2)])
    store = snapshot.empty_store()
    store.create_tables()
    orders_df = snapshot.read(SOURCE.name)
    store.source().append(orders_df.filter("created_at IS NULL"), NOW)
    store.source().append(orders_df.dropna().drop("created_at"), NOW)
    store.ledger().append(
        frame("order_id string, processed boolean", [(order_id(1), None)])
    )
    store.ledger().append(frame("order_id string", [(order_id(2),)]))
    store.create_tables()
    assert collect_by_order(store.source().read(), "created_at") == {1: None, 2: NOW}
    assert collect_by_order(store.ledger().read(), "processed") == {1: None, 2: False}


def test_null_in_required_column_fails_entire_write(spark, tmp_path, frame):
    ledger = Table(spark, str(tmp_path), LEDGER).create()
    with pytest.raises(PySparkException, match="order_id must not be null"):
        ledger.append(frame("order_id string", [(order_id(1),), (None,)]))
    assert ledger.reopened().read().isEmpty()


def test_insert_counts_all_constraint_violations_and_writes_nothing(
    spark, tmp_path, frame
):
    ledger = Table(spark, str(tmp_path), LEDGER)
    ledger.insert(frame("order_id string", [(order_id(1),)]))
    keys = [order_id(1), order_id(2), order_id(2), order_id(2), order_id(3), "no uuid"]
    with pytest.raises(ConstraintError) as exc_info:
        ledger.insert(frame("order_id string", [(key,) for key in keys]))
    assert exc_info.value.violations == {
        "invalid": 1,
        "duplicate_key": 2,
        "existing_key": 1,
    }
    assert (ledger.reopened().read().count(), ledger.unused_folders()) == (1, [])


def test_range_read_prunes_monthly_partitions(snapshot_of):
    order_dates = [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(2025, 4, 1),
        datetime(2025, 5, 1),
    ]
    snapshot = snapshot_of(
        source_orders=[order(n, order_date=ts) for n, ts in enumerate(order_dates)]
    )
    source = snapshot.new_table(replace(SOURCE, monthly_by="order_date"))
    source.append(snapshot.read(SOURCE.name))
    assert source.read().count() == 3
    # Corrupt the other months' files so the read fails unless their partitions are pruned.
    other_month_files = list(
        Path(source.path.removeprefix("file:")).glob("data/*/*2025-0[35]-01/*.parquet")
    )
    for file in other_month_files:
        file.write_bytes(b"not parquet")
    april_df = source.read_range(datetime(2025, 4, 1), datetime(2025, 5, 1))
    assert (len(other_month_files), collect_by_order(april_df, "order_month")) == (
        2,
        {1: date(2025, 4, 1)},
    )


def test_store_raises_on_invalid_settings_and_missing_tables(spark, tmp_path):
    with pytest.raises(SettingsError):
        OrderStore(spark, "", str(tmp_path))
    with pytest.raises(SettingsError):
        OrderStore(spark, str(tmp_path), str(tmp_path), base="euro")
    with pytest.raises(MissingTableError):
        OrderStore(spark, str(tmp_path), str(tmp_path)).source()


def test_scratch_scope_cleans_up_only_data_staged_inside_it(spark):
    staged_outside = scratch.stage(spark.range(1))
    with scratch.scratch_scope():
        staged_inside = scratch.stage(spark.range(3))
        assert staged_inside.count == staged_inside.rows.count() == 3
    assert staged_inside.folder.path.startswith(scratch.get_checkpoint_folder(spark))
    assert staged_outside.folder.names() and not staged_inside.folder.names()


def test_staged_result_is_retained_until_parent_scope_exits(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope():
            result = scratch.stage_result(spark.range(3))
        assert result.rows.count() == 3
    assert not result.folder.names()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(SettingsError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_folder(mock_spark)
    mock_spark.conf[scratch.CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert scratch.get_checkpoint_folder(mock_spark) == "hdfs:///shared"
