"""Tests for streaming jobs with out-of-order input, duplicate delivery and restarts."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from centflow.orders.generation import OrderGenerator
from centflow.orders.hourly_runs import LEDGER_MARKINGS
from centflow.plans.snapshot import INPUT_SCHEMAS
from centflow.plans.streams import run_schedules_together
from centflow.rates.responses import UNUSABLE_RESPONSES
from centflow.schemas import LEDGER, SOURCE, TARGET, TableSpec
from centflow.sources.table import Table
from centflow.streaming import ledger_changes, orders, overdue, purchases, totals
from centflow.streaming.schedule import Schedule, await_all, read_file_stream
from tests.building import (
    HOUR,
    MAY,
    NOW,
    collect_by_order,
    catalog,
    make_ledger_change,
    land,
    make_ledger_row,
    make_message,
    order,
    order_id,
    rates,
    make_mart_source_row,
    collect_sorted,
    make_mart_row,
)


class StreamingTestEnv:
    """Landing directories, tables and checkpoints for a single test."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.location = str(root / "tables")
        self.schedule = Schedule(str(root / "checkpoints"), retries=0)

    def stream(self, name: str, increment_bytes: int | None = None):
        (self.root / name).mkdir(parents=True, exist_ok=True)
        return read_file_stream(
            self.spark, str(self.root / name), INPUT_SCHEMAS[name], increment_bytes
        )

    def run(self, start: Callable, **rows_by_source: list[dict]) -> None:
        """Write rows to the landing directories, then run the job until it has processed them."""
        for name, rows in rows_by_source.items():
            land(self.root / name, name, rows)
        await_all(start(self.schedule))

    def read(self, spec: TableSpec):
        return Table(self.spark, self.location, spec).read()

    def data_files(self, spec: TableSpec) -> set[Path]:
        return set(Path(self.location, spec.name).rglob("*.parquet"))

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash just after the last write."""
        for commits_dir in self.root.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for file in list(commits_dir.iterdir()):
                if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
                    file.unlink()


@pytest.fixture
def site(spark, tmp_path) -> StreamingTestEnv:
    return StreamingTestEnv(spark, tmp_path)


def test_order_generation_is_independent_of_micro_batch_boundaries(spark, tmp_path):
    polls = [catalog(1, "AAA"), catalog(2), catalog(3, "BBB", at=NOW)]

    def generate_orders(name: str, batches: list[list[dict]]) -> list[tuple]:
        env = StreamingTestEnv(spark, tmp_path / name)
        table = Table(spark, env.location, orders.GENERATED_ORDERS)
        stream = env.stream("currency_responses")
        start = partial(orders.generate_per_poll, table, stream, OrderGenerator(3))
        for batch in batches:
            env.run(start, currency_responses=batch)
            env.forget_last_commit()
        columns = (
            "response_id",
            "currency",
            "created_at",
            "order_id",
            "amount",
            "order_date",
        )
        return collect_sorted(table.reopened().read(), *columns)

    single_batch_rows = generate_orders("whole", [polls])
    assert [row[:3] for row in single_batch_rows] == [(1, "AAA", MAY)] * 3 + [
        (3, "BBB", NOW)
    ] * 3
    assert generate_orders("cut", [polls[2:], polls[:2]]) == single_batch_rows


def test_poll_with_overlong_currency_code_is_quarantined_with_reason(site, caplog):
    source = Table(site.spark, site.location, SOURCE)
    polls = site.stream("currency_responses")
    start = partial(orders.generate_per_poll, source, polls, OrderGenerator(2))
    site.run(start, currency_responses=[catalog(1, "USD", "USDT"), catalog(2, "EUR")])
    assert collect_sorted(site.read(SOURCE), "currency") == [("EUR",)] * 2
    assert collect_sorted(site.read(orders.REJECTED_POLLS)) == [
        (1, MAY, "currency:too_long: USDT")
    ]
    assert "1 catalog responses gave no orders" in caplog.text


def test_rate_limited_backlog_is_fully_transferred_in_small_batches(site, snapshot_of):
    snapshot = snapshot_of(rate_responses=[rates()])
    inserted_counts = []
    store = snapshot.store_copy()
    transfers = orders.RecurringTransfer(
        store,
        snapshot.rate_feed,
        on_report=lambda step, report: inserted_counts.append(report.inserted),
    )
    for n in range(3):
        land(site.root / SOURCE.name, SOURCE.name, [order(n)])
    site.run(partial(transfers.follow, site.stream(SOURCE.name, increment_bytes=1)))
    assert inserted_counts == [1, 1, 1]
    assert collect_by_order(store.target().read(), "amount_eur") == {0: 5, 1: 5, 2: 5}


def test_each_micro_batch_is_transferred_exactly_once_at_current_rates(
    site, snapshot_of
):
    snapshot = snapshot_of(rate_responses=[rates(1), rates(2, USD=10)])
    store = snapshot.store_copy()
    feed = snapshot.rate_feed()
    inserted_counts = []
    feeds = iter([feed.only(1), feed, feed])
    transfers = orders.RecurringTransfer(
        store,
        lambda: next(feeds),
        on_report=lambda step, report: inserted_counts.append(report.inserted),
    )
    start = partial(transfers.follow, site.stream(SOURCE.name))
    site.run(start, source_orders=[order(1), order(1)])
    site.forget_last_commit()
    site.run(
        start, source_orders=[order(1), order(2, order_date=MAY - timedelta(days=400))]
    )
    assert collect_by_order(store.target().read(), "amount_eur") == {1: 5, 2: 1}
    assert inserted_counts == [1, 0, 1]


def test_ingest_preserves_outcomes_across_restart(
    site, snapshot_of, stop_before_writing
):
    store = snapshot_of(source_orders=[order(1)]).store_copy()
    start = partial(orders.ingest, store, site.stream("incoming_orders"))
    stop_before_writing(SOURCE.name)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        site.run(
            start,
            incoming_orders=[make_message(1, 1, 2, amount=None), make_message(2, 1, 2)],
        )
    resent_messages = [
        make_message(2, 1, 2),
        make_message(3, 2, 2, amount=3.0),
        make_message(4, 2, 1),
    ]
    site.run(start, incoming_orders=resent_messages)
    receipts = collect_sorted(
        store.beside_source(orders.RECEIPTS).read(), "message_id", "outcome"
    )
    assert receipts == [(1, "invalid"), (2, "inserted"), (3, "repeat"), (4, "known")]
    assert collect_by_order(store.source().read(), "amount") == {1: 10, 2: 10}


def test_older_or_failed_response_does_not_overwrite_latest_rate(site):
    start = partial(
        totals.track_latest_rates, site.stream("rate_responses"), site.location
    )
    site.run(start, rate_responses=[rates(2, NOW, USD=3), rates(4, NOW, EUR=0)])
    site.forget_last_commit()
    site.run(start, rate_responses=[rates(1, MAY), rates(3, NOW, USD=0)])
    latest_rates = site.read(totals.LATEST_RATES).drop("fetched_at")
    assert collect_sorted(latest_rates) == [("EUR", 1, 3, 3), ("USD", 3, 2, 2)]
    assert collect_sorted(site.read(UNUSABLE_RESPONSES), "response_id") == [(4,)]


def test_replayed_micro_batch_does_not_double_count_revenue(site, snapshot_of):
    read_feed = snapshot_of(rate_responses=[rates()]).rate_feed
    start = partial(
        totals.track_revenue, site.stream(SOURCE.name), read_feed, site.location
    )
    site.run(start, source_orders=[order(1), order(2, order_date=NOW)])
    site.forget_last_commit()
    site.run(start, source_orders=[order(3)])
    daily_totals = collect_sorted(
        site.read(totals.RUNNING_REVENUE), "order_day", "order_count", "revenue_eur"
    )
    assert daily_totals == [(MAY.date(), 2, 10), (NOW.date(), 1, 5)]


def test_overdue_orders_are_updated_and_settled_orders_evicted(site):
    streams = site.stream(SOURCE.name), site.stream(LEDGER.name)
    start = partial(overdue.watch_overdue, *streams, site.location, clock=lambda: NOW)
    initial_orders = [order(n) for n in (1, 2, 3, 4)]
    start_before_deadline = partial(start, clock=lambda: MAY + HOUR)
    site.run(
        start_before_deadline,
        source_orders=initial_orders,
        orders_processed=[make_ledger_row(5, True, NOW), make_ledger_row(1, False)],
    )
    assert site.read(overdue.OVERDUE_ORDERS).isEmpty()
    site.run(start)
    initial_states = collect_by_order(site.read(overdue.OVERDUE_ORDERS), "state")
    assert initial_states == dict.fromkeys([1, 2, 3, 4], "waiting")

    ledger_rows = [
        make_ledger_row(1, True, MAY + HOUR),
        make_ledger_row(2, True, NOW),
        make_ledger_row(3, None),
    ]
    site.run(start, source_orders=[order(5)], orders_processed=ledger_rows)
    site.forget_last_commit()
    site.run(start)
    updated_states = collect_by_order(site.read(overdue.OVERDUE_ORDERS), "state")
    assert updated_states == {2: "late", 4: "waiting", 5: "late"}
    assert set(collect_by_order(site.read(overdue.WATCH_LIST))) == {3, 4}

    specs = (overdue.WATCH_LIST, overdue.OVERDUE_ORDERS)
    files_before_idle_run = list(map(site.data_files, specs))
    site.run(start)
    assert list(map(site.data_files, specs)) == files_before_idle_run


def test_chain_is_buffered_until_complete_and_emitted_exactly_once(
    site, snapshot_of, stop_before_writing
):
    mart = snapshot_of(purchases=[make_mart_row((1, 1, 1), MAY)]).read("purchases")
    streams = [
        site.stream(f"mart_{name}")
        for name in ("orders", "transactions", "verifications")
    ]
    start = partial(purchases.emit_due_chains, *streams, mart, site.location)
    verifications = [
        make_mart_source_row(1, transaction_id=1),
        make_mart_source_row(2, NOW, transaction_id=1),
    ]
    site.run(
        start, mart_verifications=verifications, mart_orders=[make_mart_source_row(1)]
    )
    assert site.read(purchases.DUE_CHAINS).isEmpty()

    stop_before_writing(purchases.WAITING_VERIFICATIONS.name)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        site.run(
            start,
            mart_transactions=[make_mart_source_row(1, order_id=1)],
            mart_verifications=verifications,
        )
    site.run(start)
    due_chains = collect_sorted(
        site.read(purchases.DUE_CHAINS), "verification_id", "change_kind", "changed_at"
    )
    assert due_chains == [(2, "stale", NOW)]
    assert site.read(purchases.WAITING_VERIFICATIONS).isEmpty()


def test_buffered_verification_is_not_rewritten_until_order_arrives(site, snapshot_of):
    streams = [
        site.stream(f"mart_{name}")
        for name in ("orders", "transactions", "verifications")
    ]
    mart = snapshot_of().read("purchases")
    start = partial(purchases.emit_due_chains, *streams, mart, site.location)
    verifications = [
        make_mart_source_row(1, transaction_id=1),
        make_mart_source_row(2, transaction_id=404),
    ]
    site.run(start, mart_verifications=verifications)
    files_before = site.data_files(purchases.WAITING_VERIFICATIONS)
    site.run(start, mart_transactions=[make_mart_source_row(1, order_id=1)])
    assert site.data_files(purchases.WAITING_VERIFICATIONS) == files_before
    site.run(start, mart_orders=[make_mart_source_row(1)])
    assert collect_sorted(site.read(purchases.DUE_CHAINS), "verification_id") == [(1,)]
    assert collect_sorted(
        site.read(purchases.WAITING_VERIFICATIONS), "verification_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("table", "earlier_writes"), [(TARGET.name, 0), (LEDGER.name, 0), (LEDGER.name, 1)]
)
def test_reset_orders_are_reprocessed_hourly_across_batches_and_restarts(
    site, snapshot_of, stop_before_writing, table, earlier_writes
):
    first_run_at = MAY + HOUR
    second_run_at = MAY + 2 * HOUR
    snapshot = snapshot_of(
        source_orders=[
            order(1),
            order(2),
            order(3, created_at=second_run_at),
            order(4, created_at=NOW),
        ],
        rate_responses=[rates(1), rates(2, second_run_at, USD=10)],
    )
    store = snapshot.store_copy()

    def make_job(watermark: datetime):
        consumer = ledger_changes.LedgerChangeConsumer(
            store, snapshot.rate_feed, lambda: watermark
        )
        return partial(consumer.follow, site.stream("ledger_changes"))

    queued_change = make_ledger_change(1, 2, MAY, False)
    site.run(
        make_job(MAY),
        ledger_changes=[make_ledger_change(0, 1, MAY - 9 * HOUR, False), queued_change],
    )
    stop_before_writing(table, after=earlier_writes)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        later_changes = [
            make_ledger_change(2, 2, MAY, None),
            make_ledger_change(3, 1, first_run_at, True, deleted=True),
        ]
        site.run(make_job(MAY), ledger_changes=later_changes)
    site.run(make_job(second_run_at), ledger_changes=[queued_change])
    markings = collect_sorted(store.beside_source(LEDGER_MARKINGS).read())
    assert markings == [
        (order_id(1), first_run_at),
        (order_id(1), second_run_at),
        (order_id(3), second_run_at),
    ]
    target = collect_by_order(store.target().read(), "amount_eur", "transferred_at")
    assert target == {1: (5, first_run_at), 3: (1, second_run_at)}
    assert collect_by_order(store.ledger().read(), "processed_at") == {
        1: second_run_at,
        2: None,
        3: second_run_at,
    }


def test_late_arriving_changes_update_reopened_orders(site, snapshot_of, any_size):
    snapshot = snapshot_of(
        source_orders=[order(1), order(2)], orders_processed=[make_ledger_row(1, True)]
    )
    source, ledger, _ = snapshot.order_tables()
    changes = site.stream("ledger_changes")
    start = partial(
        ledger_changes.track_reopenings, changes, lambda: source, ledger, site.location
    )

    def collect_reopened_orders() -> dict:
        df = ledger_changes.with_overdue(site.read(ledger_changes.REOPENED_ORDERS), NOW)
        return collect_by_order(df, *df.columns[1:])

    resets = [make_ledger_change(n, n, MAY, False) for n in (1, 2, 3)]
    site.run(start, ledger_changes=[*resets, make_ledger_change(4, 1, NOW, True)])
    assert collect_reopened_orders() == {1: (1, MAY, NOW, "done", True)}
    site.forget_last_commit()
    late_changes = [make_ledger_change(5, 1, MAY + 2 * HOUR, None)]
    late_changes += [make_ledger_change(5 + n, n, MAY - HOUR, None) for n in (2, 3)]
    site.run(start, ledger_changes=late_changes + resets)
    assert collect_reopened_orders() == {
        1: (1, MAY, MAY + 2 * HOUR, "done", False),
        2: (1, MAY, None, "pending", True),
    }


def test_schedules_transfer_all_convertible_orders(spark, snapshot_of):
    snapshot = snapshot_of(
        source_orders=[order(1), order(2, currency="???")],
        currency_responses=[catalog(n, "USD") for n in range(4)] + [catalog(4, "???")],
        rate_responses=[rates()],
    )
    assert collect_sorted(
        run_schedules_together(spark, snapshot.folder).drop("booked_eur")
    ) == [
        ("generated", "absent", 1, 0),
        ("generated", "true", 4, 4),
        ("given", "absent", 1, 0),
        ("given", "true", 1, 1),
    ]


def test_schedules_run_concurrently_and_retry_on_failure(
    site, snapshot_of, stop_before_writing
):
    snapshot = snapshot_of(source_orders=[order(1)], rate_responses=[rates()])
    store = snapshot.store_copy()
    attempted_counts = []
    transfers = orders.RecurringTransfer(
        store,
        snapshot.rate_feed,
        on_report=lambda step, report: attempted_counts.append(report.attempted),
    )
    schedule = Schedule(
        site.schedule.checkpoints, timedelta(seconds=1), retry_delay=timedelta(0)
    )
    stop_before_writing(SOURCE.name)
    stop_before_writing(LEDGER.name)
    polls = site.stream("currency_responses")
    queries = orders.generate_and_transfer(
        polls, OrderGenerator(4), schedule, transfers, schedule
    )
    try:
        for n in (1, 2):
            land(
                site.root / "currency_responses",
                "currency_responses",
                [catalog(n, "USD")],
            )
        deadline = time.monotonic() + 180
        while sum(attempted_counts) < 9 and time.monotonic() < deadline:
            assert all(query.isActive for query in queries)
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    source_ids, ledger_ids, target_ids = (
        collect_sorted(get_table().read(), "order_id")
        for get_table in (store.source, store.ledger, store.target)
    )
    assert len(source_ids) == 9 and source_ids == ledger_ids == target_ids
