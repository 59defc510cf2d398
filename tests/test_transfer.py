"""Tests for the order transfer and repair jobs: output, failure recovery and idempotency."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from centflow.orders import catch_up, repairs
from centflow.orders.ledger import mark_loaded_orders, pending, register_missing_orders
from centflow.schemas import LEDGER, SOURCE, TARGET
from centflow.sources.store import OrderStore
from tests.building import (
    FALLBACK_TIME,
    HOUR,
    MAY,
    NOW,
    Stopped,
    make_target_row,
    collect_by_order,
    fallback,
    make_ledger_row,
    order,
    rates,
)

UNSEEN, QUEUED, LOST, PARKED, UNMARKED, MISSPELT, UNKNOWN = range(1, 8)
LATER = NOW + HOUR


@pytest.fixture
def snapshot(snapshot_of):
    default_orders = [
        order(number) for number in (UNSEEN, QUEUED, LOST, PARKED, UNMARKED)
    ]
    return snapshot_of(
        source_orders=[
            *default_orders,
            order(MISSPELT, currency="usd"),
            order(UNKNOWN, currency="new"),
        ],
        orders_processed=[
            make_ledger_row(QUEUED, False),
            make_ledger_row(LOST, True, MAY),
            make_ledger_row(PARKED, None),
        ],
        orders_eur=[make_target_row(UNMARKED, "1.11")],
        rate_responses=[rates(1, USD=4, new=10), rates(2)],
        fallback_rates=fallback(NEW=0.0, USD=2.0),
    )


@pytest.fixture
def store(snapshot) -> OrderStore:
    return snapshot.store_copy()


@pytest.fixture
def feed(snapshot):
    return snapshot.rate_feed()


def list_store_files(store: OrderStore) -> set[Path]:
    root = Path(store.source_location.removeprefix("file:")).parent
    return {path for path in root.rglob("*") if path.is_file()}


def get_amounts_by_order(store: OrderStore) -> dict:
    return collect_by_order(store.target().read(), "amount_eur")


def get_processed_at_by_order(store: OrderStore) -> dict:
    return collect_by_order(store.ledger().read().filter("processed"), "processed_at")


def test_ledger_repairs_are_idempotent_and_update_only_affected_orders(store):
    assert repairs.requeue_lost_orders(store).count() == 1
    assert repairs.requeue_lost_orders(store).count() == 0
    assert [mark_loaded_orders(store, run_time) for run_time in (NOW, LATER)] == [1, 0]
    assert collect_by_order(store.ledger().read(), "processed", "processed_at") == {
        QUEUED: (False, None),
        LOST: (False, None),
        PARKED: (None, None),
        UNMARKED: (True, NOW),
    }


def test_repricing_logs_old_values_once_when_retried_after_failure(
    snapshot_of, stop_before_writing
):
    snapshot = snapshot_of(
        orders_eur=[make_target_row(1, rate_date=FALLBACK_TIME), make_target_row(2)],
        rate_responses=[rates(1, MAY - HOUR, USD=4)],
        fallback_rates=fallback(USD=2.0),
    )
    store = snapshot.store_copy()
    feed = snapshot.rate_feed()
    stop_before_writing(TARGET.name)
    with pytest.raises(Stopped):
        repairs.reprice_fallback_rows(store, feed, NOW)
    assert [repairs.reprice_fallback_rows(store, feed, LATER) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_by_order(
        store.target().read(), "amount_eur", "rate_date", "transferred_at"
    ) == {
        1: (Decimal("2.50"), MAY - HOUR, MAY),
        2: (5, MAY, MAY),
    }
    corrections_df = store.beside_target(repairs.CORRECTIONS).read()
    assert collect_by_order(corrections_df, "old_amount_eur", "old_rate_date") == {
        1: (5, FALLBACK_TIME)
    }


def test_repair_rate_dates_uses_latest_matching_response(snapshot_of):
    def make_misdated_row(number: int, transferred_at: datetime | None) -> dict:
        return make_target_row(
            number, rate_date=FALLBACK_TIME, transferred_at=transferred_at
        )

    usd_rates = [2.0000004, 1.9999995, 2.0000005, 2]
    snapshot = snapshot_of(
        orders_eur=[
            make_misdated_row(1, MAY),
            make_misdated_row(2, MAY + 2 * HOUR),
            make_misdated_row(3, None),
            make_target_row(4),
        ],
        rate_responses=[
            rates(n, MAY + n * HOUR, USD=rate) for n, rate in enumerate(usd_rates)
        ],
        fallback_rates=fallback(USD=3.0),
    )
    store = snapshot.store_copy()
    feed = snapshot.rate_feed()
    run_results = [
        collect_by_order(repairs.repair_rate_dates(store, feed), "response_id")
        for _ in range(2)
    ]
    assert run_results == [{1: 0, 2: 1, 3: None}, {3: None}]
    rate_dates = collect_by_order(store.target().read(), "rate_date")
    assert rate_dates == {1: MAY, 2: MAY + HOUR, 3: FALLBACK_TIME, 4: MAY}


def test_replay_schedule_loads_and_marks_each_order_at_first_eligible_run(snapshot_of):
    snapshot = snapshot_of(
        source_orders=[order(1), order(2, "500.00", "LOW"), order(3, created_at=NOW)],
        rate_responses=[rates(1, MAY, LOW=1e-6), rates(2, MAY + HOUR, LOW=1e-5)],
    )
    store = snapshot.store_copy()
    catch_up.replay_schedule(store, snapshot.rate_feed())
    assert get_processed_at_by_order(store) == {1: MAY, 2: MAY + HOUR}
    assert collect_by_order(
        store.target().read(), "amount_eur", "rate_date", "created_at"
    ) == {
        1: (5, MAY, MAY),
        2: (50_000_000, MAY + HOUR, MAY + HOUR),
    }


def test_replay_schedule_loads_nothing_without_usable_response(store, feed):
    replayed_df = catch_up.replay_schedule(store, feed.only(99))
    assert collect_by_order(replayed_df, "amount_eur") == dict.fromkeys(
        [UNSEEN, QUEUED, MISSPELT, UNKNOWN]
    )
    assert get_processed_at_by_order(store) == {LOST: MAY}
