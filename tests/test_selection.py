"""Test that an incremental transfer finds every pending order while reading only changes."""

import random

import pytest
from centflow.orders.ledger import apply_changes, pending
from centflow.plans.transfers import transfer_orders_incremental
from centflow.schemas import LEDGER, SOURCE
from centflow.sources.table import Table
from tests.building import (
    HOUR,
    MAY,
    NOW,
    collect_by_order,
    make_ledger_change,
    land,
    make_ledger_row,
    order,
    rates,
)


@pytest.fixture
def snapshot(snapshot_of):
    return snapshot_of(
        source_orders=[order(n, currency="???" if n == 5 else "USD") for n in range(6)],
        orders_processed=[make_ledger_row(1, None)],
        rate_responses=[rates()],
    )


def test_incremental_run_selects_new_retried_and_reset_orders(spark, snapshot_of):
    first_run_at = NOW - 2 * HOUR
    one_day_ago = NOW - 24 * HOUR
    snapshot = snapshot_of(
        source_orders=[
            order(1, created_at=one_day_ago),
            order(2, currency="NEW", created_at=None),
            *map(order, (3, 4, 5)),
            order(6, currency="???"),
        ],
        orders_processed=[make_ledger_row(5, True, MAY), make_ledger_row(6, None)],
        ledger_changes=[
            *[make_ledger_change(2, 3, one_day_ago, False)] * 2,
            make_ledger_change(1, 3, one_day_ago, None),
            make_ledger_change(3, 5, one_day_ago, True, deleted=True),
            make_ledger_change(4, 6, one_day_ago, False),
        ],
        rate_responses=[
            rates(1, first_run_at),
            rates(2, NOW, USD=10, NEW=1),
            rates(3, NOW + HOUR),
        ],
    )
    result = transfer_orders_incremental(spark, snapshot.folder)
    assert collect_by_order(result, *result.columns[1:]) == {
        1: ("new", "inserted", 1, NOW, True, NOW),
        2: ("retry", "inserted", 10, NOW, True, NOW),
        3: ("reset", "skipped", 5, first_run_at, True, NOW),
        5: ("reset", "inserted", 1, NOW, True, NOW),
        6: ("reset", "no_rate", None, None, False, None),
    }
