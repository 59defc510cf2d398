"""Boundary-value tests for reports, using small inputs and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from centflow.plans.index import PLANS
from tests.building import (
    FALLBACK_TIME,
    HOUR,
    MAY,
    NOW,
    make_target_row,
    collect_by_order,
    catalog,
    fallback,
    make_ledger_row,
    make_message,
    order,
    order_id,
    rates,
    make_mart_source_row,
    make_response,
    collect_sorted,
    make_mart_row,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
APRIL_1 = date(2025, 4, 1)
APRIL_30 = date(2025, 4, 30)
MAY_1 = MAY.date()


@pytest.fixture
def run(spark, snapshot_of):
    return lambda name, **tables: PLANS[name](spark, snapshot_of(**tables).folder)


def collect_findings(df) -> list[tuple[int, str]]:
    return [(int(key[:8], 16), finding) for key, finding in collect_sorted(df)]


def test_constraints_accept_boundary_values(run):
    messages = [
        make_message(
            1, 1, 1, customer_email="😀" * 255, currency="", amount=99999999.994
        ),
        make_message(
            2, 1, 2, customer_email="a" * 256, currency="USD ", amount=-99999999.995
        ),
        make_message(3, 1, 3),
        make_message(4, 1, 3, order_id=order_id(3).upper(), order_date=None),
        *[make_message(5, 1, 9)] * 2,
        make_message(6, 1, 6, order_id=order_id(6) + "\n", amount=math.nan),
    ]
    assert collect_sorted(
        run("validate_orders", incoming_orders=messages, source_orders=[order(9)])
    ) == [
        (2, "amount", "overflow"),
        (2, "currency", "too_long"),
        (2, "customer_email", "too_long"),
        (3, "order_id", "duplicate_key"),
        (4, "order_date", "null"),
        (4, "order_id", "duplicate_key"),
        (5, "order_id", "existing_key"),
        (6, "amount", "overflow"),
        (6, "order_id", "malformed"),
    ]


def test_reconciliation_reports_every_discrepancy(run):
    mismatched_fields = {
        "customer_email": "Buyer6@example.com",
        "order_date": MAY + TICK,
    }
    mismatched_originals = {
        "original_amount": Decimal("10.01"),
        "original_currency": "usd",
    }
    result = run(
        "reconcile_stores",
        source_orders=[order(n) for n in range(1, 7)],
        orders_processed=[make_ledger_row(n, True) for n in (1, 3, 6, 7)]
        + [make_ledger_row(4, False), make_ledger_row(5, None)],
        orders_eur=[make_target_row(n) for n in (1, 4, 5, 8)]
        + [make_target_row(6, **mismatched_fields, **mismatched_originals)],
    )
    assert collect_findings(result) == [
        (3, "lost"),
        (4, "unmarked"),
        (5, "parked"),
        *((6, f"{name}_differs") for name in ("amount", "currency", "date", "email")),
        (7, "stray_ledger"),
        (8, "stray_target"),
    ]


def test_control_totals_group_source_and_target_by_their_own_order_date(run):
    result = run(
        "daily_control_totals",
        source_orders=[order(1), order(2, "3.00", "GBP"), order(3)],
        orders_processed=[
            make_ledger_row(1, True),
            make_ledger_row(2, True),
            make_ledger_row(3, False),
        ],
        orders_eur=[make_target_row(1), make_target_row(2, order_date=MAY - TICK)],
    )
    assert collect_sorted(result) == [
        (APRIL_30, "USD", 0, 1, 0, 10, False),
        (MAY_1, "GBP", 1, 0, 3, 0, False),
        (MAY_1, "USD", 1, 1, 10, 10, True),
    ]


def test_conversion_audit_tolerates_half_cent_beyond_rate_rounding_range(run):
    # 10 / 0.0010005 is 9995.0025 and 10 / 0.0009995 is 10005.0025.
    amounts = ["9994.99", "9995.00", "10005.00", "10005.01"]
    target = [
        make_target_row(n, amount, exchange_rate=Decimal("0.001"))
        for n, amount in enumerate(amounts)
    ]
    target += [
        make_target_row(n, rate_date=FALLBACK_TIME, exchange_rate=Decimal(rate))
        for n, rate in ((4, "2.000001"), (5, "2"), (6, "0"))
    ]
    result = run(
        "audit_conversions", orders_eur=target, fallback_rates=fallback(USD=2.0000005)
    )
    expected = [
        (0, "wrong_amount"),
        (3, "wrong_amount"),
        (5, "wrong_rate_date"),
        (6, "bad_rate"),
    ]
    assert collect_findings(result) == expected


def test_backlog_hourly_buckets_are_start_inclusive(run):
    times = [datetime(2025, 2, 1), MAY, MAY + HOUR - TICK, MAY + HOUR, MAY, MAY, None]
    ledger_rows = [
        make_ledger_row(1, True, MAY + HOUR),
        make_ledger_row(3, True, MAY),
        make_ledger_row(4, None),
        make_ledger_row(5, True),
    ]
    result = run(
        "backlog_by_hour",
        source_orders=[order(n, created_at=time) for n, time in enumerate(times)],
        orders_processed=ledger_rows,
    )
    counts_by_hour = {row[0]: row[1:] for row in collect_sorted(result)}
    assert len(counts_by_hour) == 92 * 24
    boundary_counts = [counts_by_hour[MAY + n * HOUR] for n in (-1, 0, 1, 2)]
    assert boundary_counts == [(0, 0, 1), (2, 0, 3), (1, 2, 2), (0, 0, 2)]


def test_resubmission_must_be_within_600_seconds_of_previous_order(run):
    delays = [0 * MINUTE, 10 * MINUTE, 20 * MINUTE, 30 * MINUTE + TICK]
    emails = ["é@example.com", " É@example.com ", "é@EXAMPLE.com", "é@example.com"]
    orders = [
        order(n, customer_email=emails[n], order_date=MAY + d)
        for n, d in enumerate(delays)
    ]
    orders += [order(n, customer_email=" ") for n in (4, 5)]
    result = run("resubmitted_orders", source_orders=orders)
    assert collect_sorted(result) == [
        (order_id(n), order_id(0), n + 1, 3) for n in range(3)
    ]


def test_outliers_require_twenty_orders_and_score_above_threshold(run):
    # The median is 10 and the log-scale MAD is ln 2, so the threshold is 10 * 2 ** (3.5 / 0.6745) = 364.8.
    amounts = ["5.00"] * 8 + ["10.00"] * 4 + ["20.00"] * 6 + ["364.00", "365.00"]
    orders = [order(n, amount) for n, amount in enumerate(amounts)]
    orders += [
        order(50 + n, amount, "FEW") for n, amount in enumerate(["0.00", *amounts[1:]])
    ]
    outliers = collect_by_order(
        run("amount_outliers", source_orders=orders), "usual_amount", "score"
    )
    assert outliers == {19: pytest.approx((10, 0.6745 * math.log2(36.5)))}


def test_transfer_preview_classifies_inserts_skips_and_rejects(run):
    result = run(
        "transfer_preview",
        source_orders=[
            *map(order, (1, 2, 3)),
            order(4, currency="OLD"),
            order(5, currency=""),
        ],
        orders_processed=[make_ledger_row(3, None)],
        orders_eur=[make_target_row(2, "1.00")],
        rate_responses=[rates()],
        fallback_rates=fallback(OLD=10.0),
    )
    assert collect_sorted(result) == [
        ("insert", "fallback", 1, 1, MAY),
        ("insert", "live", 1, 5, MAY),
        ("reject", "no_rate", 1, 0, MAY),
        ("skip", "live", 1, 5, MAY),
    ]


def test_revenue_rollup_is_consistent_across_grains(run):
    target = [
        make_target_row(1),
        make_target_row(2, "-1.00", original_currency=""),
        make_target_row(3, order_date=MAY - TICK),
    ]
    assert collect_sorted(run("revenue_rollup", orders_eur=target)) == [
        ("day", APRIL_1, APRIL_30, None, 1, 5),
        ("day", MAY_1, MAY_1, None, 2, 4),
        ("day_currency", APRIL_1, APRIL_30, "USD", 1, 5),
        ("day_currency", MAY_1, MAY_1, "", 1, -1),
        ("day_currency", MAY_1, MAY_1, "USD", 1, 5),
        ("month", APRIL_1, None, None, 1, 5),
        ("month", MAY_1, None, None, 2, 4),
        ("total", None, None, None, 3, 9),
    ]


def test_revaluation_rounds_per_order_and_excludes_unpriced_orders(run):
    target = [
        make_target_row(1),
        make_target_row(2),
        make_target_row(3, original_currency="usd"),
    ]
    assert collect_sorted(
        run("revalue_orders", orders_eur=target, rate_responses=[rates(USD=3)])
    ) == [
        (MAY_1, "USD", 2, 0, 10, Decimal("6.66"), Decimal("-3.34")),
        (MAY_1, "usd", 1, 1, 0, 0, 0),
    ]


def test_top_customers_breaks_ties_at_cutoff_by_email(run):
    target = [
        make_target_row(n, customer_email=f"c{n:02}@example.com") for n in range(22)
    ]
    target += [
        make_target_row(30, customer_email=" C21@example.com", original_currency="usd")
    ]
    target += [make_target_row(31, "99.00", customer_email="")]
    rows = collect_sorted(run("top_customers", orders_eur=target))
    assert rows[0] == (MAY_1, 1, "c21@example.com", 10, 2, 2)
    assert rows[1:] == [
        (MAY_1, n + 2, f"c{n:02}@example.com", 5, 1, 1) for n in range(19)
    ]


def test_revenue_counts_approved_verified_payments_once(run):
    def make_payment(
        transaction_id: int,
        status: str = "approved",
        amount: Decimal | None = Decimal("0.01"),
    ):
        return make_mart_source_row(
            transaction_id, order_id=1, status=status, amount=amount, created_at=MAY
        )

    payments = [
        *map(make_payment, (1, 1, 2, 5)),
        make_payment(3, amount=None),
        make_payment(4, "Approved"),
    ]
    passed_verifications = [
        make_mart_source_row(n, transaction_id=t, outcome="passed")
        for n, t in enumerate((1, 1, 2, 3, 4))
    ]
    result = run(
        "purchases_revenue_eur",
        mart_orders=[make_mart_source_row(1, currency="USD")] * 2,
        mart_transactions=payments,
        mart_verifications=[
            *passed_verifications,
            make_mart_source_row(5, transaction_id=5, outcome="failed"),
        ],
        rate_responses=[rates()],
    )
    assert collect_sorted(result) == [(MAY_1, None, 3, 1, 1, Decimal("0.02"))]


def test_daily_rates_forward_fill_close_on_days_without_quotes(run):
    responses = [rates(2, USD=5), rates(1, USD=3), rates(3, MAY + DAY - TICK, USD=4)]
    result = run(
        "daily_rates", rate_responses=[*responses, rates(4, MAY + 2 * DAY, USD=0)]
    )
    assert collect_sorted(result.filter("currency = 'USD'").drop("currency")) == [
        (MAY_1, 3, 3, 5, 3, 4),
        (MAY_1 + DAY, 0, 4, 4, 4, 4),
        (MAY_1 + 2 * DAY, 0, 4, 4, 4, 4),
    ]


def test_feed_gap_exceeds_ninety_minutes_and_excludes_endpoints(run):
    start = NOW - 180 * MINUTE - TICK
    end = NOW - 90 * MINUTE
    times = [start, start + TICK, end - TICK, end]
    result = run(
        "rate_feed_gaps",
        rate_responses=[rates(8, start), rates(9, end)]
        + [make_response(n, None, time) for n, time in enumerate(times)],
        source_orders=[order(n, created_at=time) for n, time in enumerate(times)],
    )
    assert collect_sorted(result) == [
        ("EUR", start, end, 2, 0),
        ("USD", start, end, 2, 2),
    ]


def test_rate_jump_deviates_over_twenty_percent_from_five_quote_median(run):
    usd_rates = [10, 10, 10, 10, 99, 12, 12.01, 8]
    times = [
        MAY + 6 * HOUR - TICK,
        MAY + 6 * HOUR,
        MAY + 7 * HOUR - TICK,
        MAY + 7 * HOUR,
    ]
    result = run(
        "rate_jumps",
        rate_responses=[
            rates(n, MAY + n * HOUR, USD=rate) for n, rate in enumerate(usd_rates)
        ],
        orders_eur=[make_target_row(n, rate_date=time) for n, time in enumerate(times)],
    )
    jumps = collect_sorted(result.drop("fetched_at"))
    assert jumps == [("USD", 6, 12.01, 10, 2, 10), ("USD", 7, 8, 12, 1, 5)]


def test_quote_is_effective_from_its_fetch_time(run):
    result = run(
        "convert_at_order_date",
        source_orders=[
            order(1, order_date=MAY - TICK),
            order(2),
            order(3, "5000.00", "LOW"),
        ],
        orders_eur=[make_target_row(2, "2.00")],
        rate_responses=[
            rates(2, USD=4, LOW=1e-6),
            rates(1),
            rates(3, MAY + TICK, USD=1),
        ],
        fallback_rates=fallback(USD=10.0),
    )
    assert collect_by_order(result, *result.columns[1:]) == {
        1: ("fallback", None, 1, None),
        2: ("live", 2, Decimal("2.50"), Decimal("-0.50")),
        3: ("overflow", 2, None, None),
    }


def test_every_known_currency_has_effective_rate_or_failure_reason(run):
    result = run(
        "effective_rates",
        source_orders=[order(1), order(2), order(3, currency="usd")],
        orders_processed=[make_ledger_row(2, None)],
        rate_responses=[rates(EUR=0.5, NIL=0, OFF=0, TXT="n/a")],
        currency_responses=[catalog(1, "GON"), catalog(2, "USD", "NEW")],
        fallback_rates=fallback(NIL=3.0, ZER=0.0),
    )
    assert collect_sorted(result) == [
        ("EUR", False, "live", 1, NOW, 0),
        ("NEW", True, "no_rate", None, None, 0),
        ("NIL", False, "fallback", 3, FALLBACK_TIME, 0),
        ("OFF", False, "no_rate", None, None, 0),
        ("USD", True, "live", 4, NOW, 1),
        ("ZER", False, "zero_rate", None, None, 0),
        ("usd", False, "no_rate", None, None, 1),
    ]


def test_drift_counts_rows_matching_both_fallback_rate_and_date(run):
    result = run(
        "fallback_drift",
        orders_eur=[make_target_row(1, rate_date=FALLBACK_TIME), make_target_row(2)],
        rate_responses=[rates(1, USD=4), rates(2, NOW, USD=0)],
        fallback_rates=fallback(USD=2.0, OLD=3.0),
    )
    assert collect_sorted(result) == [
        ("OLD", 3, None, None, None, 0, 0),
        ("USD", 2, 4, MAY, -0.5, 1, 5),
    ]


def test_reverting_to_earlier_values_creates_new_history_version(run):
    states = [(0, None), (0, "open"), (1, "open"), (2, None), (3, None), (4, "open")]
    uploads = [
        make_mart_row((1, 1, 1), MAY + n * HOUR, order_status=status)
        for n, status in states
    ]
    result = run(
        "purchases_history", purchases=[*uploads, make_mart_row((1, 1, None), MAY)]
    )
    assert collect_sorted(
        result, "version_no", "order_status", "valid_from", "valid_to"
    ) == [
        (1, "open", MAY, MAY + 2 * HOUR),
        (2, None, MAY + 2 * HOUR, MAY + 4 * HOUR),
        (3, "open", MAY + 4 * HOUR, None),
    ]


MART = {
    "mart_orders": [make_mart_source_row(n) for n in (1, 2, 3, 4)],
    "mart_transactions": [make_mart_source_row(n, order_id=n) for n in (1, 2, 3, 9)],
    "mart_verifications": [
        make_mart_source_row(n, transaction_id=n) for n in (1, 2, 3, 8)
    ]
    + [make_mart_source_row(4, MAY + TICK, transaction_id=2)] * 2,
    "purchases": [make_mart_row((n, n, n), MAY) for n in (1, 2)]
    + [make_mart_row((2, 2, 4), MAY + TICK + DAY)],
}


def test_change_at_upload_time_does_not_require_refresh(run):
    assert collect_sorted(run("purchases_change_reasons", **MART)) == [
        (2, "stale", MAY, 2, 1, False, 0, 1),
        (3, "new", None, 1, 1, False, 0, 0),
    ]


def test_upload_at_change_time_has_zero_lag(run):
    assert collect_sorted(run("purchases_freshness", **MART)) == [(MAY_1, 4, 3, 8, 24)]


def test_transaction_can_lack_both_order_and_verification(run):
    assert collect_sorted(run("incomplete_chains", **MART).drop("updated_at")) == [
        ("order", 4, "no_transaction"),
        ("transaction", 9, "no_order"),
        ("transaction", 9, "no_verification"),
        ("verification", 8, "no_transaction"),
    ]
