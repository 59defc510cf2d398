"""Synthetic edge-case rows to append to the sample tables. Some are deliberately malformed."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from tests.building import (
    FALLBACK_TIME,
    HOUR,
    MAY,
    NOW,
    make_target_row,
    catalog,
    make_ledger_change,
    fallback,
    make_ledger_row,
    make_message,
    order,
    order_id,
    rates,
    make_mart_source_row,
    make_response,
    make_mart_row,
)

TICK = timedelta(microseconds=1)
# Falls in the daylight saving gap, so this local time does not exist in the test time zone.
SKIPPED_TIME = datetime(2025, 3, 9, 2, 30)
LATE = NOW - timedelta(minutes=20)
FIRST_ID = 9_000_000

_EDGE_RATES = {
    "TIE": 0.8,
    "ULP": 0.8000000000000002,
    "NEG": -4,
    "BIG": 1e10,
    "TXT": "1.5",
}

RATE_RESPONSES = [
    rates(9001, SKIPPED_TIME, LOW=1e-6, OLD=3),
    rates(9002, MAY, LOW=2e-6, FBK=5),
    rates(9003, MAY + 300 * HOUR, LOW=5e-5),
    rates(9005, LATE, LOW=1e-6, NIL=0, **_EDGE_RATES),
    rates(9004, LATE, TIE=0.5, GON=2),
    rates(9006, LATE + TICK, EUR=0, TIE=1.6),
    rates(9007, LATE + TICK, EUR="1", USD=None),
    make_response(
        9008, json.dumps({"rates": {"EUR": 1, "USD": 9}}) + " and more", LATE + TICK
    ),
    make_response(9009, json.dumps({"rates": [1, 2]}), LATE + TICK),
    make_response(9010, json.dumps([{"rates": {"EUR": 1}}]), LATE + TICK),
    make_response(
        9011, json.dumps({"rates": {"EUR": 1, "USD": 100}}) + ',"x":1', LATE + TICK
    ),
]

CURRENCY_RESPONSES = [
    make_response(
        9001,
        json.dumps({"EUR": None, "usd": 5, "a.b": "Dotted", "": "Empty"}),
        NOW - TICK,
    ),
    catalog(9000, "OLD", at=NOW - TICK),
    make_response(9002, "{}", NOW),
    make_response(9003, '["EUR"]', NOW),
    make_response(9004, '{"BAD": "Bad"},"x":1', NOW),
]

_RESENT = {"customer_email": " Ñandú@Example.com ", "amount": "7.00"}

SOURCE_ORDERS = [
    order(1, "1.02", "TIE", order_date=LATE),
    order(2, "1.02", "ULP", order_date=LATE - TICK),
    order(3, "-1.02", "TIE", created_at=None),
    order(4, "0.02", "NEG"),
    order(5, "99999999.99", "BIG", order_date=NOW),
    order(6, "1.00", "TXT"),
    order(7, "150.00", "LOW", order_date=SKIPPED_TIME, created_at=SKIPPED_TIME),
    order(8, "1000.00", "LOW", created_at=None),
    order(9, "99999.00", "LOW", created_at=datetime(2020, 1, 1)),
    order(10, "0.00", "tie"),
    order(11, "1.00", " ZR"),
    order(12, "1.00", "GON", created_at=LATE),
    order(
        13, order_date=datetime(1969, 12, 31, 23, 59, 59, 999999), created_at=NOW + HOUR
    ),
    order(14, order_date=datetime(2200, 1, 1), customer_email="😀" * 255),
    order(15, currency="usd", customer_email="  "),
    order(16, created_at=NOW - 2 * HOUR),
    order(17),
    order(18),
    order(19, currency="???"),
    order(20, **_RESENT),
    order(21, **_RESENT | {"customer_email": "ñandú@example.com"}),
    order(22, **_RESENT, order_date=MAY + timedelta(seconds=600)),
    order(23, **_RESENT, order_date=MAY + timedelta(seconds=1200) + TICK),
]

LEDGER = [
    make_ledger_row(1, False, MAY),
    make_ledger_row(6, False, MAY),
    make_ledger_row(17, True, MAY + 2 * HOUR),
    make_ledger_row(18, True, MAY + 2 * HOUR + TICK),
    make_ledger_row(19, True, MAY - HOUR),
    make_ledger_row(20, None),
    make_ledger_row(21, True),
    make_ledger_row(90, False),
]

LEDGER_CHANGES = [
    make_ledger_change(FIRST_ID + 1, 17, NOW - HOUR, True),
    *[make_ledger_change(FIRST_ID + 2, 17, NOW - HOUR, True, deleted=True)] * 2,
    make_ledger_change(FIRST_ID + 3, 17, NOW - HOUR - TICK, False),
    make_ledger_change(FIRST_ID + 4, 20, NOW - 2 * HOUR, False),
    make_ledger_change(FIRST_ID + 5, 19, NOW - 2 * HOUR - TICK, False),
    make_ledger_change(FIRST_ID + 6, 10, LATE, None),
    make_ledger_change(FIRST_ID + 7, 13, LATE, False),
    make_ledger_change(FIRST_ID + 8, 91, LATE, False),
]

_FALLBACK_RATE_FIELDS = {
    "original_currency": "FBK",
    "exchange_rate": Decimal(4),
    "rate_date": FALLBACK_TIME,
}

TARGET = [
    make_target_row(1),
    make_target_row(15, order_date=SKIPPED_TIME, transferred_at=None),
    make_target_row(
        30, "2.50", **_FALLBACK_RATE_FIELDS, transferred_at=MAY + 24 * HOUR
    ),
    make_target_row(
        31, "2.50", **_FALLBACK_RATE_FIELDS, transferred_at=MAY + 24 * HOUR + TICK
    ),
    make_target_row(32, "2.51", **_FALLBACK_RATE_FIELDS, transferred_at=None),
    make_target_row(
        33,
        "-800000.00",
        original_amount=Decimal(-10),
        exchange_rate=Decimal("0.000013"),
    ),
    make_target_row(
        34,
        "-800000.01",
        original_amount=Decimal(-10),
        exchange_rate=Decimal("0.000013"),
    ),
    make_target_row(35, exchange_rate=Decimal(-2), rate_date=FALLBACK_TIME),
    make_target_row(36, rate_date=FALLBACK_TIME),
]

INCOMING = [
    make_message(9001, 901, 101, amount=1.005),
    make_message(9002, 902, 101, order_id=order_id(101).upper()),
    make_message(9003, 902, 102),
    make_message(9004, 903, 102, amount=99999999.994),
    make_message(9005, 904, 103, amount=-99999999.995),
    make_message(9006, 905, 103, customer_email="😀" * 255, currency=""),
    make_message(9007, 906, 104, order_id=order_id(104) + "\n"),
    make_message(9008, 907, 1),
    make_message(9009, 908, 105),
    make_message(9010, 908, 105),
    *[make_message(9011, 909, 106, order_date=SKIPPED_TIME)] * 5,
]

_A, _B, _C = FIRST_ID, FIRST_ID + 1, FIRST_ID + 2

MART_ORDERS = [
    *[make_mart_source_row(_A, None, currency="TIE")] * 4,
    make_mart_source_row(_B),
    make_mart_source_row(_C),
]
MART_TRANSACTIONS = [
    *[
        make_mart_source_row(
            _A, None, order_id=_A, status="approved", amount=Decimal("1.02")
        )
    ]
    * 2,
    make_mart_source_row(_B, order_id=_B),
    make_mart_source_row(_C, order_id=_C),
]
MART_VERIFICATIONS = [
    *[make_mart_source_row(_A, None, transaction_id=_A, outcome="passed")] * 3,
    make_mart_source_row(_B, transaction_id=_B),
    make_mart_source_row(_C, MAY + TICK, transaction_id=_C),
]
PURCHASES = [
    make_mart_row((_B, _B, _B), None, order_status=""),
    make_mart_row((_C, _C, _C), MAY, order_status="open"),
    make_mart_row((_C, _C, _C), MAY + HOUR, order_status="😀"),
    make_mart_row((_C, _C, _C), MAY + HOUR, order_status="￿"),
    make_mart_row((_C, _C, _C), MAY + 2 * HOUR, order_status="open"),
    make_mart_row((_C, _C, _C), MAY + 3 * HOUR, order_status="open"),
    make_mart_row((_C, _B, _B), NOW),
    *[make_mart_row((_C, None, None), None)] * 3,
    *[make_mart_row((None, None, None), None)] * 3,
]

EDGE_CASE_ROWS = {
    "rate_responses": RATE_RESPONSES,
    "currency_responses": CURRENCY_RESPONSES,
    "fallback_rates": fallback(FBK=4.0, ZR=0.0, TXT=8.0),
    "source_orders": SOURCE_ORDERS,
    "orders_processed": LEDGER,
    "ledger_changes": LEDGER_CHANGES,
    "orders_eur": TARGET,
    "incoming_orders": INCOMING,
    "mart_orders": MART_ORDERS,
    "mart_transactions": MART_TRANSACTIONS,
    "mart_verifications": MART_VERIFICATIONS,
    "purchases": PURCHASES,
}
