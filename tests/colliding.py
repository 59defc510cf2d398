"""Random synthetic tables with low-cardinality ids, times and codes to hit ties and edge cases."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.building import FALLBACK_TIME, MAY, NOW, fallback, order_id, make_response

_CODES = ["EUR", "USD", "AAA", "BBB", "CCC", "DDD", "aaa", " AA", "AA", ""]
_QUOTED_ONLY = [f"Q{number}" for number in range(8)]
_RATES = [1, 0.8, 8, 0.72, 0.9, 3e-6, 1.25e-5, 2e10, 0, 0, -2]
_AMOUNTS = [
    "0.00",
    "0.01",
    "1.02",
    "1.02",
    "-1.02",
    "7.00",
    "350.00",
    "1250.00",
    "99999999.99",
]
_EMAILS = ["a@example.com", " A@example.com", "é@example.com", "É@EXAMPLE.COM", " ", ""]
_BASE_TIMES = [
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2),
    datetime(2025, 4, 10),
    MAY,
    NOW,
]
_MINUTE_OFFSETS = [-1440, -120, -90, -10, 0, 0, 10, 20, 90, 120]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def often(self, value):
        """Return ``value`` with 90% probability, otherwise None."""
        return value if self.random() < 0.9 else None

    def time(self) -> datetime:
        offset = timedelta(
            minutes=self.choice(_MINUTE_OFFSETS), microseconds=self.pick(0, 0, 0, 1, -1)
        )
        return self.choice(_BASE_TIMES) + offset

    def amount(self) -> Decimal:
        return Decimal(self.choice(_AMOUNTS))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_colliding_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_rate_tables(rng)
        | _generate_order_tables(rng)
        | _generate_mart_tables(rng)
    )


def _generate_rate_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_responses(count: int, values: list, build_payload) -> list[dict]:
        rows = []
        for response_id in rng.sample(range(1000), count):
            codes = [code for code in _CODES[:6] + _QUOTED_ONLY if rng.random() < 0.8]
            body = json.dumps(
                build_payload({code: rng.choice(values) for code in codes})
            )
            body = rng.often(body if rng.random() < 0.9 else body[:-1])
            rows.append(make_response(response_id, body, rng.time(), rng.often(200)))
        return rows

    fallback_rates = {
        code: rng.pick(0.0, 0.8, 8.0, 1.25e-5) for code in rng.sample(_CODES, 6)
    }
    return {
        "rate_responses": generate_responses(
            150, [*_RATES, None, "n/a"], lambda rates: {"rates": rates}
        ),
        "currency_responses": generate_responses(30, ["Crown", "Shell", None, 1], dict),
        "fallback_rates": fallback(**fallback_rates | {"USD": 1.25}),
    }


def _generate_order_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_order(number: int) -> dict:
        return {
            "order_id": order_id(number),
            "customer_email": rng.choice(_EMAILS),
            "order_date": rng.time(),
            "amount": rng.amount(),
            "currency": rng.choice(_CODES + ["AAA"] * 8),
            "created_at": rng.often(rng.time()),
        }

    def generate_ledger_row(number: int) -> dict:
        state = {
            "processed": rng.pick(True, False, None),
            "processed_at": rng.often(rng.time()),
        }
        return {"order_id": order_id(number)} | state

    def generate_ledger_change(change_id: int) -> dict:
        changed_at = NOW + timedelta(
            minutes=rng.choice(_MINUTE_OFFSETS[:7]), microseconds=rng.pick(0, 1, -1)
        )
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "deleted": rng.random() < 0.2,
        }
        return generate_ledger_row(rng.randint(560, 610)) | metadata

    def generate_target_row(order: dict) -> dict:
        return order | {
            "original_amount": order["amount"],
            "original_currency": order["currency"],
            "amount_eur": rng.pick(rng.amount(), Decimal("1.27"), Decimal("1.28")),
            "exchange_rate": Decimal(rng.pick("0.8", "8", "1", "0.000013", "0")),
            "rate_date": rng.pick(FALLBACK_TIME, rng.time()),
            "transferred_at": rng.often(rng.time()),
        }

    def generate_message(message_id: int) -> dict:
        payload = generate_order(rng.randint(590, 760)) | {
            "amount": rng.pick(1.005, 2.675, -7.0, 350.0)
        }
        invalid_fields = [
            {"amount": math.inf},
            {"currency": "EURO"},
            {"order_date": None},
            {"order_id": ""},
        ]
        changes = rng.pick(
            *invalid_fields, *[{}, {"order_id": payload["order_id"].upper()}] * 20
        )
        metadata = {
            "message_id": message_id,
            "batch_id": rng.randint(0, 130),
            "received_at": MAY,
        }
        return payload | changes | metadata

    source_orders = [generate_order(number) for number in range(600)]
    target_orders = rng.sample(source_orders[:400], 150) + [
        generate_order(number) for number in range(550, 620)
    ]
    return {
        "source_orders": source_orders,
        "orders_processed": [
            generate_ledger_row(number) for number in rng.sample(range(620), 350)
        ],
        "ledger_changes": rng.with_copies(
            [generate_ledger_change(number) for number in range(150)]
        ),
        "orders_eur": [generate_target_row(order) for order in target_orders],
        "incoming_orders": rng.with_copies(
            [generate_message(number) for number in range(300)]
        ),
    }


def _generate_mart_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_records(count: int, **choices: list) -> list[dict]:
        return [
            {"id": record_id}
            | {name: rng.often(rng.time()) for name in ("created_at", "updated_at")}
            | {name: rng.often(rng.choice(values)) for name, values in choices.items()}
            for record_id in range(count)
        ]

    orders = generate_records(60, status=["open", "paid"], currency=_CODES)
    amounts = [Decimal(amount) for amount in _AMOUNTS]
    statuses = ["approved", "Approved"]
    transactions = generate_records(
        120, order_id=range(66), status=statuses, channel=["card"], amount=amounts
    )
    verifications = generate_records(
        200, transaction_id=range(130), outcome=["passed", "failed"], kind=["device"]
    )

    def generate_purchase() -> dict:
        verification = rng.choice(verifications[:60])
        transaction = transactions[
            (verification["transaction_id"] or 0) % len(transactions)
        ]
        order = orders[(transaction["order_id"] or 0) % len(orders)]
        row = {
            "order_id": transaction["order_id"],
            "transaction_id": verification["transaction_id"],
            "verification_id": verification["id"],
            "order_status": order["status"],
            "transaction_status": transaction["status"],
            "verification_outcome": verification["outcome"],
            "transaction_amount": transaction["amount"],
            "order_currency": order["currency"],
            "uploaded_at": max(rng.time(), rng.time(), rng.time()),
        }
        return {name: rng.often(value) for name, value in row.items()}

    return {
        "mart_orders": rng.with_copies(orders),
        "mart_transactions": rng.with_copies(transactions),
        "mart_verifications": rng.with_copies(verifications),
        "purchases": rng.with_copies([generate_purchase() for _ in range(200)]),
    }
