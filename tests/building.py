"""Row factories and test helpers. All addresses, codes and amounts are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centflow.plans.snapshot import INPUT_SCHEMAS

NOW = datetime(2025, 6, 1)
MAY = datetime(2025, 5, 1)
HOUR = timedelta(hours=1)
FALLBACK_TIME = datetime(2025, 2, 20, 7, 20, 34)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def order_id(number: int) -> str:
    """Return a UUID that contains letters and sorts by ``number``."""
    return f"{number:08x}-abcd-4000-8000-000000000000"


def order(number: int, amount: str = "10.00", currency: str = "USD", **changes) -> dict:
    """Build a source order."""
    return {
        "order_id": order_id(number),
        "customer_email": f"buyer{number}@example.com",
        "order_date": MAY,
        "amount": Decimal(amount),
        "currency": currency,
        "created_at": MAY,
    } | changes


def make_ledger_row(
    number: int, processed: bool | None, at: datetime | None = None
) -> dict:
    """Build a ledger row."""
    return {"order_id": order_id(number), "processed": processed, "processed_at": at}


def make_ledger_change(
    change_id: int, number: int, at: datetime, processed: bool | None, **changes
) -> dict:
    """Build a change log record for a ledger row."""
    metadata = {"change_id": change_id, "changed_at": at, "deleted": False}
    return (
        make_ledger_row(number, processed, at if processed else None)
        | metadata
        | changes
    )


def make_target_row(number: int, amount_eur: str = "5.00", **changes) -> dict:
    """Build a target row for ``order(number)``."""
    return order(number) | {
        "original_amount": Decimal("10.00"),
        "original_currency": "USD",
        "amount_eur": Decimal(amount_eur),
        "exchange_rate": Decimal(2),
        "rate_date": MAY,
        "transferred_at": MAY,
        **changes,
    }


def make_message(message_id: int, batch_id: int, number: int, **changes) -> dict:
    """Build an incoming message with ``order(number)`` as its payload."""
    message_fields = {
        "message_id": message_id,
        "batch_id": batch_id,
        "received_at": MAY,
        "amount": 10.0,
    }
    return order(number) | message_fields | changes


def make_response(
    response_id: int, body: str | None, at: datetime = MAY, status: int = 200
) -> dict:
    """Build a raw response from the rate service."""
    return {
        "response_id": response_id,
        "fetched_at": at,
        "http_status": status,
        "body": body,
    }


def rates(response_id: int = 1, at: datetime = MAY, **quotes: object) -> dict:
    """Build a rate response. By default, 1 EUR equals 2 USD."""
    return make_response(
        response_id, json.dumps({"rates": {"EUR": 1, "USD": 2} | quotes}), at
    )


def catalog(response_id: int, *codes: str, at: datetime = MAY) -> dict:
    """Build a currency catalog response."""
    return make_response(
        response_id, json.dumps({code: f"Name of {code}" for code in codes}), at
    )


def fallback(**rates_by_code: float) -> list[dict]:
    """Build fallback rate rows as of ``FALLBACK_TIME``."""
    seconds = (FALLBACK_TIME - datetime(1970, 1, 1)) // timedelta(seconds=1)
    return [
        {"currency": c, "rate": rate, "as_of_epoch": seconds}
        for c, rate in rates_by_code.items()
    ]


def make_mart_source_row(
    record_id: int, updated_at: datetime | None = MAY, **columns
) -> dict:
    """Build a row for one of the mart's source tables."""
    return {"id": record_id, "updated_at": updated_at} | columns


def make_mart_row(ids: tuple, at: datetime | None, **values) -> dict:
    """Build a mart row keyed by order, transaction and verification id."""
    key_fields = dict(zip(("order_id", "transaction_id", "verification_id"), ids))
    return key_fields | {"uploaded_at": at} | values


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, _arrow_schema(name))


def write_snapshot(snapshot_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory. Tables missing from ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), snapshot_dir / f"{name}.parquet"
        )
    return str(snapshot_dir)


def land(landing_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically write rows of an input table to a Parquet file in a landing directory."""
    landing_dir.mkdir(exist_ok=True)
    temp_file = landing_dir / f".{uuid4().hex}"
    pq.write_table(to_arrow_table(name, rows), temp_file)
    temp_file.rename(landing_dir / f"{temp_file.name[1:]}.parquet")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_order(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns keyed by order number. A single column is returned as a scalar."""
    rows = collect_sorted(df, "order_id", *columns)
    by_order = {
        int(row[0][:8], 16): row[1] if len(columns) == 1 else row[1:] for row in rows
    }
    assert len(by_order) == len(rows), "an order occurs twice"
    return by_order


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count rows written by shuffles that include ``column``. AQE must be off."""
    df.collect()
    count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return count


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
