"""Columns, keys, constraints and defaults for the core tables, plus input schemas.

Job-specific tables are defined in the module of the job that uses them.
"""

from dataclasses import dataclass
from typing import Self

from centflow.functions.money import AMOUNT_TYPE, STORED_RATE_TYPE

EUR = "EUR"
TIME = "timestamp_ntz"
DEFAULT_NOW = "now"
UUID_PATTERN = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is ``DEFAULT_NOW`` or a SQL literal, and applies only when the column is omitted.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Updates and deletes match rows on ``key``.

    ``monthly_by`` names the timestamp column used to partition the table by calendar month.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    monthly_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def fields_named(self, *names: str) -> tuple[Field, ...]:
        """Return the fields with the given names, in schema order."""
        return tuple(field for field in self.fields if field.name in names)

    @classmethod
    def from_dict(cls, spec_dict: dict) -> Self:
        """Deserialize a spec from the output of ``dataclasses.asdict``."""
        fields = tuple(Field(**field) for field in spec_dict["fields"])
        return cls(
            spec_dict["name"], tuple(spec_dict["key"]), fields, spec_dict["monthly_by"]
        )


def plain_fields(**column_types: str) -> tuple[Field, ...]:
    """Build fields with no constraints or defaults."""
    return tuple(Field(name, column_type) for name, column_type in column_types.items())


ORDER_ID = Field(
    "order_id", "string", required=True, max_length=36, pattern=UUID_PATTERN
)
ORDER_COLUMNS = ["order_id", "customer_email", "order_date", "amount", "currency"]

SOURCE = TableSpec(
    "source_orders",
    key=("order_id",),
    fields=(
        ORDER_ID,
        Field("customer_email", "string", required=True, max_length=255),
        Field("order_date", TIME, required=True),
        Field("amount", AMOUNT_TYPE, required=True),
        Field("currency", "string", required=True, max_length=3),
        Field("created_at", TIME, default=DEFAULT_NOW),
    ),
)

LEDGER = TableSpec(
    "orders_processed",
    key=("order_id",),
    fields=(
        ORDER_ID,
        Field("processed", "boolean", default="false"),
        Field("processed_at", TIME),
    ),
)

LEDGER_CHANGES = TableSpec(
    "ledger_changes",
    key=("change_id",),
    fields=plain_fields(
        change_id="bigint",
        order_id="string",
        changed_at=TIME,
        deleted="boolean",
        processed="boolean",
        processed_at=TIME,
    ),
)


def amount_column(base_currency: str) -> str:
    """Return the column name for amounts converted to ``base_currency``."""
    return f"amount_{base_currency.lower()}"


def target_spec(base_currency: str) -> TableSpec:
    """Build the table spec for orders converted to ``base_currency``, named after that currency."""
    return TableSpec(
        f"orders_{base_currency.lower()}",
        key=("order_id",),
        fields=(
            ORDER_ID,
            Field("customer_email", "string", required=True, max_length=255),
            Field("order_date", TIME, required=True),
            Field("original_amount", AMOUNT_TYPE, required=True),
            Field("original_currency", "string", required=True, max_length=3),
            Field(amount_column(base_currency), AMOUNT_TYPE, required=True),
            Field("exchange_rate", STORED_RATE_TYPE, required=True),
            Field("rate_date", TIME, required=True),
            Field("created_at", TIME, default=DEFAULT_NOW),
            Field("transferred_at", TIME, default=DEFAULT_NOW),
        ),
    )


TARGET = target_spec(EUR)

CHAIN_IDS = ("order_id", "transaction_id", "verification_id")

PURCHASES = TableSpec(
    "purchases",
    key=CHAIN_IDS,
    fields=plain_fields(
        order_id="bigint",
        transaction_id="bigint",
        verification_id="bigint",
        order_status="string",
        transaction_status="string",
        verification_outcome="string",
        transaction_amount=AMOUNT_TYPE,
        order_currency="string",
        uploaded_at=TIME,
    ),
)

INCOMING_ORDERS = TableSpec(
    "incoming_orders",
    key=("message_id",),
    fields=plain_fields(
        message_id="bigint",
        batch_id="bigint",
        received_at=TIME,
        order_id="string",
        customer_email="string",
        order_date=TIME,
        amount="double",
        currency="string",
    ),
)

RESPONSES_SCHEMA = (
    f"response_id bigint, fetched_at {TIME}, http_status int, body string"
)
FALLBACK_RATES_SCHEMA = "currency string, rate double, as_of_epoch bigint"
MART_ORDERS_SCHEMA = (
    f"id bigint, customer_id bigint, status string, amount {AMOUNT_TYPE}, currency string, "
    f"note string, created_at {TIME}, updated_at {TIME}"
)
MART_TRANSACTIONS_SCHEMA = (
    f"id bigint, order_id bigint, channel string, status string, amount {AMOUNT_TYPE}, "
    f"created_at {TIME}, updated_at {TIME}"
)
MART_VERIFICATIONS_SCHEMA = (
    "id bigint, transaction_id bigint, kind string, outcome string, "
    f"created_at {TIME}, updated_at {TIME}"
)
