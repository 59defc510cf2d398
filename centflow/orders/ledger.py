"""Operations on the ledger, which tracks each order's transfer status.

``processed`` is true for transferred orders, false for queued orders and null for parked orders.
An order is pending if it is queued or has no ledger row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.times import to_timestamp_literal
from centflow.schemas import ORDER_COLUMNS
from centflow.sources.store import OrderStore
from centflow.sources.table import CommitTag, Table

IS_PENDING = "ledger_state IN ('absent', 'false')"


def with_ledger_state(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``processed_at`` and ``ledger_state`` (absent, false, true or parked)."""
    states_df = ledger.selectExpr(
        "order_id", "processed_at", "coalesce(string(processed), 'parked') AS state"
    )
    return orders.join(states_df, "order_id", "left").selectExpr(
        *orders.columns, "processed_at", "coalesce(state, 'absent') AS ledger_state"
    )


def pending(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the orders pending transfer, with their ``ledger_state``."""
    with_state_df = with_ledger_state(orders.select(ORDER_COLUMNS), ledger)
    return with_state_df.filter(IS_PENDING).drop("processed_at")


def mark_processed(
    ledger: Table,
    orders: DataFrame,
    processed_at: datetime | str,
    note: CommitTag | None = None,
) -> int:
    """Mark orders as processed. ``processed_at`` is a datetime or a timestamp column name."""
    processed_at_sql = (
        processed_at
        if isinstance(processed_at, str)
        else to_timestamp_literal(processed_at)
    )
    return _upsert_state(ledger, orders, "true", processed_at_sql, note)


def park_orders(ledger: Table, orders: DataFrame) -> int:
    """Exclude orders from transfers without marking them as processed."""
    return _upsert_state(ledger, orders, "NULL", "NULL")


def requeue_orders(ledger: Table, orders: DataFrame) -> int:
    """Reset orders to pending."""
    return _upsert_state(ledger, orders, "false", "NULL")


def apply_changes(
    ledger: Table, changes_df: DataFrame, note: CommitTag | None = None
) -> int:
    """Merge a change log into the ledger in one write and return the number of affected orders.

    Each order's latest change, by ``changed_at`` and then ``change_id``, deletes its row if
    ``deleted`` is true and upserts it otherwise. Duplicate changes have no additional effect.
    """
    latest_df = get_latest_changes(changes_df)
    return ledger.merge(
        latest_df.filter("NOT deleted"), latest_df.filter("deleted"), note
    ).count


def get_latest_changes(changes_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each order, optionally also grouping by the ``per`` columns."""
    change = F.struct("changed_at", "change_id", "deleted", "processed", "processed_at")
    latest_df = changes_df.groupBy("order_id", *per).agg(F.max(change).alias("edit"))
    return latest_df.select("order_id", *per, "edit.*")


def register_missing_orders(store: OrderStore) -> int:
    """Insert source order IDs missing from the ledger. Column defaults mark them as queued."""
    ledger = store.ledger()
    missing_df = (
        store.source()
        .read()
        .select("order_id")
        .join(ledger.read(), "order_id", "left_anti")
    )
    return ledger.append(missing_df).count


def mark_loaded_orders(store: OrderStore, now: datetime) -> int:
    """Mark pending orders as processed if they already exist in the target."""
    ledger = store.ledger()
    loaded_df = with_ledger_state(
        store.target().read().select("order_id"), ledger.read()
    )
    return mark_processed(ledger, loaded_df.filter(IS_PENDING), now)


def _upsert_state(
    ledger: Table,
    orders: DataFrame,
    processed_sql: str,
    processed_at_sql: str,
    note: CommitTag | None = None,
) -> int:
    """Upsert ledger rows. ``ledger_state`` must have been read from ``ledger``'s current version."""
    updates_df = orders.selectExpr(
        "order_id",
        f"{processed_sql} AS processed",
        f"{processed_at_sql} AS processed_at",
        "ledger_state",
    )
    return ledger.merge(
        updates_df, note=note, known_new="ledger_state = 'absent'"
    ).count
