"""Join the sources into chains: an order, one of its transactions and one of its verifications.

In each source, rows with the same ``id`` are exact duplicates. Null or unknown ids match nothing.
Transactions can be heavily skewed toward one order, and verifications toward one transaction, so
both joins are salted.
"""

from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.operators.copies import count_copies, repeat_rows
from centflow.operators.joins import (
    HotKeys,
    find_hot_keys,
    hashable_columns,
    salted_join,
)
from centflow.operators.probes import prefilter_by_keys
from centflow.sources.scratch import stage

# Chain columns stored in the mart, in the order used to break ties between uploads.
CHAIN_VALUE_COLUMNS = (
    "transaction_amount",
    "order_status",
    "transaction_status",
    "verification_outcome",
    "order_currency",
)

OrderTransform = Callable[[DataFrame], DataFrame]


class MartSources:
    """The three source tables, with all columns except foreign keys prefixed by table."""

    def __init__(
        self, orders: DataFrame, transactions: DataFrame, verifications: DataFrame
    ):
        self.order_rows = prefix_columns(orders, "order")
        self.transaction_rows = prefix_columns(transactions, "transaction")
        self.verification_rows = prefix_columns(verifications, "verification")

    @cached_property
    def hot_orders(self) -> HotKeys:
        """The hot ``order_id`` keys in the transactions table."""
        return find_hot_keys(self.transaction_rows, ["order_id"])

    @cached_property
    def hot_transactions(self) -> HotKeys:
        """The hot ``transaction_id`` keys in the verifications table."""
        return find_hot_keys(self.verification_rows, ["transaction_id"])

    def orders(self) -> DataFrame:
        """Return the deduplicated orders."""
        return self.order_rows.dropDuplicates(["order_id"])

    def transactions(self) -> DataFrame:
        """Return the deduplicated transactions."""
        return _deduplicate_for_join(
            self.transaction_rows, "transaction_id", "order_id", self.hot_orders
        )

    def verifications(self) -> DataFrame:
        """Return the deduplicated verifications."""
        df = self.verification_rows
        return _deduplicate_for_join(
            df, "verification_id", "transaction_id", self.hot_transactions
        )

    def chains(self, transform_orders: OrderTransform | None = None) -> DataFrame:
        """Return distinct complete chains. ``transform_orders`` can filter or enrich orders first."""
        orders = transform_orders(self.orders()) if transform_orders else self.orders()
        return self._link(orders, self.transactions(), self.verifications())

    def chains_of(self, order_ids_df: DataFrame, max_orders: int) -> DataFrame:
        """Return the chains for the given orders, filtering out other records at scan time.

        ``max_orders`` is an upper bound on the number of order ids.
        """
        filtered_sources = copy(self)
        filtered_sources.order_rows = prefilter_by_keys(
            self.order_rows, order_ids_df, max_orders, ["order_id"]
        )
        staged_transactions = stage(
            prefilter_by_keys(
                self.transaction_rows, order_ids_df, max_orders, ["order_id"]
            )
        )
        verifications = prefilter_by_keys(
            self.verification_rows,
            staged_transactions.rows,
            staged_transactions.count,
            ["transaction_id"],
        )
        filtered_sources.transaction_rows, filtered_sources.verification_rows = (
            staged_transactions.rows,
            verifications,
        )
        return filtered_sources.chains(
            lambda orders: orders.join(order_ids_df, "order_id")
        )

    def joined_rows(
        self, transform_orders: OrderTransform, condition: str
    ) -> DataFrame:
        """Return the chains matching ``condition``, with one row per combination of source rows.

        Heavily duplicated records are collapsed to one row and a count for the joins, then expanded.
        """
        tables = (self.order_rows, self.transaction_rows, self.verification_rows)
        if not self._has_hot_copies():
            return self._link(transform_orders(tables[0]), *tables[1:]).filter(
                condition
            )
        count_columns = ("_orders", "_transactions", "_verifications")
        orders, transactions, verifications = map(count_copies, tables, count_columns)
        chains_df = self._link(
            transform_orders(orders), transactions, verifications
        ).filter(condition)
        return repeat_rows(chains_df, F.expr(" * ".join(count_columns))).drop(
            "copy_no", *count_columns
        )

    def _has_hot_copies(self) -> bool:
        # Duplicates share a foreign key, so a table without hot keys has no heavily duplicated rows.
        child_tables = (
            (self.transaction_rows, self.hot_orders),
            (self.verification_rows, self.hot_transactions),
        )
        return bool(find_hot_keys(self.order_rows, ["order_id"])) or any(
            find_hot_keys(df, hashable_columns(df))
            for df, hot_keys in child_tables
            if hot_keys
        )

    def _link(
        self, orders: DataFrame, transactions: DataFrame, verifications: DataFrame
    ) -> DataFrame:
        order_transactions_df = salted_join(
            transactions, orders, ["order_id"], hot=self.hot_orders
        )
        return salted_join(
            verifications,
            order_transactions_df,
            ["transaction_id"],
            hot=self.hot_transactions,
        )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix all columns except the foreign key, so that names are unique after joining."""
    foreign_key = {"transaction": "order_id", "verification": "transaction_id"}.get(
        prefix
    )
    return df.toDF(
        *(name if name == foreign_key else f"{prefix}_{name}" for name in df.columns)
    )


def _deduplicate_for_join(
    df: DataFrame, primary_key: str, foreign_key: str, hot_keys: HotKeys
) -> DataFrame:
    """Drop duplicates. Without hot keys, deduplication and the parent join share one shuffle."""
    if hot_keys:
        return df.dropDuplicates([primary_key])
    return df.repartition(foreign_key).dropDuplicates([foreign_key, primary_key])
