"""Emit due order-transaction-verification chains from out-of-order, arbitrarily late records.

A stream-stream join without a watermark would keep all three inputs in executor state indefinitely,
with all of an order's transactions in a single task. Instead, the required order and transaction
columns are stored in tables, and a third table buffers each verification until its chain is
complete. A verification is retried only when its transaction, or that transaction's order, arrives.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.functions.money import AMOUNT_TYPE
from centflow.mart.chains import CHAIN_VALUE_COLUMNS, prefix_columns
from centflow.mart.changes import (
    CHANGE_TYPE,
    CHANGED_AT,
    NEEDS_REFRESH,
    get_first_uploads,
)
from centflow.operators.joins import lookup_join, union_by_name
from centflow.operators.probes import prefilter_by_keys
from centflow.schemas import CHAIN_IDS, PURCHASES, TIME, TableSpec, plain_fields
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage
from centflow.sources.table import WriterStep, Table
from centflow.streaming.schedule import Schedule

DUE_CHAINS = TableSpec(
    "due_chains",
    key=("verification_id",),
    fields=(
        *PURCHASES.fields_named(*CHAIN_IDS),
        *plain_fields(change_kind="string", changed_at=TIME),
        *PURCHASES.fields_named(*CHAIN_VALUE_COLUMNS),
    ),
)

SEEN_ORDERS = TableSpec(
    "seen_orders",
    key=("order_id",),
    fields=plain_fields(
        order_id="bigint",
        order_status="string",
        order_currency="string",
        order_updated_at=TIME,
    ),
)

SEEN_TRANSACTIONS = TableSpec(
    "seen_transactions",
    key=("transaction_id",),
    fields=plain_fields(
        transaction_id="bigint",
        order_id="bigint",
        transaction_status="string",
        transaction_amount=AMOUNT_TYPE,
        transaction_updated_at=TIME,
    ),
)

WAITING_VERIFICATIONS = TableSpec(
    "waiting_verifications",
    key=("verification_id",),
    fields=plain_fields(
        verification_id="bigint",
        transaction_id="bigint",
        verification_outcome="string",
        verification_updated_at=TIME,
    ),
)


def emit_due_chains(
    orders: DataFrame,
    transactions: DataFrame,
    verifications: DataFrame,
    purchases: DataFrame,
    location: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Join the three streams and write chains that are new or stale in the mart to ``DUE_CHAINS``.

    Writes are idempotent: existing chains are skipped, so duplicates and replays add no rows.
    """
    open_table = partial(Table, orders.sparkSession, location)
    streams = {
        "order": orders,
        "transaction": transactions,
        "verification": verifications,
    }
    records_df = union_by_name(
        prefix_columns(df, record_type).withColumn("record", F.lit(record_type))
        for record_type, df in streams.items()
    )
    required_cols = {
        "record",
        *SEEN_ORDERS.columns,
        *SEEN_TRANSACTIONS.columns,
        *WAITING_VERIFICATIONS.columns,
    }

    def process_batch(batch_df: DataFrame, step: WriterStep) -> None:
        staged = stage(batch_df.distinct())
        batch_by_type = {
            record_type: staged.rows.filter(f"record = '{record_type}'")
            for record_type in streams
        }
        seen_orders_df = _append_seen_records(
            open_table(SEEN_ORDERS), batch_by_type["order"], step
        )
        seen_transactions_df = _append_seen_records(
            open_table(SEEN_TRANSACTIONS), batch_by_type["transaction"], step
        )
        matched_transactions_df = prefilter_by_keys(
            seen_transactions_df, batch_by_type["order"], staged.count, ["order_id"]
        )
        affected_ids = stage(
            union_by_name(
                [batch_by_type["transaction"], matched_transactions_df]
            ).select("transaction_id")
        )
        buffer_table = open_table(WAITING_VERIFICATIONS)
        retry_df = prefilter_by_keys(
            buffer_table.read(),
            affected_ids.rows,
            affected_ids.count,
            ["transaction_id"],
        )
        new_verifications_df = batch_by_type["verification"].select(
            WAITING_VERIFICATIONS.columns
        )
        candidates = union_by_name(
            [new_verifications_df, retry_df.withColumn("waited", F.lit(True))]
        )
        candidates = stage(candidates.dropna(subset="transaction_id"))
        chains = stage(
            _join_chains(candidates, seen_transactions_df, seen_orders_df, purchases)
        )
        due_df = chains.rows.filter(
            f"order_id IS NOT NULL AND {NEEDS_REFRESH}"
        ).selectExpr(
            "* EXCEPT (waited)",
            f"{CHANGE_TYPE} AS change_kind",
            f"{CHANGED_AT} AS changed_at",
        )
        open_table(DUE_CHAINS).insert_absent(due_df.distinct(), chains.count)
        buffer_table.merge(
            upsert=chains.rows.filter("order_id IS NULL AND waited IS NULL"),
            delete=chains.rows.filter("order_id IS NOT NULL AND waited"),
        )
        buffer_table.compact_if_outdated()

    projected_df = records_df.select(
        [name for name in records_df.columns if name in required_cols]
    )
    return schedule.start("due_chains", projected_df, process_batch)


def _append_seen_records(
    table: Table, records_df: DataFrame, step: WriterStep
) -> DataFrame:
    """Append a micro-batch idempotently and return all stored records, which may include duplicates."""
    if not table.has_applied(step):
        table.append(records_df, note=step)
    return table.read()


def _join_chains(
    verifications: WriteResult,
    transactions: DataFrame,
    orders: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Left join each verification to its transaction and order, matching only when both exist."""
    verifications_df = verifications.rows
    row_count = verifications.count
    matched_transactions_df = prefilter_by_keys(
        transactions, verifications_df, row_count, ["transaction_id"]
    ).distinct()
    matched_orders_df = prefilter_by_keys(
        orders, matched_transactions_df, row_count, ["order_id"]
    ).dropDuplicates(["order_id"])
    first_uploads_df = get_first_uploads(
        prefilter_by_keys(purchases, matched_transactions_df, row_count, ["order_id"])
    )
    enriched_orders_df = matched_orders_df.join(first_uploads_df, "order_id", "left")
    joined_df = lookup_join(
        matched_transactions_df,
        enriched_orders_df,
        row_count,
        ["order_id"],
        hot=transactions,
    )
    return lookup_join(
        verifications_df, joined_df, row_count, ["transaction_id"], "left"
    )
