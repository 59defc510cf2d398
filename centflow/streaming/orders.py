"""Streaming jobs that generate, ingest and transfer orders.

These jobs use no watermark, because orders and their redeliveries can arrive arbitrarily late.
They deduplicate against the stored tables instead, using key lookups for small micro-batches.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centflow.functions.times import Clock, utc_now
from centflow.operators.copies import repeat_rows
from centflow.operators.joins import NO_HOT_KEYS, lookup_join
from centflow.operators.probes import prefilter_by_keys, probe_join
from centflow.orders.generation import OrderGenerator
from centflow.orders.intake import (
    as_orders,
    check_messages,
    set_invalid_aside,
    stored_keys,
)
from centflow.orders.ledger import pending
from centflow.orders.transfer import (
    OnError,
    TransferReport,
    commit_batch,
    price_batch,
    transfer,
)
from centflow.rates.catalog import parse_valid_catalogs
from centflow.rates.pricing import RateFeed
from centflow.schemas import ORDER_COLUMNS, SOURCE, TIME, TableSpec, plain_fields
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep, Table
from centflow.streaming.schedule import Schedule, read_heartbeat_stream

logger = logging.getLogger(__name__)

GENERATED_ORDERS = TableSpec(
    "generated_orders",
    key=SOURCE.key,
    fields=plain_fields(
        **{field.name: field.type for field in SOURCE.fields}, response_id="bigint"
    ),
)

REJECTED_POLLS = TableSpec(
    "refused_polls",
    key=("response_id",),
    fields=plain_fields(response_id="bigint", fetched_at=TIME, reason="string"),
)

RECEIPTS = TableSpec(
    "message_receipts",
    key=("message_id",),
    fields=plain_fields(message_id="bigint", order_id="string", outcome="string"),
)


def _log_report(step: WriterStep, report: TransferReport) -> None:
    logger.info("increment %d of %s: %s", step.number, step.writer, report)


@dataclass(frozen=True)
class RecurringTransfer:
    """Runs the transfer on a schedule, calling ``read_feed`` to reload the rates for each run."""

    store: OrderStore
    read_feed: Callable[[], RateFeed]
    clock: Clock = utc_now
    on_error: OnError = OnError.QUARANTINE
    on_report: Callable[[WriterStep, TransferReport], None] = _log_report

    def follow(self, orders_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Transfer streamed orders incrementally, without rereading earlier ones.

        Quarantined and requeued orders are handled by ``sweep`` or ``LedgerChangeConsumer``.
        """

        def transfer_batch(batch_df: DataFrame, step: WriterStep) -> None:
            now, ledger = self.clock(), self.store.ledger()
            prices = self.read_feed().price_list(now, self.store.base)
            staged = stage(batch_df.select(ORDER_COLUMNS))
            ledger_df = ledger.lookup(staged.rows, staged.count)
            pending_df = pending(staged.rows, ledger_df).dropDuplicates(["order_id"])
            priced_batch = price_batch(pending_df, prices, now, self.on_error)
            self.on_report(step, commit_batch(self.store, ledger, priced_batch))

        return schedule.start("transfer", orders_df, transfer_batch)

    def sweep(self, schedule: Schedule) -> StreamingQuery:
        """Transfer all pending orders in the source table on each trigger."""

        def transfer_pending(_heartbeat_df: DataFrame, step: WriterStep) -> None:
            report = transfer(self.store, self.read_feed(), self.clock(), self.on_error)
            self.on_report(step, report)

        return schedule.start(
            "sweep", read_heartbeat_stream(self.store.spark), transfer_pending
        )


def generate_per_poll(
    table: Table,
    catalog_responses: DataFrame,
    generator: OrderGenerator,
    schedule: Schedule,
) -> StreamingQuery:
    """Append a batch of orders for each valid catalog response, using its currencies and fetch time.

    Batches are atomic, so a response is rejected if any currency code exceeds the column's maximum
    length. It is logged as an error and stored in ``REJECTED_POLLS`` with the offending codes.
    """
    [currency_field] = table.spec.fields_named("currency")
    invalid_codes = F.filter(
        "codes", lambda code: F.length(code) > F.lit(currency_field.max_length)
    )
    error_message = F.concat(
        F.lit("currency:too_long: "), F.array_join(invalid_codes, ", ")
    )
    reason = F.when(F.size(invalid_codes) > 0, error_message)

    def generate_batch(batch_df: DataFrame, step: WriterStep) -> None:
        target_table = table.reopened()
        if target_table.has_applied(step):
            return
        polls = stage(batch_df.withColumn("reason", reason), refused=F.count("reason"))
        if rejected_count := polls.metrics["refused"]:
            rejected_table = Table(table.spark, table.location, REJECTED_POLLS)
            rejected_table.insert_absent(
                polls.rows.filter("reason IS NOT NULL"), rejected_count
            )
            logger.error(
                "%d catalog responses gave no orders; see %s",
                rejected_count,
                rejected_table.path,
            )
        accepted_df = polls.rows.filter("reason IS NULL").withColumnRenamed(
            "fetched_at", "created_at"
        )
        repeated_df = repeat_rows(accepted_df, F.lit(generator.batch_size))
        orders_df = generator.orders(
            repeated_df, ["response_id", "created_at", "copy_no"]
        )
        logger.info(
            "generated %d orders", target_table.append(orders_df, note=step).count
        )

    return schedule.start(
        "generate",
        parse_valid_catalogs(catalog_responses).drop("names"),
        generate_batch,
    )


def generate_and_transfer(
    catalog_responses: DataFrame,
    generator: OrderGenerator,
    generating: Schedule,
    transfers: RecurringTransfer,
    transferring: Schedule,
) -> list[StreamingQuery]:
    """Run the generation and transfer queries concurrently on the same tables.

    No lock is needed: generation is the only writer to the source table, and it commits each batch
    atomically.
    """
    source_table = transfers.store.source()
    return [
        generate_per_poll(source_table, catalog_responses, generator, generating),
        transfers.sweep(transferring),
    ]


def ingest(
    store: OrderStore, incoming: DataFrame, schedule: Schedule, clock: Clock = utc_now
) -> StreamingQuery:
    """Insert each new valid order into the source exactly once, and record a receipt per message.

    The outcome is ``invalid``, ``repeat`` (an earlier message inserted the order), ``known`` (the
    order reached the source another way) or ``inserted``. Receipts are committed before the source,
    so a replay preserves the recorded outcomes and inserts any orders that are still missing.
    """

    def ingest_batch(batch_df: DataFrame, _step: WriterStep) -> None:
        source_table = store.source()
        receipts_table = store.beside_source(RECEIPTS)
        messages = check_messages(batch_df)
        set_invalid_aside(store, messages)
        classified_df = as_orders(
            stage(
                _with_outcome(messages, source_table.read(), receipts_table.read())
            ).rows
        )
        receipts_table.append(classified_df.filter("receipt IS NULL"))
        source_table.append(
            classified_df.filter("outcome = 'inserted' AND stored IS NULL"), clock()
        )

    return schedule.start("ingest", incoming, ingest_batch)


def _with_outcome(
    messages: WriteResult, source_df: DataFrame, receipts_df: DataFrame
) -> DataFrame:
    def left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return probe_join(
            df, messages.count, lookup_df, [join_key], "left", NO_HOT_KEYS
        )

    valid_df = messages.rows.filter("reason IS NULL")
    receipts_df = _get_related_receipts(messages, receipts_df)
    keys_df = valid_df.groupBy("key").agg(F.min("message_id").alias("first_message"))
    inserted_df = receipts_df.filter("outcome = 'inserted'")
    inserted_keys_df = inserted_df.selectExpr("order_id AS key", "true AS brought")
    keys_df = left_join(
        left_join(keys_df, stored_keys(source_df), "key"), inserted_keys_df, "key"
    )
    prior_outcomes_df = receipts_df.selectExpr("message_id", "outcome AS receipt")
    messages_df = left_join(messages.rows, prior_outcomes_df, "message_id")
    outcome_expr = """
        CASE WHEN receipt IS NOT NULL THEN receipt
             WHEN reason IS NOT NULL THEN 'invalid'
             WHEN stored AND brought IS NULL THEN 'known'
             WHEN brought OR message_id > first_message THEN 'repeat'
             ELSE 'inserted'
        END AS outcome
    """
    return lookup_join(
        messages_df, keys_df, messages.count, ["key"], "left"
    ).selectExpr("*", outcome_expr)


def _get_related_receipts(messages: WriteResult, receipts_df: DataFrame) -> DataFrame:
    """Return the receipts for these messages and their orders' ``inserted`` receipts in one scan."""

    def build_lookup_key_expr(order_id_expr: str) -> str:
        return f"explode(array_compact(array(string(message_id), {order_id_expr}))) AS subject"

    lookup_keys_df = messages.rows.selectExpr(build_lookup_key_expr("key"))
    keyed_receipts_df = receipts_df.selectExpr(
        "*", build_lookup_key_expr("if(outcome = 'inserted', order_id, NULL)")
    )
    matched_df = prefilter_by_keys(
        keyed_receipts_df, lookup_keys_df, 2 * messages.count, ["subject"]
    )
    return stage(matched_df.drop("subject").distinct()).rows
