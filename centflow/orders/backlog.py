"""Process a large order backlog in bounded chunks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.errors import SettingsError
from centflow.functions.money import AMOUNT_TYPE, STORED_RATE_TYPE, TOTAL_TYPE, total
from centflow.operators.sequences import with_position_and_neighbours
from centflow.orders.ledger import IS_PENDING, pending, with_ledger_state
from centflow.orders.transfer import QUARANTINE, commit_batch, stage_batch
from centflow.rates.pricing import RateFeed
from centflow.schemas import ORDER_COLUMNS, SOURCE, TIME, Field, TableSpec, plain_fields
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.store import OrderStore
from centflow.sources.table import WriterStep, Table

_CHUNKS_KEY = "portions"
_OPENED_KEY = "opened"

# The current chunk. ``known`` is true for orders already in the target when the chunk was staged.
STAGED_CHUNK = TableSpec(
    "drain_portion",
    key=SOURCE.key,
    fields=(
        *SOURCE.fields_named(*ORDER_COLUMNS),
        *plain_fields(
            status="string", converted=AMOUNT_TYPE, exchange_rate=STORED_RATE_TYPE
        ),
        *plain_fields(rate_date=TIME, known="boolean"),
    ),
)


def drain_log_spec(base_currency: str) -> TableSpec:
    """Return the table spec for the ``drain`` log, which has one row per committed chunk."""
    return TableSpec(
        "drain_log",
        key=("round_no",),
        fields=(
            Field("round_no", "int"),
            *plain_fields(
                taken="bigint", inserted="bigint", skipped="bigint", rejected="bigint"
            ),
            Field(f"inserted_{base_currency.lower()}", TOTAL_TYPE),
            *plain_fields(first_order_date=TIME, last_order_date=TIME),
        ),
    )


@scratch_scope()
def drain(
    store: OrderStore, feed: RateFeed, now: datetime, portion_size: int
) -> DataFrame:
    """Transfer the backlog oldest first, in chunks of ``portion_size`` orders, and return the log.

    Each chunk is staged with its converted amounts before any other table changes, and is committed
    and logged before the next starts. After an interruption, a rerun first commits the staged chunk
    at its original rates, so the tables and log match an uninterrupted run. Quarantined orders stay
    pending but are not retried, which guarantees termination. The backlog is sorted only once.
    """
    if portion_size < 1:
        raise SettingsError("the portion size must be at least 1")
    log, portion = map(store.beside_target, (drain_log_spec(store.base), STAGED_CHUNK))
    prices = feed.price_list(now, store.base)
    _commit_chunk(store, portion, log)
    pending_df = pending(store.source().read(), store.ledger().read())
    pending_df = pending_df.join(
        store.beside_source(QUARANTINE).read(), "order_id", "left_anti"
    )
    backlog = stage(
        with_position_and_neighbours(pending_df, [], ["order_date", "order_id"])
    )
    for offset in range(0, backlog.count, portion_size):
        chunk_df = backlog.rows.filter(
            F.col("position").between(offset + 1, offset + portion_size)
        )
        existing_df = (
            store.target()
            .lookup(chunk_df, portion_size)
            .selectExpr("order_id", "true AS known")
        )
        chunk_metadata = {
            "number": log.notes.get(_CHUNKS_KEY, 0) + 1,
            "at": now.isoformat(),
        }
        portion.replace(
            prices.convert(chunk_df).join(existing_df, "order_id", "left"),
            (_OPENED_KEY, chunk_metadata),
        )
        _commit_chunk(store, portion, log)
    return log.read()


@scratch_scope()
def _commit_chunk(store: OrderStore, portion: Table, log: Table) -> None:
    """Commit the staged chunk's pending orders and log the whole chunk, unless already logged."""
    chunk_metadata = portion.notes.get(_OPENED_KEY)
    if chunk_metadata is None or log.has_applied(
        step := WriterStep(_CHUNKS_KEY, chunk_metadata["number"])
    ):
        return
    ledger, chunk_df = store.ledger(), portion.read()
    with_state_df = with_ledger_state(
        chunk_df, ledger.lookup(chunk_df, chunk_df.count())
    )
    batch = stage_batch(
        with_state_df.filter(IS_PENDING), datetime.fromisoformat(chunk_metadata["at"])
    )
    commit_batch(store, ledger, batch)
    inserted_amount = F.when(F.isnull("known"), F.col("converted"))
    log_entry_df = chunk_df.agg(
        F.lit(step.number),
        F.count("*"),
        F.count(inserted_amount),
        F.count("converted") - F.count(inserted_amount),
        F.count_if(F.isnull("converted")),
        total(inserted_amount),
        F.min("order_date"),
        F.max("order_date"),
    )
    log.append(log_entry_df.toDF(*log.spec.columns), note=step)
