"""Plans for creating, loading, compacting and archiving the order tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.operators.joins import union_by_name
from centflow.orders import housekeeping, intake, ledger
from centflow.orders.generation import OrderGenerator, generate_batch
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.reports.monitoring import describe_table


def initialize_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the source, ledger and target, rerun table creation, and describe them."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    table_getters = (store.source, store.ledger, store.target)
    store.create_tables()
    for get_table, df in zip(table_getters, snapshot.order_tables()):
        get_table().append(df)
    store.create_tables()
    return union_by_name(describe_table(get_table()) for get_table in table_getters)


def generate_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append a synthetic batch that doubles the source row count, and return it as stored."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.store_copy().source()
    version = source.version
    generator = OrderGenerator(batch_size=source.read().count())
    generate_batch(source, snapshot.read("currency_responses"), generator, now)
    return source.written_since(version)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming messages against the source constraints and return all violations."""
    snapshot = Snapshot(spark, folder)
    return intake.violations(
        snapshot.read("incoming_orders"), snapshot.read("source_orders")
    )


def append_order_batches(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append each incoming batch atomically and return the outcome per batch."""
    snapshot = Snapshot(spark, folder)
    return intake.append_batches(
        snapshot.store_copy(), snapshot.read("incoming_orders"), now
    )


def insert_absent_orders(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert new, valid incoming orders regardless of batch, and return the source table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.store_copy()
    intake.load_new_orders(store, snapshot.read("incoming_orders"), now)
    return store.source().read()


def upsert_ledger(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Mark pending orders already in the target as processed, and return the ledger."""
    store = Snapshot(spark, folder).store_copy()
    ledger.mark_loaded_orders(store, now)
    return store.ledger().read()


def ledger_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new ledger, register missing orders by ID with column defaults, and return it."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    store.create_tables(adopt={"source_orders": snapshot.path("source_orders")})
    store.ledger().append(snapshot.read("orders_processed"))
    ledger.register_missing_orders(store)
    return store.ledger().read()


def date_partitioned_orders(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 4, 10),
    end: datetime = datetime(2025, 5, 5),
) -> DataFrame:
    """Partition the source and target by order month and return orders in ``[start, end)``."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    store.create_tables(monthly=True)
    range_dfs = []
    for table, prefix in ((store.source(), ""), (store.target(), "original_")):
        table.append(snapshot.read(table.spec.name))
        range_dfs.append(
            table.read_range(start, end).selectExpr(
                f"'{table.spec.name}' AS table_name",
                "order_id",
                "order_month",
                "order_date",
                f"{prefix}amount AS amount",
                f"{prefix}currency AS currency",
            )
        )
    return union_by_name(range_dfs)


def compact_order_store(spark: SparkSession, folder: str, writes: int = 6) -> DataFrame:
    """Load tables and apply ledger changes in small writes, compact, and return all orders."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.empty_store()
    store.create_tables()
    bucket_filters = [
        F.pmod(F.xxhash64("order_id"), F.lit(writes)) == bucket
        for bucket in range(writes)
    ]
    table_getters = {
        "source": store.source,
        "ledger": store.ledger,
        "target": store.target,
    }
    for get_table, df in zip(table_getters.values(), snapshot.order_tables()):
        for bucket_filter in bucket_filters:
            get_table().append(df.filter(bucket_filter))
    for bucket_filter in bucket_filters:
        ledger.apply_changes(
            store.ledger(), snapshot.read("ledger_changes").filter(bucket_filter)
        )
    housekeeping.compact_store(store)

    source_df, ledger_df, target_df = (
        get_table().read().withColumn(f"in_{name}", F.lit(True))
        for name, get_table in table_getters.items()
    )
    target_df = target_df.select(
        "order_id", "in_target", "amount_eur", "transferred_at"
    )
    return (
        source_df.join(ledger_df, "order_id", "full")
        .join(target_df, "order_id", "full")
        .selectExpr(
            "order_id",
            *(f"in_{name} IS NOT NULL AS in_{name}" for name in table_getters),
            *("order_date", "amount", "currency", "processed", "processed_at"),
            *("amount_eur", "transferred_at"),
        )
    )


def archive_settled_orders(
    spark: SparkSession, folder: str, created_before: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Archive old settled orders and return every order with its current location."""
    store = Snapshot(spark, folder).store_copy()
    housekeeping.archive_settled(store, created_before)
    orders_by_location = {
        "archive": store.beside_source(housekeeping.ARCHIVE).read(),
        "source": store.source().read().join(store.ledger().read(), "order_id", "left"),
    }
    return union_by_name(
        df.selectExpr("order_id", f"'{location}' AS location", "* EXCEPT (order_id)")
        for location, df in orders_by_location.items()
    )
