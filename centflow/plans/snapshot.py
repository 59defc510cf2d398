"""Access to a snapshot directory that stores each input table as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centflow import schemas
from centflow.mart.chains import MartSources
from centflow.rates.pricing import RateFeed
from centflow.sources.scratch import new_scratch_folder
from centflow.sources.store import OrderStore
from centflow.sources.table import Table

# Default run timestamp for the plans.
RUN_TIME = datetime(2025, 6, 1)

INPUT_SCHEMAS = {
    "source_orders": schemas.SOURCE.ddl,
    "orders_processed": schemas.LEDGER.ddl,
    "ledger_changes": schemas.LEDGER_CHANGES.ddl,
    "orders_eur": schemas.TARGET.ddl,
    "incoming_orders": schemas.INCOMING_ORDERS.ddl,
    "rate_responses": schemas.RESPONSES_SCHEMA,
    "currency_responses": schemas.RESPONSES_SCHEMA,
    "fallback_rates": schemas.FALLBACK_RATES_SCHEMA,
    "mart_orders": schemas.MART_ORDERS_SCHEMA,
    "mart_transactions": schemas.MART_TRANSACTIONS_SCHEMA,
    "mart_verifications": schemas.MART_VERIFICATIONS_SCHEMA,
    "purchases": schemas.PURCHASES.ddl,
}

MART_SOURCE_TABLES = ("mart_orders", "mart_transactions", "mart_verifications")
_ORDER_TABLES = (schemas.SOURCE.name, schemas.LEDGER.name, schemas.TARGET.name)


@dataclass(frozen=True)
class Snapshot:
    """Reads input tables with their declared schemas and creates writable copies for jobs.

    Each copy is a shallow clone in the shared checkpoint directory. It references the snapshot's
    files and writes new files separately, so no data is copied and the snapshot is never modified.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table using its schema from ``INPUT_SCHEMAS``."""
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def order_tables(self) -> tuple[DataFrame, ...]:
        """Return the source, ledger and target DataFrames."""
        return tuple(map(self.read, _ORDER_TABLES))

    def rate_feed(self, now: datetime = RUN_TIME) -> RateFeed:
        """Return the rate feed, excluding responses after ``now`` unless it equals ``RUN_TIME``."""
        feed = RateFeed(self.read("rate_responses"), self.read("fallback_rates"))
        return feed if now == RUN_TIME else feed.known_at(now)

    def mart_sources(self) -> MartSources:
        """Return the mart's three source tables."""
        return MartSources(*map(self.read, MART_SOURCE_TABLES))

    def new_location(self) -> str:
        """Return the path of a new, empty scratch directory for tables."""
        return new_scratch_folder(self.spark, "tables").path

    def new_table(self, spec: schemas.TableSpec) -> Table:
        """Return an empty table in a new scratch directory."""
        return Table(self.spark, self.new_location(), spec)

    def empty_store(self) -> OrderStore:
        """Return an order store in a new scratch directory, without creating its tables."""
        location = self.new_location()
        return OrderStore(self.spark, f"{location}/source", f"{location}/target")

    def store_copy(self) -> OrderStore:
        """Create a writable shallow clone of the source, ledger and target tables."""
        store = self.empty_store()
        store.create_tables(adopt={name: self.path(name) for name in _ORDER_TABLES})
        return store

    def mart_copy(self) -> Table:
        """Create a writable shallow clone of the mart."""
        return self.new_table(schemas.PURCHASES).create(adopt=self.path("purchases"))
