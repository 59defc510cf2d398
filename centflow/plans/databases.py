"""Plans that run against relational databases seeded from a snapshot."""

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from centflow.orders.database_transfer import (
    OrderDatabases,
    append_batches_to_database,
    transfer_between_databases,
)
from centflow.orders.ledger import pending
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.schemas import LEDGER, SOURCE, TARGET
from centflow.sources.database import Database, embedded_database
from centflow.sources.scratch import stage

SOURCE_URL_KEY = "spark.centflow.trialSourceUrl"
TARGET_URL_KEY = "spark.centflow.trialTargetUrl"


def transfer_orders_database(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Transfer orders between two databases and return the transferred rows as stored.

    Set ``SOURCE_URL_KEY`` and ``TARGET_URL_KEY`` in the Spark config to the URLs of two empty
    databases. If unset, embedded databases are created, which only work when Spark tasks run in
    the driver process.
    """
    snapshot = Snapshot(spark, folder)
    source_df, ledger_df, target_df = snapshot.order_tables()
    with _open_trial_database(spark, SOURCE_URL_KEY) as source_db, _open_trial_database(
        spark, TARGET_URL_KEY
    ) as target_db:
        databases = OrderDatabases(source_db, target_db)
        databases.create_tables()
        source_db.insert_absent(SOURCE, source_df)
        source_db.insert_absent(LEDGER, ledger_df)
        target_db.insert_absent(TARGET, target_df)
        transfer_between_databases(
            databases, snapshot.rate_feed(now), now, snapshot.new_location()
        )
        processed_df = source_db.read(
            f"SELECT * FROM {LEDGER.name} WHERE processed", "order_id"
        )
        loaded_df = target_db.read(f"SELECT * FROM {TARGET.name}", "order_id")
        transferred_df = loaded_df.join(
            pending(source_df, ledger_df), "order_id", "left_semi"
        )
        return stage(
            transferred_df.drop("created_at", "transferred_at").join(
                processed_df, "order_id"
            )
        ).rows


def append_batches_database(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append incoming batches to a source database and return its orders with their batch IDs.

    Uses the database configured by ``SOURCE_URL_KEY``, or an embedded database if unset.
    """
    snapshot = Snapshot(spark, folder)
    with _open_trial_database(spark, SOURCE_URL_KEY) as database:
        database.create_table(SOURCE)
        database.insert_absent(SOURCE, snapshot.read(SOURCE.name))
        batch_results = append_batches_to_database(
            database, snapshot.read("incoming_orders"), now
        )
        stored = stage(database.read(f"SELECT * FROM {SOURCE.name}", "order_id"))
    return stored.rows.join(
        batch_results.committed().select("order_id", "batch_id"), "order_id", "left"
    )


def _open_trial_database(
    spark: SparkSession, url_setting: str
) -> AbstractContextManager[Database]:
    url = spark.conf.get(url_setting, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)
