"""Spark session setup and configuration accessors.

These settings affect only execution plans, never results.
"""

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.centflow.broadcastRows"
HOT_KEY_ROWS_KEY = "spark.centflow.hotKeyRows"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use shuffled hash joins to avoid sorting UUIDs when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column takes longer than most incremental runs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Recurring jobs rerun the same few hundred stages; these settings keep their codegen cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session for the library's jobs. The master comes from ``spark-submit`` if unset."""
    builder = SparkSession.builder.appName("centflow")
    return builder.config(map=_SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table or key set."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "20000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share the driver's local disk."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
