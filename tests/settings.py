"""Temporary Spark session config overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from centflow.session import BROADCAST_ROWS_KEY, HOT_KEY_ROWS_KEY

# Exercise the large-scale code paths on small inputs: broadcast only data guaranteed to be small,
# treat a key with three rows as a hot key, and disable partition coalescing.
LARGE_SCALE_CONF = {
    BROADCAST_ROWS_KEY: "0",
    HOT_KEY_ROWS_KEY: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
