"""Persisted HyperLogLog sketches and Bloom filters that avoid rescanning the orders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.text import normalize_email
from centflow.functions.times import truncate_to_day
from centflow.operators.bloom import build_filter, might_contain, required_shard_count
from centflow.schemas import TableSpec, plain_fields
from centflow.sources.table import Table

logger = logging.getLogger(__name__)

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    key=("order_day",),
    fields=plain_fields(order_day="date", order_count="bigint", customers="binary"),
)

LOADED_KEYS = TableSpec(
    "loaded_keys",
    key=("shard",),
    fields=plain_fields(shard="bigint", words="array<bigint>"),
)

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
_SKETCH_PRECISION = 14


@dataclass(frozen=True)
class KeySummaryReport:
    """Key count and on-disk size of a persisted Bloom filter."""

    keys: int
    size_in_bytes: int


def write_customer_sketches(sketch_table: Table, source_df: DataFrame) -> None:
    """Upsert one customer sketch per day. Days absent from ``source_df`` are left unchanged."""
    orders_df = source_df.withColumn(
        "customer", normalize_email("customer_email")
    ).filter("customer <> ''")
    daily_df = orders_df.groupBy(truncate_to_day("order_date").alias("order_day")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer", _SKETCH_PRECISION).alias("customers"),
    )
    sketch_table.merge(upsert=daily_df)


def estimate_distinct_customers(
    sketches_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate daily and trailing-window distinct customer counts for each day with orders."""
    daily_df = sketches_df.select(
        "order_day",
        "order_count",
        F.hll_sketch_estimate("customers").alias("day_customers"),
    )
    window_end_day = F.expr(
        f"explode(sequence(order_day, date_add(order_day, {window_days - 1}))) AS order_day"
    )
    union_estimate = F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
        "trailing_customers"
    )
    trailing_df = (
        sketches_df.select(window_end_day, "customers")
        .groupBy("order_day")
        .agg(union_estimate)
    )
    return daily_df.join(trailing_df, "order_day")


def write_loaded_keys_filter(
    filter_table: Table, target_df: DataFrame
) -> KeySummaryReport:
    """Write a Bloom filter of the target's order IDs, using about two bytes per ID."""
    key_count = target_df.count()
    write_result = filter_table.replace(
        build_filter(target_df, ["order_id"], required_shard_count(key_count))
    )
    report = KeySummaryReport(key_count, write_result.folder.size_in_bytes())
    logger.info("key summary: %s", report)
    return report


def probe_loaded_keys_filter(source_df: DataFrame, filter_table: Table) -> DataFrame:
    """Check each order against the Bloom filter: false if definitely absent, otherwise true."""
    shards_df = filter_table.require().read()
    order_ids_df = source_df.select("order_id")
    return might_contain(
        order_ids_df, ["order_id"], shards_df, shards_df.count(), "maybe_loaded"
    )
