"""Mergeable Misra-Gries summary for finding frequent items (Agarwal et al., 2012)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def misra_gries(
    items: DataFrame, row_count: int, max_counters: int, fan_in: int = 8
) -> DataFrame:
    """Summarize (``item``, ``row_id``) rows as at most ``max_counters`` (``item``, ``weight``) rows.

    A weight never exceeds the item's true count and underestimates it by at most
    ``row_count / (max_counters + 1)``, so any item more frequent than that is in the summary.

    Rows are hashed into blocks by unique row id, regardless of item. Each block is reduced to a
    summary, and summaries are merged ``fan_in`` at a time, so no group is much larger than
    ``fan_in * max_counters`` rows.
    """
    num_blocks = row_count // (fan_in * max_counters) + 1
    block = F.pmod(F.xxhash64("row_id"), F.lit(num_blocks)).alias("block")
    summaries = _merge_counters(
        items.select(block, "item", F.lit(1).alias("weight")), max_counters
    )
    while num_blocks > 1:
        num_blocks = -(-num_blocks // fan_in)
        regrouped = summaries.withColumn("block", F.expr(f"block DIV {fan_in}"))
        summaries = _merge_counters(regrouped, max_counters)
    return summaries.drop("block")


def _merge_counters(weights: DataFrame, max_counters: int) -> DataFrame:
    """Sum each block's counters by item, then decrement until at most ``max_counters`` remain."""
    collected = weights.groupBy("block").agg(
        F.collect_list(F.struct("item", "weight")).alias("all")
    )
    summed = (
        collected.select("block", F.inline("all"))
        .groupBy("block", "item")
        .agg(F.sum("weight").alias("weight"))
    )
    weight_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("weight", max_counters + 1).over(weight_window), F.lit(0)
    )
    return summed.withColumn("weight", F.col("weight") - decrement).filter("weight > 0")
