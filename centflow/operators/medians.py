"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(
    df: DataFrame, key_col: str, value_col: str, bin_width: float
) -> DataFrame:
    """Compute the exact ``median`` per key, treating ``weight`` as each value's frequency.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This function
    uses a histogram with bins of ``bin_width`` to find the one or two middle bins and sorts only
    those. The median of an even number of values is the mean of the middle two. The output
    ``weight`` column is the total weight per key.
    """
    binned_df = df.withColumn("_band", F.floor(F.col(value_col) / bin_width))
    key_window = Window.partitionBy(key_col)
    histogram_df = binned_df.groupBy(key_col, "_band").agg(
        F.sum("weight").alias("weight")
    )
    histogram_df = histogram_df.withColumns(
        {
            "_through": F.sum("weight").over(key_window.orderBy("_band")),
            "_total": F.sum("weight").over(key_window),
        }
    )
    contains_midpoint = F.expr(
        "2 * _through >= _total AND 2 * (_through - weight) <= _total"
    )
    median_bins_df = histogram_df.filter(contains_midpoint).selectExpr(
        key_col, "_band", "_total", "_through - weight AS _below"
    )
    bin_window = Window.partitionBy(key_col, "_band").orderBy(value_col)
    cumulative_weight = F.sum("weight").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates_df = binned_df.join(median_bins_df, [key_col, "_band"])
    middle_df = candidates_df.withColumn(
        "_through", F.col("_below") + cumulative_weight
    ).filter(contains_midpoint)
    return middle_df.groupBy(key_col).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("_total").alias("weight"),
    )
