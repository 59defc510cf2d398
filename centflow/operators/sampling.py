"""Stratified samples of an exact size."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.draws import RowRandomGenerator
from centflow.operators.joins import lookup_join
from centflow.operators.sequences import with_position_and_neighbours
from centflow.sources.scratch import stage

_BAND_BITS = 8


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add ``stratum_rows`` and ``sample_rows``.

    Each row gets a random sort key from the seed and its unique ``id_col``, and the lowest keys are
    selected. A histogram of the keys gives the exact cutoff bin, so only rows up to that bin,
    slightly more than the sample, are shuffled and ranked.
    """
    random_key = RowRandomGenerator(seed, [id_col]).bits("lot")
    binned_df = df.withColumns(
        {"_lot": random_key, "_band": F.shiftright(random_key, 64 - _BAND_BITS)}
    )
    stratum_window = Window.partitionBy(stratum_col)
    histogram_df = binned_df.groupBy(stratum_col, "_band").count()
    histogram_df = histogram_df.withColumns(
        {
            "stratum_rows": F.sum("count").over(stratum_window),
            "_below": F.sum("count").over(stratum_window.orderBy("_band"))
            - F.col("count"),
        }
    )
    sample_size_sql = (
        f"(stratum_rows * {fraction.numerator} - 1) div {fraction.denominator} + 1"
    )
    selected_bins_df = histogram_df.withColumn(
        "sample_rows", F.expr(sample_size_sql)
    ).filter("_below < sample_rows")
    cutoffs = stage(
        selected_bins_df.groupBy(stratum_col, "stratum_rows", "sample_rows").agg(
            F.max("_band").alias("_reach")
        )
    )
    candidates_df = lookup_join(
        binned_df, cutoffs.rows, cutoffs.count, [stratum_col]
    ).filter("_band <= _reach")
    ranked_df = with_position_and_neighbours(
        stage(candidates_df).rows, [stratum_col], ["_lot", id_col]
    )
    sample_df = ranked_df.filter("position <= sample_rows")
    return sample_df.select(*df.columns, "stratum_rows", "sample_rows")
