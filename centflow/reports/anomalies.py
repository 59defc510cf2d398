"""Detect anomalous orders that pass all constraints but are likely to be errors."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.text import normalize_email
from centflow.operators.joins import find_hot_keys, lookup_join
from centflow.operators.medians import weighted_median
from centflow.operators.sequences import with_position_and_neighbours
from centflow.sources.scratch import stage

# Scale factor for the median absolute deviation in the modified z-score (Iglewicz & Hoaglin, 1993).
_NORMAL_CONSISTENCY = 0.6745
# Log amounts span a range of about 23, so each currency has fewer than 100,000 bands and each band
# has at most a few million distinct amounts.
_BAND_WIDTH = 1 / 4096


def find_resubmissions(
    source_df: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find likely duplicate orders with the same customer, amount and currency.

    Consecutive orders at most ``within`` apart form a group. Returns each order in a group of two
    or more, with the group's first order ID, the order's position and the group size.
    """
    key_cols = ["customer", "amount", "currency"]
    sort_cols = ["order_date", "order_id"]
    orders_df = source_df.withColumn("customer", normalize_email("customer_email"))
    orders_df = orders_df.filter("customer <> ''").select(*key_cols, *sort_cols)
    hot_keys = find_hot_keys(orders_df, key_cols)
    sequenced_df = with_position_and_neighbours(
        orders_df,
        key_cols,
        sort_cols,
        before={"last": "order_date"},
        after={"next": "order_date"},
        hot=hot_keys,
    )
    is_near_prev = F.coalesce(
        F.expr("order_date - last") <= F.lit(within), F.lit(False)
    )
    is_near_next = F.coalesce(
        F.expr("next - order_date") <= F.lit(within), F.lit(False)
    )
    duplicates_df = sequenced_df.filter(is_near_prev | is_near_next).select(
        *orders_df.columns,
        F.col("position").alias("number"),
        F.when(~is_near_prev, F.struct("position", "order_id")).alias("opens"),
        F.when(~is_near_next, F.col("position")).alias("closes"),
    )
    group_bounds_df = with_position_and_neighbours(
        duplicates_df,
        key_cols,
        sort_cols,
        before={"opened": "opens"},
        after={"closed": "closes"},
        hot=hot_keys,
    )
    return group_bounds_df.withColumn(
        "first", F.coalesce("opens", "opened")
    ).selectExpr(
        "order_id",
        "first.order_id AS first_order_id",
        "number - first.position + 1 AS place",
        "coalesce(closes, closed) - first.position + 1 AS group_size",
    )


def find_amount_outliers(
    source_df: DataFrame, threshold: float = 3.5, min_orders: int = 20
) -> DataFrame:
    """Find orders whose positive amount is an outlier for their currency on a log scale.

    Uses the modified z-score, based on the exact median and median absolute deviation (MAD) per
    currency. Currencies with fewer than ``min_orders`` orders or a MAD of zero are skipped.
    """
    orders_df = source_df.filter("amount > 0").select("order_id", "currency", "amount")
    amount_counts_df = orders_df.groupBy("currency", "amount").agg(
        F.count("*").alias("weight")
    )
    log_amounts_df = stage(
        amount_counts_df.selectExpr("currency", "ln(amount) AS x", "weight")
    ).rows
    medians = weighted_median(log_amounts_df, "currency", "x", _BAND_WIDTH).filter(
        f"weight >= {min_orders}"
    )
    medians = stage(medians.selectExpr("currency", "median AS centre"))
    deviations_df = lookup_join(
        log_amounts_df, medians.rows, medians.count, ["currency"]
    )
    deviations_df = deviations_df.selectExpr(
        "currency", "abs(x - centre) AS distance", "weight"
    )
    mad_df = weighted_median(deviations_df, "currency", "distance", _BAND_WIDTH).filter(
        "median > 0"
    )
    stats_df = medians.rows.join(
        mad_df.selectExpr("currency", "median AS spread"), "currency"
    )
    scored_df = lookup_join(
        orders_df, stats_df, medians.count, ["currency"]
    ).selectExpr(
        *orders_df.columns,
        "exp(centre) AS usual_amount",
        f"try_divide({_NORMAL_CONSISTENCY}D * (ln(amount) - centre), spread) AS score",
    )
    return scored_df.filter(F.abs("score") > threshold)
