"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date
from math import ceil, sqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.functions.money import total
from centflow.functions.text import normalize_email
from centflow.functions.times import truncate_to_day
from centflow.schemas import TableSpec, plain_fields
from centflow.sources.literals import create_literal_df
from centflow.sources.table import Table

SEGMENT_MODEL = TableSpec(
    "segment_model",
    key=("segment",),
    fields=plain_fields(
        segment="int",
        centre="array<double>",
        means="array<double>",
        scales="array<double>",
    ),
)

_FEATURE_EXPRS = ("double(recency_days)", "ln(order_count)", "ln(spend_eur)")
_KMEANS_RUNS = 3
# The task count is sqrt(customers / this value): 32 for a million customers, 1,000 for a billion.
_CUSTOMERS_PER_TASK = 1000
# Floating-point sums vary in their last digits between runs. Rounding makes them reproducible.
_CENTROID_DECIMALS = 9


def build_customer_profiles(booked_orders: DataFrame, today: date) -> DataFrame:
    """Compute each customer's order count, spend and recency from orders with positive amounts."""
    orders = booked_orders.withColumn("customer", normalize_email("customer_email"))
    by_customer = orders.filter("customer <> '' AND amount_eur > 0").groupBy("customer")
    return by_customer.agg(
        F.count("*").alias("order_count"),
        total("amount_eur").alias("spend_eur"),
        F.datediff(F.lit(today), F.max(truncate_to_day("order_date"))).alias(
            "recency_days"
        ),
    )


def fit(
    model: Table, profiles: DataFrame, num_segments: int = 4, seed: int = 1
) -> None:
    """Fit and save the feature scaling and the centroids, numbered by ascending spend.

    k-means can converge to a poor local optimum, so the best of several runs is kept.
    """
    customer_count, means, scales = profiles.selectExpr(
        "count(*)",
        f"array({', '.join(f'round(avg({x}), {_CENTROID_DECIMALS})' for x in _FEATURE_EXPRS)})",
        f"array({', '.join(f'round(stddev_pop({x}), {_CENTROID_DECIMALS})' for x in _FEATURE_EXPRS)})",
    ).first()
    centroids = []
    if customer_count:
        points = _build_weighted_points(
            profiles, _standardize_features(means, scales), customer_count
        )
        centroids = sorted(
            _fit_centroids(points, num_segments, seed),
            key=lambda centroid: centroid[::-1],
        )
    rows = [
        (segment, centroid, means, scales) for segment, centroid in enumerate(centroids)
    ]
    model.replace(create_literal_df(model.spark, rows, SEGMENT_MODEL.ddl))


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid. The model has one row per segment."""
    distances = []
    for segment, centroid, means, scales in model.collect():
        squared_diffs = (
            (x - c) ** 2 for x, c in zip(_standardize_features(means, scales), centroid)
        )
        distances.append(
            F.struct(
                sum(squared_diffs).alias("distance"), F.lit(segment).alias("segment")
            )
        )
    nearest = F.array_min(F.array(distances))["segment"] if distances else F.lit(None)
    return profiles.withColumn("segment", nearest.cast("int"))


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    return [
        F.expr(f"({feature} - ({mean!r}D)) / {scale!r}D" if scale else "0D")
        for feature, mean, scale in zip(_FEATURE_EXPRS, means, scales)
    ]


def _build_weighted_points(
    profiles: DataFrame, features: list[Column], customer_count: int
) -> DataFrame:
    """Return the distinct feature vectors, weighted by customer count.

    k-means initialization samples by row position, so partitioning and sort order are derived from
    the data alone, independent of the Spark configuration.
    """
    num_partitions = ceil(sqrt(customer_count / _CUSTOMERS_PER_TASK))
    points = profiles.groupBy(F.array(features).alias("point")).agg(
        F.count("*").alias("weight")
    )
    sorted_points = points.repartition(num_partitions, "point").sortWithinPartitions(
        "point"
    )
    return sorted_points.select(array_to_vector("point").alias("features"), "weight")


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    points.persist()
    try:
        first_points = points.take(num_segments + 1)
        if len(first_points) <= num_segments:
            return [point.features.toArray().tolist() for point in first_points]
        k_means = KMeans(k=num_segments, weightCol="weight", maxIter=100, tol=2e-3)
        models = [
            k_means.setSeed(seed + run).fit(points) for run in range(_KMEANS_RUNS)
        ]
    finally:
        points.unpersist()
    best_model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    return [
        centroid.round(_CENTROID_DECIMALS).tolist()
        for centroid in best_model.clusterCenters()
    ]
