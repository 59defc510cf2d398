"""Plans for sketch-based approximations and model predictions."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centflow.functions.times import instant
from centflow.models import segments, verification, volume
from centflow.plans.snapshot import RUN_TIME, Snapshot
from centflow.reports import summaries
from centflow.reports.monitoring import delay_quantiles
from centflow.sources.scratch import stage

logger = logging.getLogger(__name__)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per day and over the trailing 30 days from stored sketches."""
    snapshot = Snapshot(spark, folder)
    sketch_table = snapshot.new_table(summaries.CUSTOMER_SKETCHES)
    summaries.write_customer_sketches(sketch_table, snapshot.read("source_orders"))
    return summaries.estimate_distinct_customers(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of order ingestion delay and transfer delay."""
    source_df, _, target_df = Snapshot(spark, folder).order_tables()
    return delay_quantiles(source_df, target_df)


def approx_loaded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Use a stored key membership filter to identify orders definitely missing from the target."""
    snapshot = Snapshot(spark, folder)
    filter_table = snapshot.new_table(summaries.LOADED_KEYS)
    summaries.write_loaded_keys_filter(filter_table, snapshot.read("orders_eur"))
    return summaries.probe_loaded_keys_filter(
        snapshot.read("source_orders"), filter_table
    )


def forecast_order_volume(
    spark: SparkSession,
    folder: str,
    trained_through: date = date(2025, 5, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast daily order counts per currency after the training period, alongside actuals."""
    snapshot = Snapshot(spark, folder)
    counts_df = stage(volume.count_daily_orders(snapshot.read("source_orders"))).rows
    model_table = snapshot.new_table(volume.VOLUME_MODEL)
    volume.fit(model_table, counts_df, trained_through)
    horizon = (
        trained_through + timedelta(days=1),
        trained_through + timedelta(days=days),
    )
    forecast_df = volume.with_actuals(
        volume.predict(model_table.read(), *horizon), counts_df
    )
    logger.info("volume forecast: %s", volume.compute_forecast_errors(forecast_df))
    return forecast_df.drop("daily_mean")


def customer_segments(
    spark: SparkSession, folder: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Group customers into four segments by recency, frequency and EUR spend."""
    snapshot = Snapshot(spark, folder)
    profiles_df = stage(
        segments.build_customer_profiles(snapshot.read("orders_eur"), now.date())
    ).rows
    model_table = snapshot.new_table(segments.SEGMENT_MODEL)
    segments.fit(model_table, profiles_df)
    return segments.assign_segments(profiles_df, model_table.read())


def verification_failure_model(
    spark: SparkSession, folder: str, trained_before: datetime = datetime(2025, 5, 10)
) -> DataFrame:
    """Train a failure model on verifications created before the cutoff and score the later ones."""
    snapshot = Snapshot(spark, folder)
    labelled_df = stage(
        verification.get_labelled_verifications(snapshot.mart_sources())
    ).rows
    is_training = F.col("verification_created_at") < instant(trained_before)
    model_location = snapshot.new_location()
    verification.fit(labelled_df.filter(is_training), model_location)
    predictions_df = verification.score(
        labelled_df.filter(~is_training), model_location
    )
    scores_df = stage(
        predictions_df.select("verification_id", "failed", "failure_probability")
    ).rows
    logger.info("verification model: %s", verification.evaluate_scores(scores_df))
    return scores_df
