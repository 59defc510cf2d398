"""Daily order volume forecast per currency, using weekly seasonality and a linear trend.

Most currencies have too few orders to estimate their own seasonality or trend, so both are shrunk
towards the global estimates, with more shrinkage for low-volume currencies. Orders are scanned
once to count them per currency and day; the model is fitted on those counts.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.times import truncate_to_day
from centflow.schemas import TableSpec, plain_fields
from centflow.sources.table import Table

VOLUME_MODEL = TableSpec(
    "volume_model",
    key=("currency", "weekday"),
    fields=plain_fields(
        currency="string",
        weekday="int",
        daily_mean="double",
        rhythm="double",
        growth="double",
        centre_day="double",
    ),
)

# The training order count at which per-currency and global estimates are weighted equally.
_PRIOR_ORDERS = 20_000


@dataclass(frozen=True)
class ForecastErrors:
    """Sum of squared errors for the model and for a per-currency daily mean baseline."""

    model: float
    baseline: float


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per currency and creation ``day``. Days without orders are omitted."""
    dated_orders = orders.filter("created_at IS NOT NULL")
    grouped = dated_orders.groupBy(
        "currency", truncate_to_day("created_at").alias("day")
    )
    return grouped.agg(F.count("*").alias("orders"))


def fit(model: Table, daily_counts: DataFrame, last_day: date) -> None:
    """Fit on ``count_daily_orders`` output up to and including ``last_day``, and save the model."""
    training = daily_counts.filter(F.col("day") <= last_day)
    first_day = training.agg(F.min("day")).first()[0] or last_day
    currencies = training.select("currency").distinct()
    zero_counts = currencies.select(
        "currency", _explode_date_range(first_day, last_day), F.lit(0)
    )
    dense = (
        training.union(zero_counts)
        .groupBy("currency", "day")
        .agg(F.sum("orders").alias("orders"))
    )
    # Rollup rows with a null currency hold the totals across all currencies.
    series = dense.rollup("day", "currency").agg(F.sum("orders").alias("orders"))
    estimates = _fit_seasonality_and_trend(series.filter("day IS NOT NULL"))
    global_estimates = estimates.filter("currency IS NULL").selectExpr(
        "weekday", "rhythm AS common_rhythm", "growth AS common_growth"
    )
    # The broadcast side has one row per weekday.
    joined = estimates.filter("currency IS NOT NULL").join(
        F.broadcast(global_estimates), "weekday"
    )
    currency_weight = F.col("total") / (F.col("total") + _PRIOR_ORDERS)
    shrunk_estimates = {
        name: currency_weight * F.col(name)
        + (1 - currency_weight) * F.col(f"common_{name}")
        for name in ("rhythm", "growth")
    }
    model.replace(joined.withColumns(shrunk_estimates))


def predict(model: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``predicted_orders`` and the daily mean per modelled currency and ``forecast_day``.

    Weekdays missing from the training data fall back to the daily mean.
    """
    currencies = model.select("currency", "daily_mean").distinct()
    days = currencies.withColumn(
        "forecast_day", _explode_date_range(first_day, last_day)
    )
    days = days.withColumn("weekday", F.weekday("forecast_day"))
    factor = (
        "coalesce(rhythm * (1 + growth * (unix_date(forecast_day) - centre_day)), 1)"
    )
    return days.join(
        model.drop("daily_mean"), ["currency", "weekday"], "left"
    ).selectExpr(
        "currency",
        "forecast_day",
        f"greatest(daily_mean * {factor}, 0D) AS predicted_orders",
        "daily_mean",
    )


def with_actuals(forecast: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add each day's ``actual_orders`` to a forecast."""
    actuals = daily_counts.selectExpr(
        "currency", "day AS forecast_day", "orders AS actual_orders"
    )
    return forecast.join(actuals, ["currency", "forecast_day"], "left").fillna(
        {"actual_orders": 0}
    )


def compute_forecast_errors(forecast_with_actuals: DataFrame) -> ForecastErrors:
    """Sum the squared errors of the model and the mean baseline over ``with_actuals`` output."""
    sse_exprs = [
        f"coalesce(sum(pow({prediction_column} - actual_orders, 2)), 0)"
        for prediction_column in ("predicted_orders", "daily_mean")
    ]
    return ForecastErrors(*forecast_with_actuals.selectExpr(*sse_exprs).first())


def _explode_date_range(first_day: date, last_day: date) -> Column:
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))


def _fit_seasonality_and_trend(series: DataFrame) -> DataFrame:
    """Estimate each currency's seasonal indices (weekday mean / daily mean) and relative trend.

    The trend is the least-squares slope within weekdays, so seasonality is not mistaken for trend.
    It is damped by F / (F + 1), where F is its F-statistic, to downweight short or noisy histories.
    Sums over days use integer values, which keeps the result independent of row order.
    """
    indexed = series.selectExpr(
        "*", "weekday(day) AS weekday", "bigint(unix_date(day)) AS t"
    )
    weekday_stats = indexed.groupBy("currency", "weekday").agg(
        F.expr("count(*) AS days"),
        F.expr("sum(orders) AS orders"),
        F.expr("sum(t) / count(*) AS centre_day"),
        F.expr("sum(orders * t) - sum(orders) * (sum(t) / count(*)) AS rise"),
        F.expr(
            "sum(orders) * (sum(t * t) / count(*) - pow(sum(t) / count(*), 2)) AS run"
        ),
        F.expr("sum(pow(orders, 2)) - pow(sum(orders), 2) / count(*) AS scatter"),
    )
    window = Window.partitionBy("currency").orderBy("weekday")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, days, sxy, weighted_sxx = (
        F.sum(name).over(window) for name in ("orders", "days", "rise", "run")
    )
    slope = F.try_divide(sxy, weighted_sxx)
    scaled_sxy, scaled_sxx = (
        F.expr(f"sum(orders / days * {name})").over(window) for name in ("rise", "run")
    )
    explained_ss = F.greatest(slope * (2 * scaled_sxy - slope * scaled_sxx), F.lit(0.0))
    residual_ss = F.greatest(F.sum("scatter").over(window) - explained_ss, F.lit(0.0))
    f_numerator = explained_ss * (days - F.count("*").over(window) - 1)
    return weekday_stats.withColumns(
        {
            "total": total,
            "daily_mean": total / days,
            "rhythm": F.expr("orders / days") / (total / days),
            "growth": F.coalesce(
                slope * F.try_divide(f_numerator, f_numerator + residual_ss), F.lit(0.0)
            ),
        }
    )
