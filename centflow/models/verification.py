"""Logistic regression for verification failure probability, using features known in advance.

The features are the verification kind, the payment channel, their interaction, the time of day, and
the amount relative to its currency's baseline. Categorical features are hashed, so null and unseen
values need no special handling.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.mart.chains import MartSources
from centflow.operators.joins import lookup_join, union_by_name
from centflow.sources.scratch import scratch_scope, stage

_BASELINE_AMOUNTS_DIR = "usual_amounts"
_REGRESSION_DIR = "regression"

_LOG_AMOUNT = "coalesce(ln(transaction_amount), ln(order_amount))"
_FEATURE_EXPRS = {
    "kind": "coalesce(verification_kind, '')",
    "channel": "coalesce(transaction_channel, '')",
    "kind_and_channel": "concat_ws('/', verification_kind, transaction_channel)",
    "time_of_day": "string(hour(verification_created_at) div 3)",
    "relative_amount": f"coalesce(rint(4 * ({_LOG_AMOUNT} - usual_log_amount)) / 4, 0D)",
}
_HASH_BUCKETS = 2**12
# A Gaussian prior with this variance on each coefficient shrinks rare categories towards the mean.
_PRIOR_VARIANCE = 0.5


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics for how well predicted probabilities separate failed from passed verifications."""

    verifications: int
    area_under_roc: float | None


def get_labelled_verifications(sources: MartSources) -> DataFrame:
    """Return model inputs and a ``failed`` label for chains with a timestamped pass or fail."""
    labelled = sources.chains().filter(
        "verification_outcome IN ('passed', 'failed') AND verification_created_at IS NOT NULL"
    )
    return labelled.selectExpr(
        "verification_id",
        "verification_outcome = 'failed' AS failed",
        "verification_kind",
        "verification_created_at",
        "transaction_channel",
        "transaction_amount",
        "order_amount",
        "order_currency",
    )


@scratch_scope()
def fit(training: DataFrame, location: str) -> None:
    """Fit on ``get_labelled_verifications`` output and save the model to an unused location."""
    spark = training.sparkSession
    baselines = training.groupBy("order_currency").agg(
        F.expr(f"round(avg({_LOG_AMOUNT}), 6) AS usual_log_amount")
    )
    baselines.write.parquet(f"{location}/{_BASELINE_AMOUNTS_DIR}")
    inputs = _with_features(training, location).selectExpr(
        *_FEATURE_EXPRS, "double(failed) AS label"
    )
    # One placeholder example per class lets the fit succeed on single-class or empty training data.
    placeholders = spark.range(2, numPartitions=1).selectExpr("double(id) AS label")
    # Collapse duplicates into weighted examples so iteration cost is independent of history size.
    weighted = union_by_name([inputs, placeholders]).groupBy(inputs.columns).count()
    examples = stage(
        weighted.sortWithinPartitions(inputs.columns), total=F.sum("count")
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * examples.metrics["total"]),
        standardization=False,
        tol=1e-4,
    )
    estimator.fit(_hash_features(examples.rows)).save(f"{location}/{_REGRESSION_DIR}")


def score(verifications: DataFrame, location: str) -> DataFrame:
    """Add the ``failure_probability`` predicted by the saved model to each row."""
    model = LogisticRegressionModel.load(f"{location}/{_REGRESSION_DIR}")
    scored = model.transform(_hash_features(_with_features(verifications, location)))
    # Round because the last digits of a distributed fit depend on summation order.
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        *verifications.columns, probability.alias("failure_probability")
    )


def evaluate_scores(scored: DataFrame) -> EvaluationMetrics:
    """Return the row count and ROC AUC. The AUC is None unless both classes are present."""
    row_count, failure_count = scored.selectExpr("count(*)", "count_if(failed)").first()
    if not 0 < failure_count < row_count:
        return EvaluationMetrics(row_count, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    labelled = scored.selectExpr("failure_probability", "double(failed) AS label")
    return EvaluationMetrics(row_count, evaluator.evaluate(labelled))


def _with_features(df: DataFrame, location: str) -> DataFrame:
    reader = df.sparkSession.read.schema(
        "order_currency string, usual_log_amount double"
    )
    baselines = reader.parquet(f"{location}/{_BASELINE_AMOUNTS_DIR}")
    joined = lookup_join(df, baselines, baselines.count(), ["order_currency"], "left")
    return joined.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRS.items())
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRS), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df)
