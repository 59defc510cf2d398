"""A quality classifier that learns attention over passages from document-level labels."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centflow.functions.draws import RowRandomGenerator
from centflow.llm import attention, passage_features
from centflow.llm.batches import split_batches_by_size
from centflow.llm.documents import with_doc_key, join_results
from centflow.llm.expressions import extract_words
from centflow.operators.joins import broadcast_if_small
from centflow.sources.files import Folder
from centflow.sources.scratch import scratch_scope, stage

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    Training runs on the driver, so the sample is capped. It takes the first ``max_documents``
    labelled documents in a seeded random order, up to a total of ``max_passages`` passages. Any
    document with more than a tenth of that total is skipped. These limits do not apply to scoring.
    """

    max_documents: int = 5000
    max_passages: int = 50_000
    passage_chars: int = 400
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with a few thousand parameters, and the passage length it expects."""

    model: attention.GatedAttention
    passage_chars: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a document-level ``score`` in [0, 1] and ``document`` for each row.

        The score depends only on the text. A null or empty text is scored as one empty passage.
        Duplicate rows get the same score.
        """
        rows = with_doc_key(docs)
        weight = F.exp("attention")
        pooled_logit = F.sum(weight * F.col("logit")) / F.sum(weight)
        # Round off floating-point noise that depends on how passages were batched.
        score = F.round(1 / (1 + F.exp(-pooled_logit)), 9).alias("score")
        scores = self._read(rows).groupBy("doc_key").agg(score)
        return join_results(rows, scores).select("doc_id", "score", "document")

    def explain(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``passage_no``, ``attention`` and ``logit`` for each passage."""
        return self._read(with_doc_key(docs)).selectExpr(
            "doc_key.id AS doc_id", "* EXCEPT (doc_key)"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a folder, raising ``FileExistsError`` if it already contains one."""
        matrices = [matrix.tolist() for matrix in self.model]
        payload = json.dumps({"model": matrices, "passage_chars": self.passage_chars})
        if not Folder(spark, path).publish_text(_MODEL_FILE, payload):
            raise FileExistsError(f"{path} already holds a classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by ``save``."""
        payload = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        model = attention.GatedAttention(*map(np.array, payload["model"]))
        return cls(model, payload["passage_chars"])

    def _read(self, rows: DataFrame) -> DataFrame:
        model = self.model

        def compute_logits(features: np.ndarray) -> dict[str, pa.Array]:
            return dict(
                zip(("attention", "logit"), map(pa.array, model.read(features)))
            )

        passages = F.posexplode(_split_passages(self.passage_chars)).alias(
            "passage_no", "passage"
        )
        return _encode_passages(
            rows.select("doc_key", passages),
            compute_logits,
            "attention double, logit double",
        )


@scratch_scope()
def train(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train a classifier on ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Null labels and labels with no matching document are ignored. Multiple labels for the same id
    are averaged. With no labels, the classifier scores every text 0.5.
    """

    def to_feature_column(features: np.ndarray) -> dict[str, pa.Array]:
        vectors = pa.FixedSizeListArray.from_arrays(
            features.ravel(), passage_features.FEATURE_DIM
        )
        return {"features": vectors.cast(pa.list_(pa.float32()))}

    sample = _encode_passages(
        _sample_passages(docs, labels, training),
        to_feature_column,
        "features array<float>",
    )
    table = sample.toArrow().sort_by(
        [("turn", "ascending"), ("passage_no", "ascending")]
    )
    flat_features = table["features"].combine_chunks().flatten().to_numpy()
    _, doc_offsets = np.unique(table["turn"].to_numpy(), return_index=True)
    bags = np.split(
        flat_features.reshape(-1, passage_features.FEATURE_DIM), doc_offsets
    )[1:]
    targets = table["label"].to_numpy()[doc_offsets]
    model = attention.fit(
        bags, targets, passage_features.FEATURE_DIM, training.steps, training.seed
    )
    return QualityClassifier(model, training.passage_chars)


def _split_passages(passage_chars: int) -> Column:
    """Split the text into passages, extending each to a word boundary or a nearby end of text."""
    max_extension = passage_chars // 2
    return extract_words(
        F.col("text"),
        rf"(?s).{{1,{passage_chars}}}+(?:.{{0,{max_extension}}}+\z|\S{{0,{max_extension}}})|\A\z",
    )


def _sample_passages(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_passages`` rows of ``turn``, ``label``, ``passage_no`` and ``passage``."""
    rows = with_doc_key(docs)
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = stage(mean_labels.join(rows.select("doc_id").distinct(), "doc_id"))
    # Buckets average one document, so the filter keeps enough rows to sort without shuffling the rest.
    bucket = RowRandomGenerator(training.seed, ["doc_id"]).between(
        "sample", 0, matched_labels.count
    )
    candidates = matched_labels.rows.filter(
        bucket < 2 * training.max_documents + 100
    ).orderBy(bucket, "doc_id")
    sampled_labels = broadcast_if_small(
        candidates.limit(training.max_documents), training.max_documents
    )
    sort_key = RowRandomGenerator(training.seed, ["doc_key"]).bits("turn").alias("turn")
    passages = _split_passages(training.passage_chars).alias("passages")
    sampled_docs = stage(
        rows.join(sampled_labels, "doc_id")
        .dropDuplicates(["doc_key"])
        .select(sort_key, "label", passages)
    ).rows
    passage_counts = sampled_docs.select("turn", F.size("passages").alias("size"))
    eligible_docs = passage_counts.filter(F.col("size") <= training.max_passages / 10)
    # The limit keeps the unpartitioned window small even when many texts share an id.
    limited_docs = eligible_docs.orderBy("turn").limit(training.max_documents)
    running_totals = limited_docs.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("turn"))
    )
    within_budget = running_totals.filter(F.col("so_far") <= training.max_passages)
    return sampled_docs.join(within_budget, "turn", "left_semi").select(
        "turn", "label", F.posexplode("passages").alias("passage_no", "passage")
    )


def _encode_passages(
    passages: DataFrame,
    derive_columns: Callable[[np.ndarray], dict[str, pa.Array]],
    derived_schema: str,
) -> DataFrame:
    """Replace ``passage`` with the columns that ``derive_columns`` computes from its features."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "passage"):
            result = batch.drop_columns("passage")
            for name, values in derive_columns(
                passage_features.extract_features(batch["passage"])
            ).items():
                result = result.append_column(name, values)
            yield result

    passthrough_schema = passages.drop("passage").schema.toDDL()
    return passages.mapInArrow(
        encode_batches, f"{passthrough_schema}, {derived_schema}"
    )
