"""Tests for the quality classifier: held-out accuracy and a numerical gradient check."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from centflow.llm import attention, queries

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_recall_meets_threshold_for_each_class(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    labels = pq.read_table(sf_dir / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    scored = queries.quality_scores(spark, str(sf_dir)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out) >= 0.9 * len(held_out) > 0
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bags = [rng.normal(size=(size, 5)) for size in (1, 3, 4)]
    labels = np.array([1.0, 0.0, 1.0])
    model = attention.fit(bags, labels, width=5, steps=5, seed=1)

    def compute_loss() -> float:
        outputs = map(model.read, bags)
        pooled = np.array(
            [np.average(logits, weights=np.exp(weights)) for weights, logits in outputs]
        )
        return np.mean(np.logaddexp(0, pooled) - labels * pooled)

    for matrix, gradient in zip(model, model.gradient(bags, labels)):
        perturbation = 1e-6 * rng.normal(size=matrix.shape)
        loss_before = compute_loss()
        matrix += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )
