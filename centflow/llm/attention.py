"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

    h = tanh(x E)                       the encoding of a passage with features x
    e = (tanh(h V) * sigmoid(h U)) w    its attention logit
    a = softmax of e over the document  its attention weight
    score = sigmoid((sum of a h) c)

Each linear layer stores its bias as the last row of its weight matrix. Since the attention weights
sum to 1, the document logit is also the weighted sum of the per-passage logits ``h c``, which Spark
can aggregate.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ENCODING_DIM = 32
_ATTENTION_DIM = 16
# Whole bags are added to a mini-batch until either limit is reached.
_BAGS_PER_STEP, _PASSAGES_PER_STEP = 64, 1024
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.999


class GatedAttention(NamedTuple):
    """Model parameters: the weight matrices E, V, U, w and c."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray

    def read(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each passage's attention logit and label logit."""
        *_, attention_logits, label_logits = self._layers(features)
        return attention_logits, label_logits

    def gradient(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the mean cross-entropy gradient over documents, each a bag of passage features."""
        features = np.concatenate(bags)
        bag_ids = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        encoded, content, gate, attention_logits, label_logits = self._layers(features)
        attention_weights = np.exp(attention_logits - attention_logits.max())
        attention_weights /= np.bincount(bag_ids, attention_weights)[bag_ids]
        bag_logits = np.bincount(bag_ids, attention_weights * label_logits)
        d_label = (
            attention_weights * (_sigmoid(bag_logits) - labels)[bag_ids] / len(bags)
        )[:, None]
        d_attention = d_label * (label_logits - bag_logits[bag_ids])[:, None]
        d_gated = d_attention @ self.attention[:-1].T
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            d_label @ self.head[:-1].T
            + d_content @ self.content[:-1].T
            + d_gate @ self.gate[:-1].T
        )
        return GatedAttention(
            _matrix_gradient(features, d_encoded * (1 - encoded**2)),
            _matrix_gradient(encoded, d_content),
            _matrix_gradient(encoded, d_gate),
            _matrix_gradient(content * gate, d_attention),
            _matrix_gradient(encoded, d_label),
        )

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        encoded = np.tanh(_affine(features, self.encoder))
        content = np.tanh(_affine(encoded, self.content))
        gate = _sigmoid(_affine(encoded, self.gate))
        attention_logits = _affine(content * gate, self.attention)
        label_logits = _affine(encoded, self.head)
        return encoded, content, gate, attention_logits[:, 0], label_logits[:, 0]


def fit(
    bags: Sequence[np.ndarray], labels: np.ndarray, width: int, steps: int, seed: int
) -> GatedAttention:
    """Train with AdamW on bags of ``width``-dimensional features. With no bags, all scores are 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(input_dim: int, output_dim: int) -> np.ndarray:
        return rng.normal(0, input_dim**-0.5, (input_dim + 1, output_dim))

    model = GatedAttention(
        init_weights(width, _ENCODING_DIM),
        init_weights(_ENCODING_DIM, _ATTENTION_DIM),
        init_weights(_ENCODING_DIM, _ATTENTION_DIM),
        init_weights(_ATTENTION_DIM, 1),
        np.zeros((_ENCODING_DIM + 1, 1)),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if bags else 0):
        sampled_indices = rng.permutation(len(bags))[:_BAGS_PER_STEP]
        bag_sizes = [len(bags[i]) for i in sampled_indices]
        batch_indices = sampled_indices[
            : np.searchsorted(np.cumsum(bag_sizes), _PASSAGES_PER_STEP) + 1
        ]
        gradients = model.gradient(
            [bags[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARED_MOMENTUM) * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _SQUARED_MOMENTUM**step)) + 1e-8
            weights -= learning_rate * (
                first_moment / (1 - _MOMENTUM**step) / denom + _WEIGHT_DECAY * weights
            )
    return model


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _matrix_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
