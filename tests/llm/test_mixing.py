"""Tests for source mixing: reference water-filling targets and pivotal sampling invariants."""

import random
from itertools import cycle

import pytest

from centflow.llm import queries
from centflow.llm.pivotal import pivotal_sample


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if level * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_pivotal_sample_preserves_total_and_expected_values():
    sizes = [1, 10, 3, 50, 7]
    masses = [0.5, 1.0, 2.7, 20.0, 7.0]
    rng, trials = random.Random(1), 20_000
    outcomes = [
        pivotal_sample(sizes, masses, [rng.random() for _ in sizes])
        for _ in range(trials)
    ]
    for outcome in outcomes:
        assert abs(sum(outcome) - sum(masses)) < 1e-9
        assert sum(0 < mass < size for mass, size in zip(outcome, sizes)) <= 1
    for size, mass, results in zip(sizes, masses, zip(*outcomes)):
        assert sum(results) / trials / size == pytest.approx(mass / size, abs=0.015)
