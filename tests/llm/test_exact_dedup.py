"""Tests for the Misra-Gries summary used in exact deduplication."""

import random
from collections import Counter

import pytest

from centflow.llm import queries
from centflow.llm.heavy_hitters import misra_gries
from tests.building import collect_sorted


def test_misra_gries_retains_all_heavy_hitters(frame):
    rng, num_counters = random.Random(1), 7
    items = [int(rng.paretovariate(0.6)) for _ in range(2000)]
    df = frame("row_id long, item long", list(enumerate(items)))
    summary = dict(
        collect_sorted(misra_gries(df, len(items), num_counters), "item", "weight")
    )
    assert 0 < len(summary) <= num_counters
    for item, count in Counter(items).items():
        assert count - len(items) / (num_counters + 1) <= summary.get(item, 0) <= count
