"""Tests for SimHash clustering and vantage-point tree search against a brute-force reference."""

import random
from collections.abc import Iterable

import numpy as np
import pytest
import xxhash

from centflow.llm import queries, shard_search
from centflow.llm.components import connected_components
from centflow.llm.vantage_trees import partition_into_shards, find_similarity_edges
from tests.building import collect_sorted
from tests.llm.plain import ascii_lower, split_words


def reference_fingerprint(text: str) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(points: np.ndarray, max_distance: int = 3) -> list[tuple]:
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    return np.argwhere(np.triu(distances <= max_distance, 1)).tolist()


def reference_connected_components(num_nodes: int, edges: Iterable) -> list[int]:
    labels = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random walks of 1-5 bit flips per step, plus a cluster varying only in even bits."""
    rng, points = random.Random(1), [0, 2**64 - 1]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        points.append(
            rng.getrandbits(64) if rng.random() < 0.2 else points[-1] ^ flip_mask
        )
    cluster = [
        sum(rng.getrandbits(1) << bit for bit in range(0, 44, 2))
        for _ in range(count // 2)
    ]
    return np.unique(np.array(points + cluster, np.uint64).view(np.int64))


@pytest.mark.parametrize("limit", [0, 3, 5])
def test_shard_search_matches_brute_force(monkeypatch, limit):
    monkeypatch.setattr(shard_search, "_DISTANCES_AT_ONCE", 500)
    points = generate_clustered_fingerprints(2000)
    roots = shard_search.find_component_roots(
        points.view(np.uint64), 2**64 - 1, limit, limit
    )
    assert roots.tolist() == reference_connected_components(
        len(points), find_close_pairs(points, limit)
    )


def test_vp_tree_prunes_most_pairs():
    points = np.random.default_rng(1).integers(2**32, size=50_000, dtype=np.uint64)
    num_comparisons = sum(
        len(leaf) ** 2 for leaf in shard_search.iter_leaves(points, reach=1)
    )
    assert num_comparisons < 0.02 * len(points) ** 2


@pytest.mark.parametrize("trees", [1, 2])
def test_overlapping_shards_preserve_connected_components(frame, trees):
    points = generate_clustered_fingerprints(600)
    df = frame("fingerprint long", [(point,) for point in points.tolist()])
    edges = collect_sorted(
        find_similarity_edges(df, len(points), 3, trees, shard_rows=250)
    )
    labels = reference_connected_components(len(points), np.searchsorted(points, edges))
    assert labels == reference_connected_components(
        len(points), find_close_pairs(points)
    )


def test_shard_size_is_bounded_when_no_radius_splits_cluster(frame):
    df = frame(
        "mask long, node long, fingerprint long",
        [(255, 0, n << 8) for n in range(1000)],
    )
    sizes = collect_sorted(
        partition_into_shards(df, 1000, 1, 200).groupBy("node").count(), "count"
    )
    assert max(sizes)[0] < 260


def test_connected_components_handles_path_and_star_graphs(frame, any_size):
    edges = [(n, n + 1) for n in range(12)] + [(50, n) for n in range(51, 70)]
    edges += [(80, 81), (81, 80)]
    labels = dict(
        collect_sorted(connected_components(frame("a long, b long", edges)).rows)
    )
    assert all(labels[a] == labels[b] for a, b in edges)
    assert len(set(labels.values())) == 3
