"""Build and search a vantage-point tree over the fingerprints of a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Split a node only if its two branches together leave at most this fraction of the pairs to compare.
_MAX_REMAINING_PAIR_RATIO = 0.9
_LEAF_SIZE = 192
_DISTANCES_AT_ONCE = 1 << 20


class Split(NamedTuple):
    """An internal tree node. ``branches`` holds boolean masks for the inner and outer branches."""

    vantage: np.uint64
    radius: int
    branches: tuple[np.ndarray, np.ndarray]


def find_component_roots(
    points: np.ndarray, mask: int, reach: int, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each unsigned fingerprint's connected component.

    Every pair within ``max_distance`` is found if it is also within ``reach`` on the bits of
    ``mask``. Pairs are merged into components incrementally, so dense clusters need little memory.
    """
    roots = np.arange(len(points))
    pair_buffer, buffered_count = [], 0
    for leaf_indices in iter_leaves(points & np.uint64(mask), reach):
        for pairs in _iter_close_pairs(points, leaf_indices, max_distance):
            pair_buffer.append(pairs)
            buffered_count += pairs.shape[1]
            if buffered_count >= _DISTANCES_AT_ONCE:
                roots = _union_components(roots, np.hstack(pair_buffer))
                pair_buffer = []
                buffered_count = 0
    return _union_components(roots, np.hstack(pair_buffer)) if pair_buffer else roots


def split(points: np.ndarray, reach: int, rng: np.random.Generator) -> Split | None:
    """Split around a random vantage point, at the radius that minimizes the pairs left to compare.

    Return None if no radius prunes enough pairs.
    """
    vantage = rng.choice(points)
    distances = np.bitwise_count(points ^ vantage)
    distance_cdf = np.cumsum(np.bincount(distances, minlength=65 + reach)) / len(points)
    remaining_pair_ratios = distance_cdf[reach:] ** 2 + (1 - distance_cdf[:65]) ** 2
    radius = int(remaining_pair_ratios.argmin())
    if remaining_pair_ratios[radius] > _MAX_REMAINING_PAIR_RATIO:
        return None
    return Split(vantage, radius, (distances <= radius + reach, distances > radius))


def iter_leaves(points: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Yield each leaf's point indices. Any two points within ``reach`` share at least one leaf."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) > _LEAF_SIZE and (
            node_split := split(points[indices], reach, rng)
        ):
            stack += [indices[branch] for branch in node_split.branches]
        else:
            yield indices


def _iter_close_pairs(
    points: np.ndarray, leaf_indices: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a leaf's pairs within ``max_distance`` as (2, n) index arrays, in bounded blocks."""
    leaf_points = points[leaf_indices]
    block_size = max(1, _DISTANCES_AT_ONCE // len(leaf_points))
    for start in range(0, len(leaf_points), block_size):
        distances = np.bitwise_count(
            leaf_points[start : start + block_size, None] ^ leaf_points[start:]
        )
        rows, columns = np.divmod(
            np.flatnonzero(distances <= max_distance), distances.shape[1]
        )
        yield leaf_indices[start + np.stack([rows, columns])[:, rows < columns]]


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components of each pair and return the updated union-find roots."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return roots
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
