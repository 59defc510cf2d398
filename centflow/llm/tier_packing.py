"""Pack the chunks of a single shard into windows by length, within one packing task."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from typing import NamedTuple


class ChunkSlice(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip`` in the shard's chunk with index ``chunk``."""

    length: int
    chunk: int
    skip: int = 0


@dataclass
class PackingWindow:
    """A sequence being packed, with total capacity ``size`` and remaining capacity ``gap``."""

    size: int
    gap: int
    stretches: list[ChunkSlice] = field(default_factory=list)

    def add(self, chunk_slice: ChunkSlice) -> None:
        """Append a slice, which must fit in the remaining capacity."""
        self.stretches.append(chunk_slice)
        self.gap -= chunk_slice.length

    def take_whole(self, sorted_slices: list[ChunkSlice]) -> None:
        """Move the longest slice that fits from ``sorted_slices`` into the window until none fits."""
        while fit_count := bisect_right(
            sorted_slices, self.gap, key=lambda chunk_slice: chunk_slice.length
        ):
            self.add(sorted_slices.pop(fit_count - 1))

    @property
    def attention_cost(self) -> int:
        """The cost of attention restricted to each slice: the sum of squared slice lengths."""
        return sum(chunk_slice.length**2 for chunk_slice in self.stretches)


def fill_windows(
    lengths: Iterable[int], tiers: Sequence[int]
) -> Iterator[PackingWindow]:
    """Pack chunks into windows of the ascending sizes in ``tiers``. All but the last are full.

    Each chunk is queued in the smallest tier that fits it. Starting from the largest tier, a window
    takes chunks from its own tier, longest first, and then whole chunks from smaller tiers. If no
    chunk fits the remaining space, the shortest is split to fill it and its remainder is requeued.
    """
    tier_queues: list[list[ChunkSlice]] = [[] for _ in tiers]

    def enqueue(chunk_slice: ChunkSlice) -> None:
        insort(tier_queues[bisect_left(tiers, chunk_slice.length)], chunk_slice)

    for chunk_slice in sorted(
        ChunkSlice(length, chunk) for chunk, length in enumerate(lengths)
    ):
        enqueue(chunk_slice)
    for tier, size in reversed(list(enumerate(tiers))):
        while tier_queues[tier]:
            window = PackingWindow(size, gap=size)
            for queue in tier_queues[tier::-1]:
                window.take_whole(queue)
            if window.gap and any(tier_queues):
                shortest = next(filter(None, tier_queues)).pop(0)
                head_length = window.gap
                window.add(shortest._replace(length=head_length))
                enqueue(
                    ChunkSlice(
                        shortest.length - head_length,
                        shortest.chunk,
                        shortest.skip + head_length,
                    )
                )
            yield window


def group_into_steps(
    windows: Iterable[PackingWindow], step_tokens: int
) -> Iterator[tuple[PackingWindow, ...]]:
    """Group windows into training steps of ``step_tokens`` tokens. A tier's last may be partial.

    Windows in a step have the same size and the closest attention costs, which balances the load
    across the workers that share the step.
    """
    sorted_windows = sorted(
        windows, key=lambda window: (window.size, window.attention_cost)
    )
    for size, tier_windows in groupby(sorted_windows, key=lambda window: window.size):
        yield from batched(tier_windows, max(1, step_tokens // size))
