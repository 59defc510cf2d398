"""Executor-side helpers for Arrow record batches of text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB of ``column``, plus one row, to bound memory use."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their zero-based offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
