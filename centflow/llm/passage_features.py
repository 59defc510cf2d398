"""Raw passage features, from which the quality classifier learns its own embedding."""

import zlib
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from centflow.llm.batches import utf8_bytes

# Bytes not listed here fall into class 0.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t\x0b\x0c\r",
    b"\n",
    b".,;:",
    b"!?",
    b"'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTH_BINS = 12
_WORD_BUCKETS = 128
# Individual words are a weaker quality signal than text structure, so they are down-weighted.
_WORD_WEIGHT = 0.25

FEATURE_DIM = _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 2


def extract_features(passages: pa.Array) -> np.ndarray:
    """Return a matrix with one row per passage and ``FEATURE_DIM`` features in [0, 1].

    The features are the square roots of the relative frequencies of byte-class bigrams, word
    lengths and word hash buckets, followed by the repetition ratios of words and word bigrams.
    """
    num_passages = len(passages)
    word_lists = pc.ascii_split_whitespace(passages)
    passage_ids = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocabulary = words.dictionary.cast(pa.large_binary())
    length_bins = np.minimum(
        pc.binary_length(vocabulary).to_numpy(), _WORD_LENGTH_BINS - 1
    )
    buckets = (
        np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.int64) % _WORD_BUCKETS
    )
    bigram_starts = np.flatnonzero(passage_ids[1:] == passage_ids[:-1])
    bigram_ids = word_ids[bigram_starts] * len(vocabulary) + word_ids[bigram_starts + 1]
    feature_blocks = [
        _byte_bigram_features(passages),
        _sqrt_frequencies(
            passage_ids, length_bins[word_ids], _WORD_LENGTH_BINS, num_passages
        ),
        _sqrt_frequencies(passage_ids, buckets[word_ids], _WORD_BUCKETS, num_passages)
        * _WORD_WEIGHT,
        _repetition_ratio(passage_ids, word_ids, num_passages),
        _repetition_ratio(passage_ids[bigram_starts], bigram_ids, num_passages),
    ]
    return np.column_stack(feature_blocks).astype(np.float32)


def _byte_bigram_features(passages: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(members)] = class_id
    data, offsets = utf8_bytes(passages)
    passage_ids = np.repeat(np.arange(len(passages), dtype=np.int32), np.diff(offsets))
    classes = byte_to_class[data]
    bigrams = classes[:-1] * _NUM_BYTE_CLASSES + classes[1:]
    same_passage = passage_ids[:-1] == passage_ids[1:]
    return _sqrt_frequencies(
        passage_ids[:-1][same_passage],
        bigrams[same_passage],
        _NUM_BYTE_CLASSES**2,
        len(passages),
    )


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int, num_passages: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repetition_ratio(
    passage_ids: np.ndarray, ngram_ids: np.ndarray, num_passages: int
) -> np.ndarray:
    keys = np.sort(ngram_ids * num_passages + passage_ids)
    repeat_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] % num_passages, minlength=num_passages
    )
    return repeat_counts / np.maximum(
        np.bincount(passage_ids, minlength=num_passages), 1
    )
