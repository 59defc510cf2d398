"""Tests for sequence packing: cached tokenization and window filling."""

import zlib
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from centflow.llm import queries
from centflow.llm.tier_packing import ChunkSlice, fill_windows, group_into_steps
from centflow.llm.tokenizing import CachingEncoder, get_vocabulary_path

TEXT_FRAGMENTS = [
    *" \n\t'sa1.,é\u00a0\u0085\u1680\u2003\u205f\u3000\x1c",
    "  ",
    "ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str = queries.VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Path(get_vocabulary_path(name)).read_text())


def encode_reference_token_ids(text: str) -> bytes:
    return np.array(
        [*tokenizer().encode(text, add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [queries.VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_long_windows_are_filled_from_shorter_tiers():
    windows = list(fill_windows([13, 9, 7, 5, 4, 4, 2], tiers=(4, 8, 16)))
    assert [(window.size, window.stretches) for window in windows] == [
        (16, [ChunkSlice(13, 0), ChunkSlice(2, 6), ChunkSlice(1, 4)]),
        (16, [ChunkSlice(9, 1), ChunkSlice(7, 2)]),
        (8, [ChunkSlice(5, 3), ChunkSlice(3, 4, skip=1)]),
        (4, [ChunkSlice(4, 5)]),
    ]


@given(st.lists(st.integers(1, 64)))
def test_windows_are_full_and_steps_are_balanced(lengths):
    windows = list(fill_windows(lengths, tiers=(4, 16, 64)))
    assert not any(window.gap for window in windows[:-1])
    assert sum(window.size - window.gap for window in windows) == sum(lengths)
    for step, next_step in pairwise(group_into_steps(windows, step_tokens=128)):
        assert len({window.size for window in step}) == 1
        if step[0].size == next_step[0].size:
            assert sum(window.size for window in step) == 128
            assert step[-1].attention_cost <= next_step[0].attention_cost
