"""Encode text as token ids using a pretrained vocabulary and the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from centflow.errors import SettingsError
from centflow.llm.batches import split_batches_by_size, utf8_bytes

ID_BYTES = 4
_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_REQUEST = 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def get_vocabulary_path(filename: str) -> str:
    """Resolve ``filename`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def tokenize(df: DataFrame, tokenizer_path: str, eos_token_id: int) -> DataFrame:
    """Replace the non-null ``text`` column with ``ids``: its token ids, then ``eos_token_id``.

    Ids are packed as little-endian unsigned 32-bit integers. The tokenizer file is read on the
    driver and broadcast.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        encoder = broadcast_state.value.setdefault(
            "encoder", CachingEncoder(broadcast_state.value["definition"])
        )
        for batch in split_batches_by_size(batches, "text"):
            ids, token_offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids.astype("<u4"), token_offsets[1:], eos_token_id)
            byte_offsets = (
                ID_BYTES * (token_offsets + np.arange(len(token_offsets)))
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
            packed_ids = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
            yield batch.drop_columns("text").append_column("ids", packed_ids)
            # Arrow would otherwise retain the memory of old copies of the word cache.
            pa.default_memory_pool().release_unused()

    schema = StructType(list(df.drop("text").schema)).add("ids", BinaryType())
    return df.mapInArrow(tokenize_batches, schema)


class CachingEncoder:
    """Produces the same ids as the tokenizer, but calls it only for words missing from the cache.

    A byte-level tokenizer never merges a letter with following punctuation, or a visible character
    with following whitespace, and it encodes a single newline on its own. Texts can therefore be
    split at those boundaries and looked up by word. Other tokenizer types are given whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_into_words:
            id_lists = self._ask(texts.to_pylist())
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        id_lists = self._ids.take(cache_indices).take(dict_encoded.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words in batches, using token byte lengths to split the ids by word."""
        word_batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_REQUEST)
        ids = self._ask(list(word_batches), is_pretokenized=True).values
        token_ends = np.cumsum(self._token_bytes[ids])
        token_offsets = np.searchsorted(token_ends, utf8_bytes(words)[1], side="right")
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(token_offsets, ids)]
        )

    def _ask(self, inputs: list, is_pretokenized: bool = False) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id.

        A byte-level vocabulary uses one character per byte, except in added tokens.
        """
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_into_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and not any(set(" \n.,") & set(token.content) for token in added_tokens)
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and word boundaries no byte-level token crosses."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    prev_bytes, curr_bytes = data[:-1], data[1:]
    is_visible = (data > ord(" ")) & (data < 0x7F)
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_line_end = is_visible[:-1] & (curr_bytes == ord("\n"))
    is_boundary[1:-1] |= is_line_end | is_visible[:-1] & (curr_bytes == ord(" "))
    is_boundary[1:-1] |= follows_letter & (
        (curr_bytes == ord(".")) | (curr_bytes == ord(","))
    )
    is_boundary[2:-1] |= is_line_end[:-1] & is_visible[2:]
    follows_visible_multibyte = (prev_bytes[1:] > 0x7F) & ~np.isin(
        prev_bytes[:-1], _UNICODE_SPACE_BYTES, kind="sort"
    )
    is_boundary[2:-1] |= follows_visible_multibyte & (curr_bytes[1:] == ord(" "))
    return np.flatnonzero(is_boundary)
