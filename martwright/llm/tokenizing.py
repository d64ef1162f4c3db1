"""Encode batches of texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    hash_ranges,
    slice_by_size,
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WHITESPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xc2"
GAPS, MARKS = b" \n", b'.,:;!?"#$%&()*'
# The memory limit for cached words and their token ids, and the size of the cache's hash table.
REMEMBERED_BYTES, SLOTS = 2**26, 2**23
ENCODE_BATCH_SIZE = 2**16


class BatchEncoder:
    """Tokenizer wrapper that caches token ids per word. The output is identical to encoding whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _respects_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Look up each piece's token ids. A cache hit needs equal bytes; a miss is encoded and overwrites the slot."""
        if self._known.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, offsets = flatten_bytes(pieces)
        sizes = np.diff(offsets)
        slots = hash_ranges(data, offsets[:-1], sizes) % SLOTS
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._known.take(cache_indices), pieces).to_numpy(
            zero_copy_only=False
        )
        misses = pieces.filter(is_miss)
        chunks = slice_by_size(sizes[is_miss], ENCODE_BATCH_SIZE)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask_library(misses[chunk]) for chunk in chunks)]
        )
        cache_indices[is_miss] = self._places[slots[is_miss]] = len(
            self._known
        ) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        return self._ids.take(cache_indices)

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. Words are concatenated to reduce per-text overhead, then their ids split by token length."""
        data, offsets = flatten_bytes(pieces)
        if self._by_words:
            ids, _ = self._encode_each(
                to_binary_array(data, offsets[~_find_word_boundaries(data)[offsets]])
            )
            token_offsets = sizes_to_offsets(self._token_bytes[ids])
            if token_offsets[-1] == len(data):
                return to_list_array(ids, np.searchsorted(token_offsets, offsets))
        return to_list_array(*self._encode_each(pieces))

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            np.fromiter(map(len, ids), int)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary represents each byte as one character."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.fromiter(map(len, tokens), int)

    def _forget(self) -> None:
        """Reset the cache. Unused slots point to the empty piece, which never occurs in a text."""
        self._known, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], pa.list_(pa.uint32())
        )
        self._places = np.zeros(SLOTS, np.int32)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether text can be split at every ``_find_word_boundaries`` offset without changing its tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_on_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    crosses_boundary = any(
        token.rstrip or set(token.content.encode()) & set(GAPS + MARKS)
        for token in added_tokens
    )
    return splits_on_words and tokenizer.normalizer is None and not crosses_boundary


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over all byte offsets, including the end.

    A boundary is punctuation after an ASCII letter, or a space or newline after a character that is definitely not
    whitespace.
    """
    candidates = np.flatnonzero(_byte_mask(data[2:], GAPS + MARKS)) + 2
    last = data[candidates - 1]
    penultimate = data[candidates - 2]
    follows_non_space = np.where(
        last < 0x80,
        last > ord(" "),
        ~_byte_mask(penultimate, WHITESPACE_PENULTIMATE_BYTES),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _byte_mask(data[candidates], GAPS),
        follows_non_space,
        _byte_mask(last, ascii_letters.encode()),
    )
    return is_boundary


def _byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )
