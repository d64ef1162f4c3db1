"""Word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    distinct_in_groups,
    flatten_bytes,
    hash_ranges,
    enumerate_group_members,
    mix64,
)

ROLLING_BASE = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in ``data``, a buffer of ASCII-lowercased, newline-terminated texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        data, text_bounds = flatten_bytes(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts.cast(pa.string())), "", "\n"
            )
        )
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(
            data, text_bounds, in_word, boundaries[::2].copy(), boundaries[1::2].copy()
        )

    @property
    def bounds(self) -> np.ndarray:
        """Per-text offsets into the word arrays."""
        return np.searchsorted(self.starts, self.text_bounds)

    def spellings(self) -> pa.Array:
        return to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word n-gram. Prefix sums make the cost independent of its length."""
    bases = ROLLING_BASE, pow(ROLLING_BASE, -1, 2**64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of the distinct word shingles in each passage."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, lengths: np.ndarray, shingle_size: int
    ) -> ShingleSets:
        """Shingle passages given by start index and word count. A short, non-empty passage yields one shingle."""
        counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        passage_indices, positions = enumerate_group_members(counts)
        widths = np.minimum(lengths, shingle_size)[passage_indices]
        hashes = hash_runs(
            words.hashes(), starts[passage_indices] + positions, widths
        ).view(np.int64)
        return cls(*distinct_in_groups(hashes, sizes_to_offsets(counts)))

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        words = Words.of(texts)
        return cls.of(words, words.bounds[:-1], np.diff(words.bounds), shingle_size)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return each set's 128-bit fingerprint as two 64-bit columns."""
        halves = {
            "print_high": self.values,
            "print_low": mix64(self.values).view(np.int64),
        }
        return {
            name: np.diff(sizes_to_offsets(values)[self.bounds])
            for name, values in halves.items()
        }
