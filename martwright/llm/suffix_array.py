"""Suffix array over one shard of word ids, with batched pattern search (Manber and Myers, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import enumerate_group_members, is_run_start, slice_by_size

# Sentinels that terminate a match in the indexed text and in the patterns, respectively. Word ids are positive.
TEXT_STOP, PATTERN_STOP = 0, -1
OCCURRENCE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SuffixArray:
    tokens: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> SuffixArray:
        """Build the array by prefix doubling, re-sorting only tied suffixes. ``tokens`` must end with ``TEXT_STOP``."""
        suffixes = np.flatnonzero(tokens != TEXT_STOP)
        sentinels = np.flatnonzero(tokens == TEXT_STOP)
        ranks = np.empty(len(tokens), np.int64)
        ranks[sentinels] = np.arange(len(sentinels))
        indices = np.arange(len(suffixes))
        keys = tokens[suffixes]
        depth = 1
        while len(indices):
            order = np.argsort(keys)
            tied = suffixes[indices] = suffixes[indices[order]]
            is_group_start = is_run_start(keys[order])
            ranks[tied] = len(sentinels) + np.maximum.accumulate(
                indices * is_group_start
            )
            still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            indices = indices[still_tied]
            tied = tied[still_tied]
            keys = ranks[tied] * len(tokens) + ranks[tied + depth]
            depth = 2 * depth
        return cls(tokens, suffixes)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Find all maximal exact matches of at least ``min_lengths`` words for the pattern suffixes at ``starts``.

        Yields arrays with three rows: pattern position, text position, and match length. Binary search narrows the
        range of matching suffixes one word at a time. The depth at which a suffix leaves the range is its match length.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        depth = 0
        while len(starts):
            targets = patterns[starts + depth]
            next_low = self._first_at_least(targets, low, high, depth)
            next_high = self._first_at_least(targets + 1, next_low, high, depth)
            for first, end in ((low, next_low), (next_high, high)):
                if (has_match := (min_lengths <= depth) & (first < end)).any():
                    yield from self._occurrences(
                        patterns,
                        starts[has_match],
                        first[has_match],
                        end[has_match],
                        depth,
                    )
            is_active = next_low < next_high
            starts, min_lengths, low, high = (
                values[is_active]
                for values in (starts, min_lengths, next_low, next_high)
            )
            depth += 1

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.suffixes[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low

    def _occurrences(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        first: np.ndarray,
        end: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        """Yield the matches in the given suffix ranges, excluding those that can be extended one word to the left."""
        for chunk in slice_by_size(end - first, OCCURRENCE_BATCH_SIZE):
            range_indices, offsets = enumerate_group_members((end - first)[chunk])
            pattern_pos = starts[chunk][range_indices]
            text_pos = self.suffixes[first[chunk][range_indices] + offsets]
            is_maximal = patterns[pattern_pos - 1] != self.tokens[text_pos - 1]
            yield np.stack(
                [
                    pattern_pos[is_maximal],
                    text_pos[is_maximal],
                    np.full(is_maximal.sum(), length),
                ]
            )
