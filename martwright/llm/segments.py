"""Compact record format for shuffling text windows in a distributed sort (based on Deorowicz et al., 2015).

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Equal windows have equal
anchors, so the anchor can serve as the first digit of the sort. Adjacent windows usually share an anchor, and each
such run is stored once, as a *segment*. This takes about four bytes per window before compression, instead of the
full window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    flatten_bytes,
    hash_ranges,
    enumerate_group_members,
    sliding_uint64,
    is_run_start,
    mix64,
    sliding_argmin,
)
from martwright.llm.radix import find_shared_prefixes

# How a segment is partitioned. A SETTLED segment is a confirmed duplicate: its text is cleared and any bucket will do.
BY_ANCHOR, BY_WINDOW, SETTLED = range(3)
POSITION_BATCH_SIZE = 2**17
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SegmentFormat:
    """NumPy record layout and operations for segments with a given window length."""

    window: int

    @property
    def anchor(self) -> int:
        return max(1, 2 * self.window // 5)

    @property
    def width(self) -> int:
        return 2 * self.window - self.anchor

    @cached_property
    def dtype(self) -> np.dtype:
        fields = [
            ("windows", "<u2"),
            ("anchor", "<u2"),
            ("route", "u1"),
            ("start", "<i4"),
            ("doc_id", "<i8"),
        ]
        return np.dtype([("text", "u1", (self.width,)), *fields])

    def cut(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Split a batch of texts into segments that contain every window exactly once."""
        data, doc_offsets = flatten_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for base in range(0, len(data), POSITION_BATCH_SIZE):
            count = min(POSITION_BATCH_SIZE, len(data) - base)
            chunk = np.pad(data[base : base + count + self.width], (0, self.width))
            doc_indices = np.repeat(
                np.arange(len(batch)), np.diff(np.clip(doc_offsets - base, 0, count))
            )
            starts = np.flatnonzero(
                np.arange(count) + (base + self.window) <= doc_offsets[1:][doc_indices]
            )
            anchors = sliding_argmin(
                self._anchor_ranks(chunk), self.window - self.anchor + 1
            )[starts]
            run_starts = np.flatnonzero(is_run_start(anchors))
            n_windows = np.diff(run_starts, append=len(starts))
            anchors = anchors[run_starts]
            starts = starts[run_starts]
            segments = np.zeros(len(starts), self.dtype)
            segments["text"] = sliding_window_view(chunk, self.width)[
                starts
            ] * self._text_masks.take(n_windows, axis=0)
            segments["windows"], segments["anchor"] = n_windows, anchors - starts
            segments["start"], segments["doc_id"] = (
                base + starts - doc_offsets[doc_indices[starts]],
                doc_ids[doc_indices[starts]],
            )
            yield segments

    def route_keys(self, segments: np.ndarray) -> np.ndarray:
        """Return hash partition keys, which are equal for all non-``SETTLED`` segments that share a window."""
        by_anchor = segments["route"] == BY_ANCHOR
        starts = self._offsets(segments) + np.where(by_anchor, segments["anchor"], 0)
        content_keys = hash_ranges(
            segments.view(np.uint8),
            starts,
            np.where(by_anchor, self.anchor, self.window),
        )
        position_keys = mix64(
            mix64(segments["doc_id"]) + segments["start"].astype(np.uint64)
        )
        return np.where(segments["route"] == SETTLED, position_keys, content_keys)

    def single_windows(self, segments: np.ndarray) -> np.ndarray:
        """Explode segments into one segment per window, to be partitioned by a hash of the whole window."""
        segment_indices, shifts = enumerate_group_members(segments["windows"])
        exploded = segments[segment_indices]
        exploded["text"] = 0
        exploded["text"][:, : self.window] = sliding_window_view(
            segments["text"], self.window, axis=1
        )[segment_indices, shifts]
        exploded["start"], exploded["anchor"] = (
            exploded["start"] + shifts,
            exploded["anchor"] - shifts,
        )
        exploded["windows"], exploded["route"] = 1, BY_WINDOW
        return exploded

    def settle_copies(self, segments: np.ndarray) -> np.ndarray:
        """Mark duplicates of an earlier document's segment as ``SETTLED``, in place. The original represents them."""
        unresolved = np.flatnonzero(segments["route"] != SETTLED)
        doc_ids = segments["doc_id"][unresolved]
        starts = self._offsets(segments)[unresolved]
        matches, first_doc_ids = find_shared_prefixes(
            segments.view(np.uint8), starts, doc_ids, self.width + 2
        )
        duplicates = unresolved[matches[doc_ids[matches] > first_doc_ids]]
        segments["route"][duplicates], segments["text"][duplicates] = SETTLED, 0
        return segments

    def repeated_runs(self, segments: np.ndarray) -> np.ndarray:
        """Return ``SETTLED`` segments for the runs of windows that also occur in an earlier document in the input."""
        data = segments.view(np.uint8)
        offsets = self._offsets(segments)
        candidates, _ = find_shared_prefixes(
            data, offsets + segments["anchor"], segments["doc_id"].copy(), self.anchor
        )
        candidate_indices, shifts = enumerate_group_members(
            segments["windows"][candidates]
        )
        segment_indices = candidates[candidate_indices]
        doc_ids = segments["doc_id"][segment_indices]
        starts = offsets[segment_indices] + shifts
        matches, first_doc_ids = find_shared_prefixes(
            data, starts, doc_ids, self.window
        )
        duplicates = np.sort(matches[doc_ids[matches] > first_doc_ids])
        run_starts = np.flatnonzero(
            is_run_start(starts[duplicates] - np.arange(len(duplicates)))
        )
        runs = segments[segment_indices[duplicates[run_starts]]]
        runs["start"] += shifts[duplicates[run_starts]]
        runs["windows"], runs["route"] = (
            np.diff(run_starts, append=len(duplicates)),
            SETTLED,
        )
        return runs

    def pack(self, segments: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize segments to two compressed buffers: the unpadded texts and the other fields, byte-transposed."""
        fields = segments.view(np.uint8).reshape(len(segments), -1)[:, self.width :]
        texts = segments["text"][self._filled(segments)]
        return pa.compress(texts, "zstd", asbytes=True), pa.compress(
            fields.T.tobytes(), "zstd", asbytes=True
        )

    def unpack(self, texts: bytes, fields: bytes, count: int) -> np.ndarray:
        segments = np.zeros(count, self.dtype)
        field_bytes = segments.view(np.uint8).reshape(count, -1)[:, self.width :]
        field_bytes[:] = (
            np.frombuffer(pa.decompress(fields, field_bytes.size, "zstd"), np.uint8)
            .reshape(-1, count)
            .T
        )
        mask = self._filled(segments)
        segments["text"][mask] = np.frombuffer(
            pa.decompress(texts, np.count_nonzero(mask), "zstd"), np.uint8
        )
        return segments

    def _filled(self, segments: np.ndarray) -> np.ndarray:
        return self._text_masks.take(
            segments["windows"] * (segments["route"] != SETTLED), axis=0
        )

    def _offsets(self, segments: np.ndarray) -> np.ndarray:
        return np.arange(len(segments)) * segments.itemsize

    @cached_property
    def _text_masks(self) -> np.ndarray:
        """Lookup table whose row n is the mask of text bytes used by a segment of n windows."""
        return (
            np.arange(self.width)
            < np.array([0, *range(self.window, self.width + 1)])[:, None]
        )

    def _anchor_ranks(self, data: np.ndarray) -> np.ndarray:
        """Hash every candidate anchor, giving lower values to those whose minimal 4-byte substring is in the middle.

        These open syncmers can't occur close together, which reduces the number of segments (Edgar, 2021).
        """
        packed_bytes = sliding_uint64(data) >> 8 * max(8 - self.anchor, 0)
        hashes = np.ones(len(data) - self.anchor + 1, np.uint64)
        for offset in (*range(0, self.anchor - 8, 8), max(self.anchor - 8, 0)):
            hashes += packed_bytes[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        span = max(self.anchor - 3, 1)
        min_positions = sliding_argmin((packed_bytes >> 32) * GOLDEN_RATIO, span)[
            : len(hashes)
        ]
        is_off_center = min_positions != np.arange(len(hashes)) + span // 2
        return (is_off_center.astype(np.uint64) << 63) | (hashes >> 1)
