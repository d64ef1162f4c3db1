"""Vectorised NumPy helpers for batches of texts. ``offsets`` holds the n + 1 boundaries of n groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text`` to limit task memory. Texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last element of each, is below ``limit``."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_group_members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return group_indices, np.arange(offsets[-1]) - offsets[group_indices]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct_in_groups(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct values of each group and their offsets. ``values`` is reordered in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_offsets(is_first)[offsets]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a big-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of the contents of each byte range. Ranges must be non-empty."""
    range_ids, block_ids = enumerate_group_members((lengths + 7) // 8)
    remaining = lengths[range_ids] - 8 * block_ids
    blocks = sliding_uint64(data)[starts[range_ids] + 8 * block_ids] >> (
        8 * np.maximum(8 - remaining, 0)
    ).astype(np.uint64)
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.astype(np.uint64)),
        np.flatnonzero(block_ids == 0),
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing their upper 32 bits. Ties go to the first."""
    minima = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)
