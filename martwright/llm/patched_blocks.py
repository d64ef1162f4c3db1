"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values and can be decoded independently. The last block of a sequence is padded. Block layout:

====================  ==========================================================================================
header, 7 bytes       minimum (4 bytes, little-endian), bit width, number of exceptions, bytes per exception
16 * width bytes      low bits of value - minimum, as consecutive 128-bit planes, least significant first
per exception         position in the block (1 byte), followed by the overflow bits, little-endian
====================  ==========================================================================================
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import sizes_to_offsets, enumerate_group_members

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. Each block's bit width fits the given percentile of its values."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"] = minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    headers["width"] = widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    overflow = blocks >> widths[:, None]
    block_indices, positions = np.nonzero(overflow)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_lengths(sorted_blocks[:, -1] >> widths) + 7) // 8

    exception_bytes = headers["exceptions"].astype(int) * (1 + headers["patch_bytes"])
    bounds = sizes_to_offsets(
        HEADER_DTYPE.itemsize + PLANE_BYTES * widths.astype(int) + exception_bytes
    )
    block_offsets = bounds[:-1]
    data = np.zeros(bounds[-1], np.uint8)
    _sliding_byte_view(data, HEADER_DTYPE.itemsize)[block_offsets] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            low_bytes = (blocks >> bit).astype(np.uint8)
        planes = np.packbits(low_bytes & (1 << bit % 8), bitorder="little").reshape(
            -1, PLANE_BYTES
        )
        _sliding_byte_view(data, PLANE_BYTES)[
            _plane_starts(block_offsets[widths > bit], bit)
        ] = planes[widths > bit]
    _, exception_offsets = _exception_starts(headers, block_offsets)
    data[exception_offsets] = positions
    patches = overflow[block_indices, positions]
    patch_sizes = headers["patch_bytes"][block_indices]
    for byte in range(patch_sizes.max(initial=0)):
        data[exception_offsets[patch_sizes > byte] + 1 + byte] = (
            patches[patch_sizes > byte] >> 8 * byte & 0xFF
        )
    return data, block_offsets


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode any subset of the blocks in ``data``, given their offsets. The result includes padding."""
    headers = _sliding_byte_view(data, HEADER_DTYPE.itemsize)[block_offsets].view(
        HEADER_DTYPE
    )[:, 0]
    widths = headers["width"].copy()
    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for shift in range(0, widths.max(), 8):
        low_bytes = np.zeros(blocks.size, np.uint8)
        for bit in range(shift, min(shift + 8, widths.max())):
            planes = np.zeros((len(block_offsets), PLANE_BYTES), np.uint8)
            planes[widths > bit] = _sliding_byte_view(data, PLANE_BYTES)[
                _plane_starts(block_offsets[widths > bit], bit)
            ]
            low_bytes += np.unpackbits(planes, bitorder="little") * np.uint8(
                1 << bit % 8
            )
        blocks |= low_bytes.reshape(-1, BLOCK_SIZE).astype(np.uint32) << shift
    block_indices, exception_offsets = _exception_starts(headers, block_offsets)
    patches = np.zeros(len(block_indices), np.uint32)
    patch_sizes = headers["patch_bytes"][block_indices]
    for byte in range(patch_sizes.max(initial=0)):
        patches[patch_sizes > byte] |= (
            data[exception_offsets[patch_sizes > byte] + 1 + byte].astype(np.uint32)
            << 8 * byte
        )
    blocks[block_indices, data[exception_offsets]] |= patches << widths[block_indices]
    return (blocks + headers["minimum"][:, None]).ravel()


def _sliding_byte_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row i holds the ``size`` bytes starting at offset i."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _plane_starts(block_offsets: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return block_offsets + HEADER_DTYPE.itemsize + PLANE_BYTES * bit


def _exception_starts(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception."""
    block_indices, exception_indices = enumerate_group_members(headers["exceptions"])
    list_offsets = _plane_starts(block_offsets, headers["width"].astype(int))
    return block_indices, list_offsets[block_indices] + exception_indices * (
        1 + headers["patch_bytes"][block_indices]
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)
