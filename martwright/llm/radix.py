"""Most-significant-digit radix sort of suffixes, limited to a fixed depth."""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import sliding_uint64, is_run_start


def find_shared_prefixes(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes at ``starts`` that share their first ``depth`` bytes with a suffix from another document.

    Returns their indices sorted by that prefix and, for each, the minimum document id among suffixes with the same
    prefix. Each pass splits every group by its next digit: as many bytes as fit in 64 bits alongside the group id.
    Groups confined to a single document are pruned, so most suffixes are read for only a few digits.
    """
    digits = sliding_uint64(data)
    indices = np.arange(len(starts))
    first_doc_ids = doc_ids
    group_keys = np.zeros(len(starts), np.uint64)
    sorted_bytes = 0
    while len(indices) and sorted_bytes < depth:
        width = min((64 - int(group_keys[-1]).bit_length()) // 8, depth - sorted_bytes)
        keys = (group_keys << 8 * width) | (
            digits[starts[indices] + sorted_bytes] >> 64 - 8 * width
        )
        order = np.argsort(keys, stable=sorted_bytes > 0)
        indices, is_group_start = indices[order], is_run_start(keys[order])
        group_ids, sorted_doc_ids = np.cumsum(is_group_start) - 1, doc_ids[indices]
        min_doc_ids, max_doc_ids = (
            op.reduceat(sorted_doc_ids, np.flatnonzero(is_group_start))
            for op in (np.minimum, np.maximum)
        )
        is_shared = (min_doc_ids < max_doc_ids)[group_ids]
        indices = indices[is_shared]
        group_ids = group_ids[is_shared]
        group_keys = group_ids.astype(np.uint64)
        first_doc_ids = min_doc_ids[group_ids]
        sorted_bytes += width
    return indices, first_doc_ids
