"""Suffix array construction by bucket-pointer refinement, in memory within a single task.

Follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007), but sorts many buckets per NumPy call and limits the sort depth.
"""

from __future__ import annotations

import numpy as np

from viewlake.llm.arrays import run_offsets, chunk_rows
from viewlake.llm.texts import eight_byte_lanes

_QGRAM = 8
_SUFFIXES_PER_SORT = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `data`, sorted by at least the first `depth` bytes."""
    qgrams = eight_byte_lanes(data).byteswap()
    suffixes = np.argsort(qgrams)
    # Each suffix points to the last index of its bucket; positions past the end sort first.
    pointers = np.full(len(data) + depth, -1)
    tied_indices = _split_buckets(
        suffixes, pointers, np.arange(len(data)), qgrams[suffixes]
    )
    _refine_buckets(suffixes, pointers, tied_indices, _QGRAM, depth)
    return suffixes


def equal_to_previous(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Flag each start whose `length` bytes match the previous start's. Requires `length` >= 8."""
    lanes = eight_byte_lanes(data)
    indices = np.arange(1, len(starts))
    for offset in [length - 8, *range(0, length - 8, 8)]:
        indices = indices[
            lanes[starts[indices] + offset] == lanes[starts[indices - 1] + offset]
        ]
    is_equal = np.zeros(len(starts), bool)
    is_equal[indices] = True
    return is_equal


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    tied_indices: np.ndarray,
    offset: int,
    depth: int,
) -> None:
    """Sort suffixes that share an `offset`-byte prefix by the bucket pointer `offset` bytes ahead.

    Pointers are updated in place after each chunk, so later chunks use the refined buckets.
    """
    if offset >= depth or not len(tied_indices):
        return
    bucket_offsets = run_offsets(pointers[suffixes[tied_indices]])
    remaining_ties = []
    for chunk in chunk_rows(bucket_offsets, _SUFFIXES_PER_SORT):
        indices = tied_indices[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
        chunk_suffixes = suffixes[indices]
        keys = (
            pointers[chunk_suffixes] * len(pointers) + pointers[chunk_suffixes + offset]
        )
        order = np.argsort(keys)
        suffixes[indices] = chunk_suffixes[order]
        remaining_ties.append(_split_buckets(suffixes, pointers, indices, keys[order]))
    _refine_buckets(
        suffixes, pointers, np.concatenate(remaining_ties), 2 * offset, depth
    )


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create a bucket per run of equal keys and return the indices in non-singleton buckets."""
    bucket_offsets = run_offsets(keys)
    sizes = np.diff(bucket_offsets)
    pointers[suffixes[indices]] = np.repeat(indices[bucket_offsets[1:] - 1], sizes)
    return indices[np.repeat(sizes > 1, sizes)]
