"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from logloom.llm.arrays import find_runs, sort_with_indices

_QGRAM_LENGTH = 4


def compute_bucket_pointers(
    text: np.ndarray, depth: int, group_ids: np.ndarray
) -> np.ndarray:
    """For each suffix of the byte array ``text``, return the suffix array index at which its bucket starts.

    Suffixes are first bucketed by q-gram. A bucket whose suffixes share a d-byte prefix is sorted by the pointers
    at offset d and split where they differ. Pointers are updated in place, so the next pass reuses them and
    doubles the prefix length. Singleton buckets are skipped in later passes.

    Two suffixes end up with the same pointer if and only if their first ``depth`` bytes match. Bytes with
    different ``group_ids`` never match, so one call can sort many texts independently.
    """
    size = len(text)
    prefix_length = min(_QGRAM_LENGTH, depth)
    # Shift symbols by one so that the end-of-text sentinel sorts before every byte.
    symbols = np.concatenate([text + np.int16(1), np.zeros(prefix_length, np.int16)])
    qgrams = group_ids.astype(np.int64)
    for offset in range(prefix_length):
        qgrams *= 257
        qgrams += symbols[offset : offset + size]

    pointers = np.zeros(size + depth, np.int64)
    suffixes, slots = _split(pointers, np.arange(size), np.arange(1, size + 1), qgrams)
    while prefix_length < depth and len(suffixes):
        offset = min(prefix_length, depth - prefix_length)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
        suffixes, slots = _split(pointers, suffixes, slots, keys)
        prefix_length += offset
    return pointers[:size] - 1


def _split(
    pointers: np.ndarray, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``suffixes`` into ``slots``, update ``pointers`` in place, and return entries in non-singleton buckets."""
    keys, order = sort_with_indices(keys)
    suffixes = suffixes[order]
    starts, sizes = find_runs(keys)
    pointers[suffixes] = np.repeat(slots[starts], sizes)
    tied_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
    return suffixes[tied_indices], slots[tied_indices]
