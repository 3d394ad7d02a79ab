"""Compute 64-bit hashes of the words and word shingles in UTF-8 texts."""

import string
from collections.abc import Sequence

import numpy as np

from logloom.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    ranges,
    find_true_runs,
)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
WHITESPACE_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TRANSLATION
) -> Ragged:
    """Hash the words of each text in order, after lowercasing A-Z."""
    joined = b" ".join(texts).translate(translation_table)
    starts, ends = find_true_runs(np.frombuffer(joined, np.uint8) != ord(" "))
    lengths = ends - starts
    blocks = sliding_uint64(joined)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).view(np.uint64)
        return mix64(
            (blocks[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    # A word's hash is the sum over its 8-byte blocks, each hashed with its distance from the end of the word.
    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_indices] - 1) // 8
    positions = ranges(starts[long_word_indices] + 8, extra_block_counts, step=8)
    block_hashes = hash_blocks(
        positions, np.repeat(ends[long_word_indices], extra_block_counts) - positions
    )
    hashes[long_word_indices] += np.add.reduceat(
        block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
    )
    return Ragged(
        hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every run of ``width`` consecutive words in each text, in order.

    A text with fewer than ``width`` words produces one zero-padded shingle, or none if it has no words.
    """
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    sizes = words.sizes + pad_sizes

    n_windows = max(len(padded) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + n_windows]
    shingle_counts = np.maximum(sizes - width + 1, 0)
    return Ragged(
        mix64(hashes[ranges(sizes_to_offsets(sizes)[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
