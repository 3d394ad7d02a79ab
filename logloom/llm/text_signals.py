"""Text features for the quality classifier: statistics for the heuristics and hashed features for the scorer."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from logloom.llm.arrays import Ragged, find, mix64, sizes_to_offsets
from logloom.llm.shingles import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    hash_shingles,
    hash_words,
)

NUM_FEATURES = 2**11

# The most common function words (stop words) in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that for it as was with be by on not are this at from or an have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par plus pas au sur
    el y los del se las por con no una su para es al lo como
"""
_FUNCTION_WORD_HASHES = np.sort(hash_words([_FUNCTION_WORDS.encode()]).values)

# Character classes by byte. Non-ASCII bytes count as lowercase letters, and any unlisted byte as a symbol.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "outcry": b"!?",
    "punctuation": b",;:'\"()-",
    "symbol": bytes(range(256)),
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(i for i, members in enumerate(_CHAR_CLASSES.values()) if b in members)
    for b in range(256)
)

# Smoothing terms added to the ratio denominators so that very short texts do not produce extreme values.
_IMAGINED_BYTES, _IMAGINED_WORDS = 40, 8
_BIN_EDGES = np.array(
    [0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)


class TextSignals:
    """Quality signals for a batch of complete texts. Every array has one entry or row per text."""

    def __init__(self, texts: Sequence[bytes]):
        char_classes = np.frombuffer(
            b"".join(texts).translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        self._kinds = Ragged(char_classes, sizes_to_offsets(list(map(len, texts))))
        self._words = hash_words(texts, WHITESPACE_PUNCTUATION_TRANSLATION)
        self.n_words = self._words.sizes

    @cached_property
    def shares(self) -> dict[str, np.ndarray]:
        """Smoothed ratios of each character class per byte, and of function words and repetitions per word."""
        words = self._words
        trigrams = hash_shingles(self._words, 3)
        is_repeat = np.append(False, words.values[1:] == words.values[:-1])
        is_repeat[words.offsets[:-1][words.sizes > 0]] = False
        word_counts = {
            "function_word": words.where(
                find(_FUNCTION_WORD_HASHES, words.values)[0]
            ).sizes,
            "echoed_word": words.where(is_repeat).sizes,
            "repeated_phrase": trigrams.sizes - trigrams.as_sets().sizes,
        }
        byte_counts = (
            self._shapes.reshape(len(words), -1, len(_CHAR_CLASSES)).sum(axis=1).T
        )
        return {
            **{
                name: count / (self._kinds.sizes + _IMAGINED_BYTES)
                for name, count in zip(_CHAR_CLASSES, byte_counts)
            },
            **{
                name: count / (self.n_words + _IMAGINED_WORDS)
                for name, count in word_counts.items()
            },
        }

    def features(self) -> np.ndarray:
        """Hash words, character-class trigrams and binned ratios into ``NUM_FEATURES`` columns."""
        num_rows = len(self.n_words)
        flat_indices = self._words.owners() * NUM_FEATURES + (
            self._words.values.view(np.int64) & (NUM_FEATURES - 1)
        )
        counts = np.bincount(flat_indices, minlength=num_rows * NUM_FEATURES).reshape(
            num_rows, NUM_FEATURES
        )
        features = np.sqrt(
            counts / (self.n_words + _IMAGINED_WORDS)[:, None], dtype=np.float32
        )

        trigram_features = np.sqrt(
            self._shapes / (self._kinds.sizes + _IMAGINED_BYTES)[:, None]
        )
        dense_features = np.hstack(
            [
                trigram_features,
                *((ratio[:, None] >= _BIN_EDGES) / 4 for ratio in self.shares.values()),
            ]
        )
        columns = mix64(
            np.arange(1, dense_features.shape[1] + 1, dtype=np.uint64)
        ).view(np.int64) & (NUM_FEATURES - 1)
        np.add.at(
            features.ravel(),
            np.add.outer(np.arange(num_rows) * NUM_FEATURES, columns),
            dense_features.astype(np.float32),
        )
        return features

    @cached_property
    def _shapes(self) -> np.ndarray:
        """Character-class trigram counts for each text, left-padded with whitespace."""
        base = len(_CHAR_CLASSES)
        padding = np.full(2, _CHAR_CLASS_BY_BYTE[ord(" ")], np.int16)
        padded = (
            np.concatenate([padding, char_classes]) for char_classes in self._kinds
        )
        return np.stack(
            [
                np.bincount((x[:-2] * base + x[1:-1]) * base + x[2:], minlength=base**3)
                for x in padded
            ]
        )
