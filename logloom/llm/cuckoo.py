"""A vectorised cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

import numpy as np

from logloom.llm.arrays import changes, mix64, ranges, find_runs, sort_with_indices

_SLOTS = 4
_MAX_LOAD = 0.9
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """An insertion found no free slot. The filter has lost entries and must be rebuilt from its keys."""


class CuckooFilter:
    """A multiset of 16-bit fingerprints, each in one of two buckets of four slots; 0 marks a free slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Only inserted keys may be
    deleted, so the caller must confirm membership against an exact table.
    """

    def __init__(self, slots: np.ndarray):
        self._slots = slots

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter that fits ``keys``."""
        num_buckets = 2 ** int(len(keys) / _MAX_LOAD / _SLOTS).bit_length()
        while True:
            cuckoo_filter = cls(np.zeros((num_buckets, _SLOTS), "<u2"))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    @classmethod
    def from_bytes(cls, content: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(content, "<u2").reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert ``keys`` in rounds of one fingerprint per bucket. A full bucket evicts an entry, which is requeued."""
        buckets, pending = self._locate(np.sort(keys))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(pending):
                return
            sorted_buckets, order = sort_with_indices(buckets)
            insert_indices = order[changes(sorted_buckets)]
            is_free = self._slots[buckets[insert_indices]] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS, size=len(insert_indices)),
            )
            targets = buckets[insert_indices], slots
            self._slots[targets], pending[insert_indices] = (
                pending[insert_indices],
                self._slots[targets],
            )
            buckets = self._other(buckets, pending)[pending != 0]
            pending = pending[pending != 0]
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete one entry per key, even when keys share a fingerprint and a bucket."""
        buckets, fingerprints = self._locate(keys)
        for _ in range(2):
            sorted_entries, order = sort_with_indices(buckets << 16 | fingerprints)
            buckets = buckets[order]
            fingerprints = fingerprints[order]
            matches = self._slots[buckets] == fingerprints[:, None]
            delete_mask = matches & (
                matches.cumsum(axis=1)
                == ranges(1, find_runs(sorted_entries)[1])[:, None]
            )
            key_indices, slots = np.nonzero(delete_mask)
            self._slots[buckets[key_indices], slots] = 0
            is_unmatched = ~delete_mask.any(axis=1)
            buckets = self._other(buckets, fingerprints)[is_unmatched]
            fingerprints = fingerprints[is_unmatched]
        if len(fingerprints):
            raise KeyError("a key to delete is not in the filter")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys & (len(self._slots) - 1), np.maximum(
            (keys >> 48).astype(np.uint16), 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self._slots) - 1)
        )
