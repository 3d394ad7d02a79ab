"""NumPy helpers for vectorised text processing within a Spark task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Texts are processed in chunks of about this size, so that temporary arrays fit in the CPU cache.
_CHUNK_BYTES = 2**18
_ROW_BYTES = 256


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored in a flat array: list i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_first_occurrence = changes(sorted_lists.values)
        is_first_occurrence[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_lists.where(is_first_occurrence)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i starts at ``starts[i]`` and has ``sizes[i]`` elements."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(
        0, offsets[-1] * step, step
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative ``keys``, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values is several times faster than argsort, so pack the index into the low bits of each key.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each of ``values`` is in ``sorted_array`` and, if so, the index of its first occurrence."""
    if not len(sorted_array):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return sorted_array[indices] == values, indices


def iter_chunk_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into consecutive cache-sized chunks, without splitting any text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    return (
        slice(start, start + size)
        for start, size in zip(*find_runs(byte_offsets // _CHUNK_BYTES))
    )


def to_blobs(lists: Ragged) -> pa.Array:
    """Pack each list into one binary value, so that Spark can transfer it without per-element processing."""
    offsets = (lists.offsets * lists.values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(lists.values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> Ragged:
    contents = blobs.to_pylist()
    values = np.frombuffer(b"".join(contents), dtype)
    return Ragged(
        values,
        sizes_to_offsets([len(content) for content in contents]) // values.itemsize,
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
