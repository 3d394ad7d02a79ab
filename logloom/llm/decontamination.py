"""Find short benchmark items inside long documents using size-partitioned MinHash and exact containment.

MinHash finds sets with high Jaccard similarity, but the similarity of an item and a long document is tiny even if
the document quotes it in full. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size so that
containment implies a known similarity. Items with a shingle count in [2**k, 2**(k + 1)) form a partition,
which is queried with the signatures of a document's windows of 2**k shingles.

If a document contains a fraction t of an item, anywhere and in any order, each hash function detects it with
probability at least t / 2. This bound determines the number of hash functions, and every candidate is verified.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    find,
    mix64,
    sizes_to_offsets,
    ranges,
    find_runs,
)
from logloom.llm.frames import join_results, run_steps, utf8
from logloom.llm.shingles import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    hash_shingles,
    hash_words,
)
from logloom.plans import running
from logloom.plans.sizing import measure_decoded_bytes
from logloom.plans.workspace import stage

_MATCH_SCHEMA = "id_hash BIGINT, text_hash BIGINT, item_id BIGINT, containment DOUBLE"
_PRESENCE_BITS = 22


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    *,
    miss_rate: float = 1e-7,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Match each document to the ``items`` (item_id, text) with distinct-shingle containment of at least ``threshold``.

    Shingles are ``shingle_size`` words, split on ASCII whitespace and punctuation, with A-Z lower-cased. The false
    negative rate at the threshold is below ``miss_rate``, and there are no false positives. Items are indexed and
    broadcast in blocks of ``block_bytes``, and each block takes one pass over the documents, which are not shuffled.

    Adds ``item_ids`` (sorted and distinct), ``containment`` (the maximum over matches, or 0) and ``contaminated``.
    Null and wordless texts match nothing. An item shorter than one shingle only matches a document of exactly its words.
    Matching is based on text, so rows with null or duplicate ids are checked too. An item with a null id can match
    but is omitted from ``item_ids``. Other columns pass through, and either input may be empty.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold must lie in (0, 1], and miss_rate in (0, 1)")
    num_hashes = math.ceil(math.log(miss_rate) / math.log(1 - threshold / 2))
    join_keys = [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(utf8()).alias("text_hash"),
    ]
    texts = docs.select(*join_keys, utf8().alias("text"))

    def search_all_blocks() -> DataFrame:
        matches = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
        for block in _iter_item_blocks(
            items.select(F.col("item_id").cast("bigint"), utf8().alias("text")),
            block_bytes,
        ):
            matches = matches.union(
                _search_index(
                    texts, _ItemIndex(block, threshold, shingle_size, num_hashes)
                )
            )
        return matches.groupBy("id_hash", "text_hash").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )

    return join_results(
        docs, run_steps(docs.sparkSession, search_all_blocks), join_keys, sparse=True
    ).withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "containment": F.coalesce("containment", F.lit(0.0)),
            "contaminated": F.isnotnull("containment"),
        }
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield all items as Arrow tables that exceed ``block_bytes`` by at most one item."""
    if measure_decoded_bytes(items) <= block_bytes:
        yield items.toArrow()
        return
    item_bytes = F.octet_length("text") + 24
    keyed_items = items.distinct().withColumn(
        "lot", F.md5(F.to_json(F.struct("item_id", "text")))
    )
    assigned_items = running.with_running_aggregates(
        keyed_items,
        [],
        ["lot"],
        bytes_before=running.total(item_bytes, inclusive=False),
    )
    assigned_items = stage(
        assigned_items.withColumn("block", F.floor(F.col("bytes_before") / block_bytes))
    )
    for (block_id,) in assigned_items.select("block").distinct().collect():
        yield assigned_items.where(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _search_index(texts: DataFrame, index: "_ItemIndex") -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            row_indices, item_ids, containment = broadcast_index.value.search(
                docs["text"].to_pylist()
            )
            keys = docs.drop_columns("text").take(row_indices)
            yield keys.append_column("item_id", item_ids).append_column(
                "containment", pa.array(containment)
            )

    try:
        return stage(texts.mapInArrow(search_batches, _MATCH_SCHEMA))
    finally:
        broadcast_index.unpersist()


class _SizePartition:
    """A sorted lookup table of the MinHash values of the items in one size range."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._values = signatures.ravel()[order]
        self._items = np.tile(item_indices, len(signatures))[order]

    def items_with(
        self, row_indices: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with the items that share its MinHash value, deduplicating values repeated across its windows."""
        is_found, positions = find(self._values, minhashes)
        row_indices, starts = np.divmod(
            np.unique((row_indices * len(self._values) + positions)[is_found]),
            len(self._values),
        )
        counts = np.searchsorted(self._values, self._values[starts], "right") - starts
        return np.repeat(row_indices, counts), self._items[ranges(starts, counts)]


class _ItemIndex:
    def __init__(
        self, items: pa.Table, threshold: float, shingle_size: int, num_hashes: int
    ):
        self._threshold = threshold
        self._width = shingle_size
        self._multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._ids, self._sets = (
            items["item_id"].combine_chunks(),
            self._shingles(items["text"].to_pylist()).as_sets(),
        )

        nonempty_indices = np.flatnonzero(self._sets.sizes)
        signatures = self._signatures(
            self._sets.values, self._sets.offsets[nonempty_indices]
        )
        window_sizes = 2 ** np.log2(self._sets.sizes[nonempty_indices]).astype(np.int64)
        self._partitions = {
            window_size: _SizePartition(
                nonempty_indices[window_sizes == window_size],
                signatures[:, window_sizes == window_size],
            )
            for window_size in np.unique(window_sizes).tolist()
        }
        self._is_present = np.zeros(2**_PRESENCE_BITS, bool)
        self._is_present[_presence_slots(signatures)] = True

    def search(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the text's row index, the item id and the containment score for each match."""
        shingles = self._shingles(texts)
        candidates = np.unique(
            np.concatenate([np.empty(0, np.int64), *self._candidates(shingles)])
        )
        row_indices, item_indices = np.divmod(candidates, len(self._sets))
        containment = np.zeros(len(candidates))
        for start, count in zip(*find_runs(row_indices)):
            candidate_items = item_indices[start : start + count]
            sizes = (
                self._sets.offsets[candidate_items + 1]
                - self._sets.offsets[candidate_items]
            )
            is_contained, _ = find(
                np.sort(shingles[row_indices[start]]),
                self._sets.values[ranges(self._sets.offsets[candidate_items], sizes)],
            )
            containment[start : start + count] = (
                np.add.reduceat(is_contained, sizes_to_offsets(sizes)[:-1]) / sizes
            )
        is_match = containment >= self._threshold
        return (
            row_indices[is_match],
            self._ids.take(item_indices[is_match]),
            containment[is_match],
        )

    def _candidates(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield each partition's (text, item) pairs that share a MinHash value, encoded as one integer per pair."""
        signatures = None
        counts = shingles.sizes
        prev_window_size = 1
        for window_size, partition in self._partitions.items():
            # Each window is a union of the previous partition's windows, so its signature is the minimum of theirs.
            stride = window_size // prev_window_size
            offsets = sizes_to_offsets(counts)[:-1]
            counts = -(-counts // stride)
            prev_window_size = window_size
            starts = ranges(offsets, counts, stride)
            if signatures is None:
                signatures = self._signatures(shingles.values, starts)
            else:
                signatures = np.minimum.reduceat(signatures, starts, axis=1)
            hash_indices, window_indices = np.nonzero(
                self._is_present[_presence_slots(signatures)]
            )
            row_by_window = np.repeat(np.arange(len(counts)), counts)
            row_indices, item_indices = partition.items_with(
                row_by_window[window_indices], signatures[hash_indices, window_indices]
            )
            yield row_indices * len(self._sets) + item_indices

    def _shingles(self, texts: Sequence[bytes]) -> Ragged:
        return hash_shingles(
            hash_words(texts, WHITESPACE_PUNCTUATION_TRANSLATION), self._width
        )

    def _signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures for the ``shingles`` segments beginning at ``starts``, one row per hash function."""
        return np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in self._multipliers
            ]
        )


def _presence_slots(minhashes: np.ndarray) -> np.ndarray:
    """Return indices into the presence filter, which rules out most MinHash values before the lookup."""
    return minhashes.view(np.int64) & (2**_PRESENCE_BITS - 1)
