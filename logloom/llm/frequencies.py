"""Compute the corpus-wide frequency of each document's fingerprints.

Aggregating one row per fingerprint and joining it back would shuffle several times the corpus size. Instead:

1. Documents are sharded by id and text, which avoids skew from both duplicate texts and duplicate ids.
   Each shard pre-aggregates its fingerprints, so even one found in a third of the corpus is emitted once per shard.
2. The partial counts are shuffled by hash range and summed, at six bytes each in one array per shard and range.
   Beyond about a terabyte of text those arrays get short, and the cost approaches that of one row per count.
3. Each range returns to each shard only the fingerprints that occur more than once.

Shard assignment depends only on row content, so a retried task produces and expects the same data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    Ragged,
    changes,
    iter_chunk_slices,
    find,
    from_blobs,
    find_runs,
    sort_with_indices,
    to_blobs,
)
from logloom.llm.frames import DOCUMENT_KEY
from logloom.plans.sizing import measure_decoded_bytes

_SHARD_BYTES = 12 * 2**20
# Above this many shards, each task processes several sequentially.
_MAX_TASKS = 100_000
_MESSAGE_SCHEMA = "shard INT, hash_range INT, fingerprints BINARY, counts BINARY"


@dataclass(frozen=True)
class Frequencies:
    """The corpus-wide counts of one shard's fingerprints.

    A fingerprint has the same count in every shard, and a count of 1 guarantees that it is unique.
    About 1 in 2,000 fingerprints collides with another on its counter key and is overcounted.
    """

    hash_ranges: int
    repeated: np.ndarray
    counts: np.ndarray

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        is_repeated, positions = find(
            self.repeated, _counter_keys(fingerprints, self.hash_ranges)
        )
        counts = np.ones(len(fingerprints), np.uint32)
        counts[is_repeated] = self.counts[positions[is_repeated]]
        return counts


def map_with_frequencies(
    texts: DataFrame,
    compute_fingerprints: Callable[[Sequence[bytes]], np.ndarray],
    process_chunk: Callable[[pa.Table, Frequencies], pa.Table],
    schema: str,
) -> DataFrame:
    """Count 64-bit fingerprints in ``select_keyed_texts`` output, then pass each chunk and the counts to ``process_chunk``."""
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(measure_decoded_bytes(texts) / _SHARD_BYTES),
    )

    def count_in_shard(docs: pa.Table) -> pa.Table:
        fingerprint_chunks = (
            compute_fingerprints(chunk["text"].to_pylist())
            for chunk in _iter_distinct_chunks(docs)
        )
        counter_keys = np.concatenate(
            [
                _counter_keys(fingerprints, num_shards)
                for fingerprints in fingerprint_chunks
            ]
        )
        counter_keys.sort()
        starts, counts = find_runs(counter_keys)
        counter_keys = counter_keys[starts]
        offsets = np.append(find_runs(counter_keys >> 32)[0], len(counter_keys))
        return pa.table(
            {
                "shard": pa.repeat(docs["shard"][0], len(offsets) - 1),
                "hash_range": (counter_keys[offsets[:-1]] >> 32).astype(np.int32),
                "fingerprints": to_blobs(
                    Ragged(counter_keys.astype(np.uint32), offsets)
                ),
                "counts": to_blobs(
                    Ragged(_saturating_cast(counts, np.uint16), offsets)
                ),
            }
        )

    def process_shard(docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("hash_range")
        low_bits = from_blobs(global_counts["fingerprints"], np.uint32)
        high_bits = np.repeat(
            global_counts["hash_range"].to_numpy().astype(np.uint64), low_bits.sizes
        )
        frequencies = Frequencies(
            num_shards,
            high_bits << 32 | low_bits.values,
            from_blobs(global_counts["counts"], np.uint32).values,
        )
        return pa.concat_tables(
            process_chunk(chunk, frequencies) for chunk in _iter_distinct_chunks(docs)
        )

    def repartition_and_group(df: DataFrame, column: str):
        return df.repartitionById(min(num_shards, _MAX_TASKS), column).groupBy(column)

    sharded_texts = texts.withColumn(
        "shard", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_shards)).cast("int")
    )
    partial_counts = repartition_and_group(sharded_texts, "shard").applyInArrow(
        count_in_shard, _MESSAGE_SCHEMA
    )
    global_counts = repartition_and_group(partial_counts, "hash_range").applyInArrow(
        _sum_hash_range_counts, _MESSAGE_SCHEMA
    )
    # New expression ids let the analyzer disambiguate the two uses of the shards; they still share one shuffle.
    aliased_texts = sharded_texts.toDF(*sharded_texts.columns)
    return (
        repartition_and_group(aliased_texts, "shard")
        .cogroup(repartition_and_group(global_counts, "shard"))
        .applyInArrow(process_shard, schema)
    )


def _counter_keys(fingerprints: np.ndarray, num_hash_ranges: int) -> np.ndarray:
    """Build keys with the hash range in the upper 32 bits and the fingerprint's low bits in the lower 32."""
    return ((fingerprints >> 32) * np.uint64(num_hash_ranges) >> 32 << 32) | (
        fingerprints & np.uint64(2**32 - 1)
    )


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)


def _sum_hash_range_counts(messages: pa.Table) -> pa.Table:
    fingerprints = from_blobs(messages["fingerprints"], np.uint32)
    sorted_fingerprints, order = sort_with_indices(fingerprints.values)
    starts, run_lengths = find_runs(sorted_fingerprints)
    sums = np.add.reduceat(
        from_blobs(messages["counts"], np.uint16).values[order], starts, dtype=np.int64
    )
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(_saturating_cast(sums, np.uint32), run_lengths)
    return pa.table(
        {
            "shard": messages["shard"],
            "hash_range": messages["hash_range"],
            "fingerprints": to_blobs(fingerprints.where(totals > 1)),
            "counts": to_blobs(Ragged(totals, fingerprints.offsets).where(totals > 1)),
        }
    )


def _iter_distinct_chunks(docs: pa.Table) -> Iterator[pa.Table]:
    """Iterate over a shard's documents in chunks, sorted and deduplicated by document key."""
    ids, hashes = (docs[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((hashes, ids))
    docs = docs.take(order[changes(ids[order]) | changes(hashes[order])])
    return (docs[chunk_slice] for chunk_slice in iter_chunk_slices(docs["text"]))
