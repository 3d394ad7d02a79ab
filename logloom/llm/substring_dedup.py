"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Duplicate windows are found in three steps:

1. Prune most suffixes before sorting. Short substrings (*probes*) are sampled by content and counted across
   the corpus. A window that contains a unique probe cannot be a duplicate.
2. Partition the remaining suffixes by *minimizer*, the smallest n-gram hash in their window, to co-locate
   identical windows. Adjacent suffixes usually share a minimizer and are shuffled as one *segment* of text.
3. Sort each task's suffixes by bucket-pointer refinement. All but the earliest in each final bucket are duplicates.

Hashes are used only for pruning and partitioning. Windows are compared byte for byte.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays
from logloom.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    ranges,
    find_runs,
    find_true_runs,
)
from logloom.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    select_keyed_texts,
    run_steps,
    unused_column_prefix,
    with_arrow_columns,
)
from logloom.llm.frequencies import Frequencies, map_with_frequencies
from logloom.llm.suffix_array import compute_bucket_pointers
from logloom.plans.sizing import get_parallelism
from logloom.plans.workspace import stage

_PROBE_BYTES = 24
_BYTES_PER_PROBE = 12
_GRAM_BYTES = 16
_MAX_SEGMENT_WINDOWS = 512

_SEGMENTS_PER_TASK = 200_000
_SEGMENTS_PER_SORT = 1_000
# A partition key is hot if it has more than half the average segments per task. These bounds clamp that threshold.
_HOT_SEGMENT_THRESHOLDS = (200, 10_000)

_SEGMENT_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start INT, windows INT, least_gram BIGINT, content BINARY"
_WINDOW_RANGE_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start INT, windows INT"
_POSITION_COLUMNS = (*DOCUMENT_KEY, "start")


def remove_repeated_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by doc_id, then text hash (for different texts with the same id), then byte offset.
    Substrings may overlap, never span documents, and are matched against the original input. Adds
    ``removed_spans``, the maximal removed byte ranges with exclusive ends, and ``kept_bytes``, which is binary
    because a span boundary may split a multibyte character.

    Nothing is removed from null or short texts, or from rows with a null id. Duplicate rows count as one document.
    Other columns are preserved, and empty input returns an empty DataFrame.
    """
    if min_length < _PROBE_BYTES:
        raise ValueError(f"min_length must be at least {_PROBE_BYTES}")
    temp_col = unused_column_prefix(docs)
    duplicates_df = run_steps(
        docs.sparkSession,
        lambda: _find_duplicate_windows(select_keyed_texts(docs), min_length),
    )
    return with_arrow_columns(
        join_results(
            docs, duplicates_df.withColumnRenamed("ranges", temp_col), document_key()
        ),
        partial(_remove_duplicate_spans, min_length=min_length),
        "removed_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept_bytes BINARY",
        F.col("text").cast("binary"),
        F.col(temp_col),
    ).drop(temp_col)


def _find_duplicate_windows(texts: DataFrame, min_length: int) -> DataFrame:
    """Return weighted ranges of window start offsets per document. A window is a duplicate if its weights sum to 1."""
    build_segments = partial(_build_segments, min_length=min_length)
    segments_df = stage(
        map_with_frequencies(
            texts,
            lambda chunk: _select_probes(chunk)[1],
            build_segments,
            _SEGMENT_SCHEMA,
        )
    )

    n_segments = segments_df.count()
    n_tasks = max(
        get_parallelism(texts.sparkSession), math.ceil(n_segments / _SEGMENTS_PER_TASK)
    )
    skew_threshold = int(np.clip(n_segments // (2 * n_tasks), *_HOT_SEGMENT_THRESHOLDS))
    hot_keys_df = stage(
        segments_df.groupBy("least_gram").count().where(F.col("count") > skew_threshold)
    )
    segments_df = join_results(
        segments_df, hot_keys_df, [F.col("least_gram")], sparse=True
    )

    non_skewed_df = (
        segments_df.where(F.isnull("count"))
        .drop("count")
        .repartition(min(n_tasks, n_segments // _SEGMENTS_PER_SORT + 1), "least_gram")
        .sortWithinPartitions("least_gram")
        .mapInArrow(
            partial(_sort_partition, min_length=min_length), _WINDOW_RANGE_SCHEMA
        )
        .withColumn("weight", F.lit(1))
    )
    ranges_df = non_skewed_df.unionByName(
        _split_hot_partitions(segments_df.where(F.isnotnull("count")), min_length)
    )
    return ranges_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "windows", "weight")).alias("ranges")
    )


def _split_hot_partitions(segments_df: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate skewed partitions that are too large for one task by grouping directly on window content.

    Map-side aggregation keeps only the earliest of identical segments and windows before each shuffle. Every
    window is therefore emitted with weight 1, and each first occurrence is cancelled by a row with weight -1.
    """
    offset = F.col("offset")
    earliest_df = (
        segments_df.groupBy("content", "windows")
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select(
            "content",
            "place",
            F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("offset"),
        )
        .groupBy(F.substring("content", offset + 1, min_length))
        .agg(
            F.min(
                F.col("place").withField("start", F.col("place.start") + offset)
            ).alias("place")
        )
        .select("place.*", F.lit(1).alias("windows"), F.lit(-1).alias("weight"))
    )
    return segments_df.select(
        *_POSITION_COLUMNS, "windows", F.lit(1).alias("weight")
    ).unionByName(earliest_df)


def _select_probes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the probes' positions in the concatenated texts, and their hashes.

    Sampling is content-defined, so a byte sequence is selected either at every occurrence or at none.
    """
    blocks = sliding_uint64(b"".join(texts))
    doc_offsets = sizes_to_offsets([len(text) for text in texts])
    positions = np.flatnonzero(
        blocks * GOLDEN_GAMMA < np.uint64(2**64 // _BYTES_PER_PROBE)
    )
    text_ends = np.repeat(
        doc_offsets[1:], np.diff(np.searchsorted(positions, doc_offsets))
    )
    positions = positions[positions + _PROBE_BYTES <= text_ends]
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, _PROBE_BYTES, 8):
        hashes = mix64(hashes + blocks[positions + offset])
    return positions, hashes


def _build_segments(
    docs: pa.Table, frequencies: Frequencies, min_length: int
) -> pa.Table:
    """Split the regions between unique probes into segments whose windows all share a minimizer."""
    texts = docs["text"].to_pylist()
    joined = b"".join(texts)
    doc_offsets = sizes_to_offsets([len(text) for text in texts])
    positions, hashes = _select_probes(texts)
    unique_positions = positions[frequencies.of(hashes) == 1]
    starts = np.sort(np.concatenate([doc_offsets[:-1], unique_positions + 1]))
    ends = np.sort(
        np.concatenate([doc_offsets[1:], unique_positions + _PROBE_BYTES - 1])
    )
    has_window = ends - starts >= min_length
    starts, ends = starts[has_window], ends[has_window]

    regions = b"".join(joined[start:end] for start, end in zip(starts, ends))
    offsets = sizes_to_offsets(ends - starts)
    minimizers = _compute_minimizers(regions, min_length)
    last_windows = offsets[1:] - min_length
    is_split = arrays.changes(minimizers)
    is_split[offsets[:-1]] = is_split[last_windows[:-1] + 1] = True
    splits = np.flatnonzero(is_split)
    splits = ranges(
        splits,
        -(-np.diff(splits, append=len(minimizers)) // _MAX_SEGMENT_WINDOWS),
        step=_MAX_SEGMENT_WINDOWS,
    )

    n_windows, region_indices = (
        np.diff(splits, append=len(minimizers)),
        np.searchsorted(offsets, splits, "right") - 1,
    )
    in_bounds = splits <= last_windows[region_indices]
    splits, n_windows, region_indices = (
        splits[in_bounds],
        n_windows[in_bounds],
        region_indices[in_bounds],
    )
    positions = starts[region_indices] + splits - offsets[region_indices]
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    contents = [
        regions[pos : pos + count + min_length - 1]
        for pos, count in zip(splits.tolist(), n_windows.tolist())
    ]
    return pa.table(
        {
            **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
            "start": (positions - doc_offsets[doc_indices]).astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "least_gram": minimizers[splits].view(np.int64),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _compute_minimizers(data: bytes, min_length: int) -> np.ndarray:
    """Return the smallest n-gram hash in each window of ``data``."""
    blocks = sliding_uint64(data)
    minimizers = (
        mix64(blocks[: 1 - _GRAM_BYTES]) + blocks[8 : 9 - _GRAM_BYTES]
    ) * GOLDEN_GAMMA
    grams_covered = 1
    grams_per_window = min_length - _GRAM_BYTES + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        grams_covered = grams_covered + step
    return minimizers


def _sort_partition(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges, sorting suffixes a few minimizers at a time. A minimizer may span several batches."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        group_starts, _ = find_runs(segments["least_gram"].to_numpy())
        splits = group_starts[arrays.changes(group_starts // _SEGMENTS_PER_SORT)]
        for start, end in zip(splits, splits[1:]):
            yield _find_duplicate_ranges(segments[start:end], min_length)
        pending = [segments[splits[-1] :]]
    for segments in pending:
        yield _find_duplicate_ranges(segments, min_length)


def _find_duplicate_ranges(segments: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the ranges of windows that are not the first occurrence in their bucket."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("least_gram", *_POSITION_COLUMNS)]
    )
    # Identical segments would share every bucket, so only the first occurrence needs suffix sorting.
    content_ids = pc.dictionary_encode(segments["content"]).indices.to_numpy()
    is_earliest = arrays.changes(np.maximum.accumulate(content_ids))
    duplicate_segments, segments = segments.filter(~is_earliest), segments.filter(
        is_earliest
    )

    text = arrays.from_blobs(segments["content"], np.uint8)
    group_ids = np.cumsum(arrays.changes(segments["least_gram"].to_numpy()))
    pointers = compute_bucket_pointers(
        text.values, min_length, np.repeat(group_ids, text.sizes)
    )
    suffixes = ranges(text.offsets[:-1], segments["windows"].to_numpy())
    buckets = pointers[suffixes]
    earliest = np.full(len(pointers), len(pointers))
    np.minimum.at(earliest, buckets, suffixes)
    is_duplicate = np.zeros(len(pointers), bool)
    is_duplicate[suffixes] = earliest[buckets] < suffixes

    starts, ends = find_true_runs(is_duplicate)
    row_indices = np.searchsorted(text.offsets, starts, "right") - 1
    duplicates = pa.record_batch(
        {
            **{name: segments[name].take(row_indices) for name in DOCUMENT_KEY},
            "start": (
                segments["start"].to_numpy()[row_indices]
                + starts
                - text.offsets[row_indices]
            ).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
        }
    )
    return pa.concat_batches(
        [
            duplicates,
            duplicate_segments.select(duplicates.schema.names).cast(duplicates.schema),
        ]
    )


def _remove_duplicate_spans(
    texts: pa.Array, weighted_ranges: pa.ListArray, min_length: int
) -> pa.StructArray:
    flat_ranges = weighted_ranges.flatten()
    counts = pc.list_value_length(weighted_ranges).fill_null(0).to_numpy()
    columns = np.column_stack(
        [flat_ranges.field(name).to_numpy() for name in ("start", "windows", "weight")]
    )
    spans, deduped_texts = [], []
    for text, doc_ranges in zip(
        texts.fill_null(b"").to_pylist(),
        Ragged(columns.astype(np.int64), sizes_to_offsets(counts)),
    ):
        spans.append(_merge_duplicate_spans(*doc_ranges.T, min_length))
        boundaries = [0, *spans[-1].ravel().tolist(), len(text)]
        deduped_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    starts, ends = np.concatenate(spans).T
    removed_spans = pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, spans))),
        arrays.make_struct_array(start=starts, end=ends),
    )
    return arrays.make_struct_array(
        removed_spans=removed_spans, kept_bytes=pa.array(deduped_texts, pa.binary())
    )


def _merge_duplicate_spans(
    starts: np.ndarray, n_windows: np.ndarray, weights: np.ndarray, min_length: int
) -> np.ndarray:
    """Merge one text's duplicate windows into maximal byte ranges, returned as (start, end) rows."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    positions, order = arrays.sort_with_indices(
        np.concatenate([starts, starts + n_windows])
    )
    is_duplicate = (np.cumsum(np.concatenate([weights, -weights])[order])[:-1] > 0) & (
        positions[:-1] < positions[1:]
    )
    starts = positions[:-1][is_duplicate]
    ends = positions[1:][is_duplicate] + min_length - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_span_start], ends[np.roll(is_span_start, -1)]])
