"""Cross-document line deduplication, backed by an incremental index that supports upserts and deletes.

A line's *key* is the line with surrounding ASCII whitespace stripped and A-Z lowercased. The index stores
keys as 128-bit hashes in three tables:

- ``references``: a change log of which documents contain which keys, as +1 and -1 deltas.
- ``counts``: the exact document count per key, and its ``keeper``, the largest doc_id, which retains the line.
- ``filters``: one cuckoo filter per shard, containing the keys that are currently common.

The filters rule out most lines map-side, and the rest are checked against the counts. The counts track when a key
crosses the threshold, so a filter never receives a duplicate insert or a delete for a missing key. The index never
modifies texts, so deleting documents restores exactly the lines that those documents had made common.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.expressions import bind_once
from logloom.llm.arrays import find_runs, sort_with_indices
from logloom.llm.cuckoo import CuckooFilter, FilterFullError
from logloom.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    select_keyed_texts,
    prepare_workers,
    run_steps,
    unused_column_prefix,
)
from logloom.paths import SharedPath
from logloom.plans.lookup import lookup_join
from logloom.plans.sizing import MAX_BROADCAST_BYTES, get_int_setting
from logloom.sinks.tables import BatchTable, SnapshotTable, UpsertTable

_KEY_COLUMNS = ["shard_hash", "slot_hash"]
_LINE_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, line_no INT, shard_hash BIGINT, slot_hash BIGINT"
)


class LineIndex:
    """Line frequency index stored in ``folder``.

    A key is common if it has at least ``min_chars`` characters and appears in at least ``min_docs`` documents.

    Each shard's keys must fit in one task's memory, at 16 bytes per key. The index supports one writer at a time and
    must always be opened with the same parameters. An interrupted update is completed by the next one.
    """

    def __init__(
        self,
        folder: SharedPath,
        min_chars: int = 20,
        min_docs: int = 3,
        shards: int = 1_024,
    ):
        self._spark = folder.spark
        self._min_chars = min_chars
        self._min_docs = min_docs
        self._shards = shards
        self.references = BatchTable(folder / "references")
        self.counts = UpsertTable(folder / "counts", _latest_counts)
        self.filters = SnapshotTable(folder / "filters")

        params = f"{min_chars=} {min_docs=} {shards=}"
        params_file = folder / "parameters.txt"
        if not params_file.exists():
            params_file.write_text(params)
        if params_file.read_text() != params:
            raise ValueError(
                f"the index in {folder} was built with {params_file.read_text()}"
            )
        prepare_workers(self._spark)

    def insert(self, docs: DataFrame) -> None:
        """Upsert ``docs`` into the index, replacing the lines of any document that is already indexed."""
        self._replace(
            docs, self._lines(docs).select(*_KEY_COLUMNS, "doc_id").distinct()
        )

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by doc_id. No text column is required, and unknown ids are ignored."""
        self._replace(
            docs,
            self._spark.createDataFrame([], _LINE_SCHEMA).select(
                *_KEY_COLUMNS, "doc_id"
            ),
        )

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Add ``kept_text``: the text with common lines removed, except where the document is the key's ``keeper``.

        Also adds ``n_lines`` (the original line count) and ``n_dropped``. Lines are split on \\n, and a null or empty
        text counts as one empty line. Duplicate lines or rows count once and are kept or dropped together. No lines
        are dropped from rows with a null id. Other columns are preserved, and empty input returns an empty DataFrame.
        """
        temp_col = unused_column_prefix(docs)
        dropped_df = run_steps(
            self._spark, lambda: self._common_lines(docs)
        ).withColumnRenamed("line_nos", temp_col)
        line_nos = F.coalesce(temp_col, F.array())
        lines = F.split(F.coalesce("text", F.lit("")), "\n")

        def filter_lines(lines: Column) -> Column:
            return F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos),
                lambda i: lines[i],
            )

        result_cols = {
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.size(line_nos).cast("bigint"),
            "kept_text": F.array_join(bind_once(lines, filter_lines), "\n"),
        }
        return (
            join_results(docs, dropped_df, document_key())
            .withColumns(result_cols)
            .drop(temp_col)
        )

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        hash_lines = partial(
            _hash_lines, min_chars=self._min_chars, shards=self._shards, filters=filters
        )
        return select_keyed_texts(docs).mapInArrow(hash_lines, _LINE_SCHEMA)

    def _common_lines(self, docs: DataFrame) -> DataFrame:
        self._complete()
        common_keys_df = (
            self.counts.read()
            .where(F.col("n_docs") >= self._min_docs)
            .select(*_KEY_COLUMNS, "keeper")
        )
        return (
            lookup_join(
                self._lines(docs, self._broadcast_filters()),
                common_keys_df,
                _KEY_COLUMNS,
                spread_by="doc_id",
            )
            .where(F.col("doc_id") != F.col("keeper"))
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("line_no").alias("line_nos"))
        )

    def _broadcast_filters(self) -> Broadcast:
        """Broadcast as many shard filters as fit the broadcast limit. Lines in other shards are not prefiltered."""
        filters_df = self.filters.read()
        sizes = dict(filters_df.select("shard", F.octet_length("filter")).collect())
        cumulative_bytes = np.cumsum(
            [sizes.get(shard, 0) for shard in range(self._shards)]
        )
        shard_limit = int(
            np.searchsorted(
                cumulative_bytes,
                get_int_setting(self._spark, MAX_BROADCAST_BYTES),
                "right",
            )
        )
        rows = filters_df.where(F.col("shard") < shard_limit).collect()
        defaults = dict.fromkeys(
            range(shard_limit), CuckooFilter.of(np.empty(0, np.int64))
        )
        return self._spark.sparkContext.broadcast(
            defaults | {shard: CuckooFilter.from_bytes(f) for shard, f in rows}
        )

    def _replace(self, docs: DataFrame, references: DataFrame) -> None:
        """Replace all existing references for the doc_ids in ``docs`` with ``references``."""
        self._complete()
        version = self.references.next_batch_id()
        changes_df = references.withColumn("change", F.lit(1).cast("bigint"))
        if version:
            existing_df = self.references.read().join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
            changes_df = _sum_net_changes(
                changes_df.unionByName(
                    existing_df.withColumn("change", -F.col("change"))
                )
            )
        self.references.write(version, changes_df)
        self._complete()

    def _complete(self) -> None:
        """Update the counts and filters to reflect the latest batch of references."""
        version = self.references.next_batch_id() - 1
        if version < 0 or self.filters.has(version):
            return
        self.counts.write(version, self._changed_counts(version))
        self.filters.write(version, self._changed_filters(version))

    def _changed_counts(self, version: int) -> DataFrame:
        """Recompute the document counts before and after a batch, for the keys it affects."""
        changes_df = self.references.read_batch(version)
        membership_df = changes_df.withColumnRenamed("change", "now").withColumn(
            "before", F.lit(0)
        )
        if version:
            history_df = self.references.read().join(
                changes_df.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
            )
            membership_df = (
                history_df.withColumn("latest", F.lit(0))
                .unionByName(
                    changes_df.withColumns(
                        {"latest": F.col("change"), "change": F.lit(0)}
                    )
                )
                .groupBy(*_KEY_COLUMNS, "doc_id")
                .agg(
                    F.sum("change").alias("now"),
                    F.sum(F.col("change") - F.col("latest")).alias("before"),
                )
            )
        return membership_df.groupBy(*_KEY_COLUMNS).agg(
            F.lit(version).alias("version"),
            F.sum("now").alias("n_docs"),
            F.sum("before").alias("n_docs_before"),
            F.max(F.when(F.col("now") > 0, F.col("doc_id"))).alias("keeper"),
        )

    def _changed_filters(self, version: int) -> DataFrame:
        is_common = F.col("n_docs") >= self._min_docs
        was_common = F.when(
            F.col("version") == version, F.col("n_docs_before") >= self._min_docs
        ).otherwise(is_common)
        keys_df = self.counts.read().where(is_common | was_common)
        keys_df = keys_df.select(
            F.pmod("shard_hash", F.lit(self._shards)).cast("int").alias("shard"),
            "slot_hash",
            is_common.alias("is_common"),
            was_common.alias("was_common"),
        )
        schema = "shard INT, filter BINARY"
        previous_df = (
            self.filters.before(version)
            if version
            else self._spark.createDataFrame([], schema).limit(0)
        )
        return (
            keys_df.groupBy("shard")
            .cogroup(previous_df.groupBy("shard"))
            .applyInArrow(_update_filter, schema)
        )


def _sum_net_changes(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*_KEY_COLUMNS, "doc_id")
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )


def _latest_counts(counts: DataFrame) -> DataFrame:
    latest_cols = (
        F.max_by(name, "version").alias(name)
        for name in counts.columns
        if name not in _KEY_COLUMNS
    )
    return counts.groupBy(*_KEY_COLUMNS).agg(*latest_cols)


def _update_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, before: pa.Table
) -> pa.Table:
    """Delete keys that are no longer common and insert newly common ones. Rebuild the filter if it is full."""
    hashes, is_common, was_common = (
        keys[name].to_numpy() for name in ("slot_hash", "is_common", "was_common")
    )
    if len(before):
        cuckoo = CuckooFilter.from_bytes(before["filter"][0].as_py())
        cuckoo.delete(hashes[was_common & ~is_common])
        try:
            cuckoo.insert(hashes[is_common & ~was_common])
        except FilterFullError:
            cuckoo = CuckooFilter.of(hashes[is_common])
    else:
        cuckoo = CuckooFilter.of(hashes[is_common])
    return pa.table({"shard": pa.array(shard), "filter": pa.array([cuckoo.to_bytes()])})


def _hash_lines(
    batches: Iterator[pa.RecordBatch],
    min_chars: int,
    shards: int,
    filters: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Hash each line whose key has at least ``min_chars`` characters, skipping any that ``filters`` rule out."""
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        keys = [line.strip().lower() for line in lines.flatten().to_pylist()]
        # A UTF-8 character is at most four bytes, so long keys can skip decoding.
        is_long = [
            len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
            for key in keys
        ]
        line_indices = np.flatnonzero(is_long)
        hashes = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(keys[i]) for i in line_indices), "<i8"
        ).reshape(-1, 2)
        if filters is not None:
            is_candidate = _may_be_common(
                hashes[:, 0] % shards, hashes[:, 1], filters.value
            )
            line_indices, hashes = line_indices[is_candidate], hashes[is_candidate]
        doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY},
                "line_no": (
                    line_indices - lines.offsets.to_numpy()[doc_indices]
                ).astype(np.int32),
                **dict(zip(_KEY_COLUMNS, hashes.T)),
            }
        )


def _may_be_common(
    shards: np.ndarray, hashes: np.ndarray, filters: Mapping[int, CuckooFilter]
) -> np.ndarray:
    is_candidate = np.ones(len(hashes), bool)
    shards, order = sort_with_indices(shards)
    for start, size in zip(*find_runs(shards)):
        if shards[start] in filters:
            row_indices = order[start : start + size]
            is_candidate[row_indices] = filters[shards[start]].contains(
                hashes[row_indices]
            )
    return is_candidate
