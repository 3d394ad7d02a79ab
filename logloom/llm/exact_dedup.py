"""Exact deduplication of a stream of document files, with keyed state that never expires.

Texts are duplicates if they are identical after removing ASCII whitespace. Spark's RocksDB state store keeps one
entry per digest: the id and locator (file and row) of the first document with that digest, the *original*.
The entry is a streaming aggregate, so duplicates are combined before the shuffle and no hot key can overload a task.

A digest match is only a candidate. Whenever a document matches an entry, both texts are fetched by their locators and
compared in full. On a hash collision, the document's normalised text is recorded and used to group it.
"""

import string
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import join_results, utf8
from logloom.paths import SharedPath
from logloom.plans.lookup import build_pushdown_filter
from logloom.plans.workspace import stage, staging_scope
from logloom.session import overridden
from logloom.sinks.tables import CHECKPOINT_FOLDER, BatchTable
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.tables import stream_parquet

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition's store preallocates several megabytes of disk, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
_LOCATOR_COLUMNS = ["file", "row_no"]


class ExactDeduplicator:
    """Deduplicates the Parquet files in ``source``, storing its state and the ``verdicts`` table in ``output``.

    Each ``verdicts`` row has the document's doc_id, digest, n_chars and locator, its digest's original_id, and
    ``differing_text``, which is null unless the text differs from the original. Source files must stay in place.
    ``digest`` may be any function of the normalised text: a weak hash adds comparisons but yields the same groups.
    """

    def __init__(
        self,
        source: SharedPath,
        output: SharedPath,
        digest: Callable[[Column], Column] = partial(F.sha2, numBits=256),
    ):
        self._source = source
        self._output = output
        self._digest = digest
        self.verdicts = BatchTable(output / "verdicts")

    def run(self, pace: Pace = DRAIN) -> None:
        """Ingest the files that earlier runs have not processed. A batch interrupted by a crash is safely replayed."""
        new_docs = stream_parquet(
            self._source, self._stored().select("doc_id", "text").schema, pace
        ).select(
            F.col("doc_id").cast("bigint"),
            self._digest(_normalised_text()).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            *_row_locator(),
        )
        # The batch timestamp is the first struct field, so a later batch never replaces an original.
        timestamped_docs = new_docs.withColumn("seen_ts", F.current_timestamp())
        state_entries = timestamped_docs.groupBy("digest").agg(
            F.min(F.struct("seen_ts", "doc_id", *_LOCATOR_COLUMNS)).alias("original")
        )

        with overridden(self._source.spark, _STATE_SETTINGS):
            query = (
                new_docs.unionByName(state_entries, allowMissingColumns=True)
                .writeStream.outputMode("update")
                .foreachBatch(self._judge_batch)
                .option("checkpointLocation", str(self._output / CHECKPOINT_FOLDER))
                .trigger(**pace.trigger())
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def groups(self) -> DataFrame:
        """Return one row per processed document: doc_id, keep_id, group_size, kept and digest.

        Each duplicate group keeps the text with the most characters, breaking ties by smallest id. Null, empty and
        blank texts are all equal. Duplicate rows count once, and a row with a null id forms its own group, with a null
        keep_id. Other source columns are never read. Files without rows produce an empty result.
        """
        group_keys = ["digest", "variant"]
        verdicts = self.verdicts.read().withColumn(
            "variant", F.array_compact(F.array("differing_text"))
        )
        members = verdicts.groupBy("doc_id", *group_keys).agg(
            F.max("n_chars").alias("n_chars")
        )
        members = stage(members.where(F.isnotnull("doc_id")))
        representatives = members.groupBy(*group_keys).agg(
            F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        null_id_docs = verdicts.where(F.isnull("doc_id")).withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        return (
            members.join(stage(representatives), group_keys)
            .unionByName(null_id_docs, allowMissingColumns=True)
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                F.equal_null("doc_id", "keep_id").alias("kept"),
                "digest",
            )
        )

    def _stored(self) -> DataFrame:
        return self._source.spark.read.parquet(str(self._source))

    def _judge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify digest matches and write the results. ``batch_df`` holds documents and their digests' state entries."""
        with staging_scope():
            # Staging runs the state update once, which is required even if the batch's results are already written.
            # The streaming session cannot split skewed joins, so use the caller's session from here on.
            batch_df = stage(batch_df, reader=self._source.spark)
            state_entries = batch_df.where(F.isnotnull("original")).select(
                "digest", "original"
            )
            new_docs = stage(
                batch_df.where(F.isnull("original"))
                .drop("original")
                .join(state_entries, "digest")
            )
            is_candidate = (F.col("file") != F.col("original.file")) | (
                F.col("row_no") != F.col("original.row_no")
            )
            verdicts = new_docs.join(
                self._differing(new_docs.where(is_candidate)), _LOCATOR_COLUMNS, "left"
            )
            self.verdicts.write(
                batch_id,
                verdicts.withColumn("original_id", F.col("original.doc_id")).drop(
                    "original"
                ),
            )

    def _differing(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and normalised text of each candidate that differs from its original."""
        locators = stage(
            candidates.select(*_LOCATOR_COLUMNS)
            .union(candidates.select("original.file", "original.row_no"))
            .distinct()
        )
        source_docs = (
            self._stored()
            .select("text", *_row_locator())
            .where(build_pushdown_filter(locators, "file"))
        )
        flagged_docs = join_results(
            source_docs,
            locators.withColumn("wanted", F.lit(True)),
            list(map(F.col, _LOCATOR_COLUMNS)),
            sparse=True,
        )
        texts = stage(
            flagged_docs.where("wanted").select(
                *_LOCATOR_COLUMNS, _normalised_text().alias("text")
            )
        )
        originals = texts.toDF("original_file", "original_row_no", "original_text")
        return (
            candidates.select(
                *_LOCATOR_COLUMNS,
                *(
                    F.col(f"original.{name}").alias(f"original_{name}")
                    for name in _LOCATOR_COLUMNS
                ),
            )
            .join(texts, _LOCATOR_COLUMNS)
            .join(originals, originals.columns[:2], "left")
            .where(~F.equal_null("text", "original_text"))
            .select(*_LOCATOR_COLUMNS, F.col("text").alias("differing_text"))
        )


def _normalised_text() -> Column:
    text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        string.whitespace,
        utf8().cast("string"),
    )
    return text.cast("binary")


def _row_locator() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_no"),
    ]
