"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, benchmark decontamination and tokenization.

Every stage is a function of (spark, docs, data_dir). All but the last preserve the input columns.
The first stage drops null and empty texts, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.byte_bpe import ByteBpe
from logloom.llm.decontamination import find_benchmark_items
from logloom.llm.frames import utf8
from logloom.llm.jaccard_join import group_similar
from logloom.llm.jobs import RANK_FILE, read_corpus_table, vocabulary_file
from logloom.llm.line_dedup import LineIndex
from logloom.llm.quality import score_quality, train_quality_model
from logloom.plans.workspace import resolve_output_folder, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on these documents, and drop those that it rejects."""
    return _restore_columns(
        docs,
        score_quality(
            _alias_passthrough_columns(docs), train_quality_model(docs)
        ).where("keep"),
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping each line in only one of them.

    n_chars is recomputed. A document is dropped only if removing lines leaves it empty or whitespace-only.
    """
    index = LineIndex(resolve_output_folder(spark, None))
    index.insert(docs)
    is_changed = F.col("n_dropped") > 0
    remaining_df = index.drop_common_lines(_alias_passthrough_columns(docs)).where(
        ~is_changed | F.col("kept_text").rlike(r"\S")
    )
    deduped_df = _restore_columns(
        docs,
        remaining_df.withColumn(
            "text", F.when(is_changed, F.col("kept_text")).otherwise(F.col("text"))
        ),
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with a null id and duplicates of a kept row are retained."""
    return _restore_columns(
        docs,
        group_similar(_alias_passthrough_columns(docs)).where(
            F.equal_null("doc_id", "component_id")
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = find_benchmark_items(
        _alias_passthrough_columns(docs),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return _restore_columns(docs, flagged_df.where(~F.col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents, adding or replacing token_ids, n_tokens and round_trips (whether the ids decode to the text)."""
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == utf8(),
    }
    docs = docs.drop(*token_columns)
    encoded_df = ByteBpe(spark, vocabulary_file(RANK_FILE)).round_trip(
        _alias_passthrough_columns(docs)
    )
    return _restore_columns(docs, encoded_df.withColumns(token_columns), *token_columns)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage writes a Parquet table, which the next one reads."""
    docs = read_corpus_table(spark, sf_dir)
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except doc_id and text to avoid collisions with an operator's output columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(
    docs: DataFrame, result_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project ``result_df`` to the columns of ``docs`` under their original names, plus ``extra_columns``."""
    return result_df.select(
        *_alias_passthrough_columns(docs).columns, *extra_columns
    ).toDF(*docs.columns, *extra_columns)
