"""Jobs that run the operators on the tables in a data directory. Each job takes ``(spark, data_dir)``.

Results contain digests instead of texts and token ids, so runs can be compared cheaply.
"""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.byte_bpe import ByteBpe
from logloom.llm.decontamination import find_benchmark_items
from logloom.llm.exact_dedup import ExactDeduplicator
from logloom.llm.frames import utf8
from logloom.llm.html_extraction import extract_main_text, train_extractor
from logloom.llm.jaccard_join import group_similar
from logloom.llm.line_dedup import LineIndex
from logloom.llm.quality import score_quality, train_quality_model
from logloom.llm.substring_dedup import remove_repeated_substrings
from logloom.llm.token_counts import count_tokens
from logloom.paths import SharedPath
from logloom.plans.workspace import resolve_output_folder
from logloom.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(str(table_path(SharedPath(spark, data_dir), name)))


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def result_sql(job_name: str) -> str:
    """Return the DuckDB query for a job's expected result. Only jobs expressible in SQL have one."""
    return (resources.files(__package__) / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def extract_pages(
    spark: SparkSession, data_dir: str, labelled_pages: DataFrame
) -> DataFrame:
    """Train the extractor on ``labelled_pages`` and extract the main text of every row in the ``pages`` table."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), train_extractor(labelled_pages)
    )
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents, then score them and flag which to keep."""
    docs = read_corpus_table(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for contamination against the ``benchmark`` table and list the matching item ids."""
    results = find_benchmark_items(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return results.select("doc_id", "contaminated", "containment", "item_ids")


def dedup_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates and select one per group. Reruns with the same ``output_dir`` read only new files."""
    source = table_path(SharedPath(spark, data_dir), "documents")
    deduplicator = ExactDeduplicator(source, resolve_output_folder(spark, output_dir))
    deduplicator.run()
    return deduplicator.groups().withColumnRenamed("digest", "text_sha256")


def dedup_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the documents into the line index in ``output_dir``, drop common lines and report per-document counts."""
    docs = read_corpus_table(spark, data_dir)
    index = LineIndex(resolve_output_folder(spark, output_dir))
    index.insert(docs)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return index.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document. Matching digests of the text and decoded bytes confirm the round trip."""
    bpe = ByteBpe(spark, vocabulary_file(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    *,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in every document and flag those exceeding a context length of ``limit`` tokens."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir),
        vocabulary_file(TOKENIZER_FILE, tokenizer_dir),
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(utf8()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and report per-document removal counts."""
    n_bytes = F.octet_length(utf8()).cast("bigint")
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return group_similar(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )
