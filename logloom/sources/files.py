"""Readers for raw file inputs: request bodies and text traces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.paths import SharedPath
from logloom.plans import running
from logloom.plans.workspace import stage
from logloom.sinks.tables import BatchTable
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.tables import stream_parquet

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LEDGER_SCHEMA = "request_path STRING"


def stream_request_files(
    spark: SparkSession, landing_dir: str, ledger_dir: str, pace: Pace = DRAIN
) -> DataFrame:
    """Stream one row per file in ``landing_dir``, with its URI as request_path and its content as record_value.

    Spark's file source skips empty files, so each call records new ones in a ledger table in ``ledger_dir``.
    The ledger is streamed too and must be retained as long as the stream's checkpoint. Empty files that
    arrive while a polling stream is running are only picked up on its next restart.
    """
    ledger = BatchTable(SharedPath(spark, ledger_dir))
    _record_empty_files(landing_dir, ledger)
    empty_files_df = stream_parquet(ledger.folder, _LEDGER_SCHEMA, pace).select(
        "request_path", F.lit(b"").alias("record_value")
    )
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**pace.file_options())
        .load(landing_dir)
    )
    return files_df.select(
        _request_path(), F.col("content").alias("record_value")
    ).unionByName(empty_files_df)


def _record_empty_files(landing_dir: str, ledger: BatchTable) -> None:
    """Add new empty files to the ledger by anti-joining the file listing with its scan. No content is read."""
    spark = ledger.folder.spark
    batch_id = ledger.next_batch_id()
    files_df = spark.read.format("binaryFile").load(landing_dir)
    listing_df = spark.createDataFrame(
        [(uri,) for uri in files_df.inputFiles()], _LEDGER_SCHEMA
    )
    empty_files_df = listing_df.join(
        files_df.select(_request_path()), "request_path", "left_anti"
    )
    if batch_id:
        empty_files_df = empty_files_df.join(ledger.read(), "request_path", "left_anti")
    if not batch_id or not empty_files_df.isEmpty():
        ledger.write(batch_id, empty_files_df)


def _request_path() -> Column:
    return F.input_file_name().alias("request_path")


def read_trace_files(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Read the text traces in ``<trace_dir>/consumer_group=<name>/`` as trace_lines rows.

    line_id is assigned by file name and then line order, even when a file is read in multiple splits.
    """
    lines_df = (
        spark.read.schema("value STRING, consumer_group STRING")
        .text(trace_dir, lineSep="\n")
        .select(
            "consumer_group",
            F.col("value").alias("line_text"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    # The generated IDs depend on how files are split across tasks, so materialise them before sorting.
    numbered_df = running.number(
        stage(lines_df), [], ["file_path", "file_block_start", "place"], "line_id"
    )
    return numbered_df.select("line_id", "consumer_group", "line_text")
