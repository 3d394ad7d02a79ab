"""Topic log sink that assigns record offsets and updates per-partition delivery reports on each write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.model import (
    HEADERS_TYPE,
    PARTITION_KEY,
    POSITION_KEY,
    RECORD_CONTENT_COLUMNS,
)
from logloom.paths import SharedPath
from logloom.plans import running
from logloom.sinks.tables import CHECKPOINT_FOLDER, BatchTable, UpsertTable
from logloom.sources.tables import table_path

_OPTIONAL_COLUMNS = {
    "event_ts": "TIMESTAMP",
    "record_key": "BINARY",
    "headers": HEADERS_TYPE,
}

# Sort key for copied records: their arrival order in the source log. See ``prepare_record_copies``.
SOURCE_ORDER = ("source_arrival_ts", "source_partition", "source_offset")


class TopicLog:
    """The tables ``topic_log.parquet`` and ``deliveries`` in a folder, which other jobs can take as data folder.

    ``deliveries`` has one row per topic and partition: delivered, first_offset and last_offset.
    A log has one writer at a time.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self.records = BatchTable(
            table_path(folder, "topic_log"), partition_by=["topic"]
        )
        self.deliveries = UpsertTable(folder / "deliveries", _sum_deliveries)

    def append(
        self,
        batch_id: int,
        records: DataFrame,
        order_by: Sequence[str],
        *,
        distinct: bool = False,
    ) -> None:
        """Append a batch, continuing each partition's offsets from the previous batch in ``order_by`` order.

        ``records`` must have topic, partition_no and record_value; event_ts, record_key and headers are
        optional. arrival_ts is set on write, and any extra columns are stored as provenance.
        With ``distinct``, rows are deduplicated without an additional shuffle of their payloads.
        """
        if not self.records.has(batch_id):
            missing_cols = {
                name: F.lit(None).cast(dtype)
                for name, dtype in _OPTIONAL_COLUMNS.items()
                if name not in records.columns
            }
            deliveries_df = self.deliveries.before(batch_id)
            counts_df = (
                None
                if deliveries_df is None
                else deliveries_df.withColumnRenamed("delivered", "used")
            )
            log_df = running.number(
                records,
                PARTITION_KEY,
                order_by,
                "log_offset",
                used=counts_df,
                distinct=distinct,
            )
            self.records.write(
                batch_id,
                log_df.withColumns(
                    {**missing_cols, "arrival_ts": F.current_timestamp()}
                ),
            )
        self._report(batch_id)

    def publish(
        self, records: DataFrame, order_by: Sequence[str], *, distinct: bool = False
    ) -> DataFrame:
        """Append ``records`` to the end of the log and return the stored rows with their offsets."""
        if (self._folder / CHECKPOINT_FOLDER).exists():
            raise FileExistsError(f"the log in {self._folder} is written by a stream")
        batch_id = self.records.next_batch_id()
        if batch_id > 0:
            # The previous writer may have stopped after writing its records but before its delivery report.
            self._report(batch_id - 1)
        self.append(batch_id, records, order_by, distinct=distinct)
        return self.records.read_batch(batch_id)

    def _report(self, batch_id: int) -> None:
        reports_df = self.records.read_batch(batch_id).select(
            *PARTITION_KEY,
            F.lit(1).cast("bigint").alias("delivered"),
            F.col("log_offset").alias("first_offset"),
            F.col("log_offset").alias("last_offset"),
        )
        self.deliveries.write(batch_id, reports_df)


def _sum_deliveries(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*PARTITION_KEY).agg(
        F.sum("delivered").alias("delivered"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def prepare_record_copies(
    records: DataFrame, *provenance_cols: str, **overrides: Column
) -> DataFrame:
    """Prepare records for copying to another log, keeping topic, partition and content unless set in ``overrides``.

    Each copy references its source record through source_topic, source_partition, source_offset and source_arrival_ts.
    """
    copied_cols = {
        name: F.col(name) for name in (*PARTITION_KEY, *RECORD_CONTENT_COLUMNS)
    }
    aliases = zip(
        (*POSITION_KEY, "arrival_ts"),
        ("source_topic", "source_partition", "source_offset", "source_arrival_ts"),
    )
    return records.select(
        *(column.alias(name) for name, column in (copied_cols | overrides).items()),
        *(F.col(name).alias(source_name) for name, source_name in aliases),
        *provenance_cols,
    )


def source_position() -> list[Column]:
    """Return a copied record's source partition and offset, aliased as partition_no and log_offset."""
    return [
        F.col("source_partition").alias("partition_no"),
        F.col("source_offset").alias("log_offset"),
    ]
