"""Sinks for a consumer's trace_lines and offset_commits tables, which downstream jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.positions import format_position
from logloom.model import GROUP_PARTITION_KEY
from logloom.paths import SharedPath
from logloom.plans import running
from logloom.sinks.tables import BatchTable
from logloom.sources.tables import table_path

_NEXT_ID_FILE = "_next_id"


class _AutoIncrementTable(BatchTable):
    """A table that assigns sequential row IDs in append order, continuing across batches."""

    def draft(self, batch_id: int, rows: DataFrame, folder: SharedPath) -> None:
        first_id = (
            int((self._batch_folder(batch_id - 1) / _NEXT_ID_FILE).read_text())
            if batch_id
            else 0
        )
        numbered_df = self._numbered(rows, first_id)
        super().draft(batch_id, numbered_df, folder)
        row_count = (
            folder.spark.read.schema(numbered_df.schema).parquet(str(folder)).count()
        )
        (folder / _NEXT_ID_FILE).write_text(str(first_id + row_count))

    def _numbered(self, rows: DataFrame, first_id: int) -> DataFrame:
        raise NotImplementedError


class TraceLinesTable(_AutoIncrementTable):
    """Stores one trace line per saved record. Input must include consumer_group; ``order`` is the save order."""

    def __init__(
        self,
        output: SharedPath,
        order: tuple[str, ...] = (*GROUP_PARTITION_KEY, "log_offset"),
    ):
        super().__init__(table_path(output, "trace_lines"))
        self._order = order

    def _numbered(self, rows: DataFrame, first_id: int) -> DataFrame:
        positions_df = rows.select(
            *dict.fromkeys([*self._order, *GROUP_PARTITION_KEY, "log_offset"])
        )
        lines_df = running.number(
            positions_df, [], self._order, "line_id", start=first_id
        )
        return lines_df.select(
            "line_id", "consumer_group", format_position().alias("line_text")
        )


class OffsetCommitsTable(_AutoIncrementTable):
    """Stores commits in ascending order. Input must be unique by consumer group, partition and committed_offset."""

    def __init__(self, output: SharedPath):
        super().__init__(table_path(output, "offset_commits"))

    def _numbered(self, rows: DataFrame, first_id: int) -> DataFrame:
        commit_cols = [*GROUP_PARTITION_KEY, "committed_offset"]
        commits_df = running.number(
            rows.select(*commit_cols), [], commit_cols, "commit_id", start=first_id
        )
        return commits_df.select(
            "commit_id", *commit_cols, F.current_timestamp().alias("commit_ts")
        )
