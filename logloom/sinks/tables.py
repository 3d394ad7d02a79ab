"""Parquet tables with atomic, idempotent batch writes.

Each batch is written to a hidden staging folder and then renamed to ``batch=<id>``, so readers never
see a partial batch and rewriting an existing batch is a no-op. Like a streaming checkpoint, this
requires a file system with atomic directory renames.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logloom.paths import SharedPath

# A stream's checkpoint folder, stored next to its tables. If it exists, the stream assigns their batch IDs.
CHECKPOINT_FOLDER = "checkpoint"

_SCHEMA_FILE = "_schema.json"

# No _SUCCESS file is needed because the rename marks the batch as complete.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class BatchTable:
    """An append-only table consisting of the union of all its batches."""

    def __init__(self, folder: SharedPath, partition_by: Sequence[str] = ()):
        self.folder = folder
        self._partition_by = list(partition_by)

    def has(self, batch_id: int) -> bool:
        return self._batch_folder(batch_id).exists()

    def next_batch_id(self) -> int:
        return max(self._batch_ids(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> None:
        write_batch(batch_id, {self: rows})

    def read(self) -> DataFrame:
        return self._load(
            self.folder,
            described_by=self._batch_folder(max(0, self.next_batch_id() - 1)),
        )

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table as it was before ``batch_id``, even on a retry, or None for the first batch."""
        batch_dfs = [
            self.read_batch(required_id)
            for required_id in self._needed_before(batch_id)
        ]
        return reduce(DataFrame.unionByName, batch_dfs) if batch_dfs else None

    def read_batch(self, batch_id: int) -> DataFrame:
        folder = self._batch_folder(batch_id)
        return self._load(folder, described_by=folder)

    def draft(self, batch_id: int, rows: DataFrame, folder: SharedPath) -> None:
        """Write a batch to a staging folder that is not visible to readers."""
        rows.write.options(**_NO_SUCCESS_FILE).partitionBy(self._partition_by).parquet(
            str(folder)
        )
        # An empty partitioned batch has no Parquet files to infer the schema from.
        (folder / _SCHEMA_FILE).write_text(rows.schema.json())

    def publish(self, batch_id: int, staging_path: SharedPath) -> None:
        staging_path.rename_to(self._batch_folder(batch_id))

    def _needed_before(self, batch_id: int) -> Iterable[int]:
        return range(batch_id)

    def _batch_ids(self) -> set[int]:
        return {
            int(name.removeprefix("batch="))
            for name in self.folder.child_names()
            if name.startswith("batch=")
        }

    def _batch_folder(self, batch_id: int) -> SharedPath:
        return self.folder / f"batch={batch_id}"

    def _load(self, folder: SharedPath, described_by: SharedPath) -> DataFrame:
        if not described_by.exists():
            raise FileNotFoundError(f"{described_by} has not been written")
        schema = StructType.fromJson(
            json.loads((described_by / _SCHEMA_FILE).read_text())
        )
        df = (
            folder.spark.read.schema(schema)
            .parquet(str(folder))
            .selectExpr(*(f"`{n}`" for n in schema.names))
        )
        # Partition columns are never null here, but partition paths encode '' and null identically.
        return df.fillna("", self._partition_by) if self._partition_by else df


class SnapshotTable(BatchTable):
    """A table that is fully overwritten by each batch, such as the contents of a buffer.

    Batch IDs are consecutive from 0. Superseded batches are deleted only if this instance wrote them.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self._written_here: set[int] = set()

    def read(self) -> DataFrame:
        return self.before(max(1, self.next_batch_id()))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next batch and return the updated table."""
        self.write(self.next_batch_id(), rows)
        return self.read()

    def superseded(self) -> list[SharedPath]:
        """Return obsolete batch folders from earlier runs, which the storage owner can safely expire."""
        stale_ids = self._batch_ids() - self._needed_with(
            max(0, self.next_batch_id() - 1)
        )
        return [self._batch_folder(batch_id) for batch_id in sorted(stale_ids)]

    def publish(self, batch_id: int, staging_path: SharedPath) -> None:
        super().publish(batch_id, staging_path)
        self._written_here.add(batch_id)
        for stale_id in self._written_here - self._needed_with(batch_id):
            self._batch_folder(stale_id).remove()
        self._written_here &= self._needed_with(batch_id)

    def _needed_with(self, batch_id: int) -> set[int]:
        # The latest batch may still be retried, so retain the batches it depends on.
        return {*self._needed_before(batch_id), *self._needed_before(batch_id + 1)}

    def _needed_before(self, batch_id: int) -> Iterable[int]:
        return [batch_id - 1] if batch_id else []


class UpsertTable(SnapshotTable):
    """A keyed table that upserts each batch without rewriting the whole table.

    ``merge_fn`` reduces any subset of the table to one row per key and must be associative. Compaction
    follows a binary counter: every second batch is merged with the previous one, every fourth with the
    previous three, and so on. After n batches, a row has been rewritten at most log2(n) times and a
    read merges at most log2(n) + 1 folders.
    """

    def __init__(self, folder: SharedPath, merge_fn: Callable[[DataFrame], DataFrame]):
        super().__init__(folder)
        self._merge = merge_fn

    def before(self, batch_id: int) -> DataFrame | None:
        df = self.unmerged_before(batch_id)
        return self._merge(df) if batch_id.bit_count() > 1 else df

    def unmerged_before(self, batch_id: int) -> DataFrame | None:
        """Like ``before``, but skip the merge: keys may repeat, and filters on any column are pushed down."""
        return super().before(batch_id)

    def draft(self, batch_id: int, rows: DataFrame, folder: SharedPath) -> None:
        ids_to_compact = set(self._needed_before(batch_id)) - set(
            self._needed_before(batch_id + 1)
        )
        rows = reduce(
            DataFrame.unionByName, map(self.read_batch, sorted(ids_to_compact)), rows
        )
        super().draft(batch_id, self._merge(rows), folder)

    def _needed_before(self, batch_id: int) -> Iterable[int]:
        while batch_id:
            yield batch_id - 1
            batch_id &= batch_id - 1


def write_batch(batch_id: int, outputs: Mapping[BatchTable, DataFrame]) -> None:
    """Write one batch to several tables, staging them concurrently and then publishing them in the given order.

    Nothing becomes visible unless every staging write succeeds. If publishing is interrupted, a retry
    writes only the tables that are missing the batch.
    """
    staging_paths = {
        table: table.folder / f"_draft-{uuid.uuid4().hex}"
        for table in outputs
        if not table.has(batch_id)
    }
    try:
        with ThreadPoolExecutor(max(1, len(staging_paths))) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(path.spark)(table.draft),
                    batch_id,
                    outputs[table],
                    path,
                )
                for table, path in staging_paths.items()
            ]
        for future in futures:
            future.result()
        for table, path in staging_paths.items():
            table.publish(batch_id, path)
    except Exception:
        for path in staging_paths.values():
            path.remove()
        raise
