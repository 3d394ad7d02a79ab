"""Sink for the append-only schema catalogue."""

from pyspark.sql import DataFrame

from logloom.paths import SharedPath
from logloom.sinks.tables import BatchTable
from logloom.sources.tables import table_path


class Catalogue:
    """A single run's view of ``schema_versions.parquet`` in an output folder, layered over a base catalogue.

    ``known`` contains the schema versions from both. ``run_no`` is the number of earlier runs that wrote to the table.
    """

    def __init__(self, output: SharedPath, base_df: DataFrame):
        self._table = BatchTable(table_path(output, "schema_versions"))
        self.run_no = self._table.next_batch_id()
        stored_df = self._table.before(self.run_no)
        self._unstored = (
            base_df
            if stored_df is None
            else base_df.join(stored_df, ["subject", "version_no"], "left_anti")
        )
        self.known = (
            base_df if stored_df is None else stored_df.unionByName(self._unstored)
        )

    def add(self, new_versions_df: DataFrame) -> None:
        """Finish the run by appending the new versions and any base versions missing from the table."""
        self._table.write(
            self.run_no,
            self._unstored.union(new_versions_df.select(*self._unstored.columns)),
        )
