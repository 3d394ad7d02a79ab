"""Helpers for managing test data folders and comparing results."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.plans import sizing
from logloom.sources.tables import SCHEMAS

# Treat every input as large: windows are split into slices, and lookup joins are salted instead of broadcast.
LARGE_PLAN_SETTINGS = {
    sizing.SMALL_INPUT_BYTES: "-1",
    sizing.MAX_BROADCAST_BYTES: "-1",
    sizing.MIN_SLICE_ROWS: "1",
}


class DataFolder:
    """A folder of Parquet input tables. ``data[name]`` returns a table's rows as dictionaries."""

    def __init__(self, path):
        self.path = str(path)

    def __getitem__(self, name):
        return pq.read_table(self._table(name)).to_pylist()

    def add(self, name, rows):
        """Append ``rows`` as a part file with a later mtime than the previous ones. Missing columns are null."""
        table_dir = self._table(name)
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        part_path = table_dir / f"part-{part_index:03}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            ),
            part_path,
        )
        os.utime(part_path, (1_700_000_000 + part_index,) * 2)
        return self

    def sql(self, query):
        with duckdb.connect() as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                path = self._table(name)
                if path.exists():
                    conn.read_parquet(
                        str(path / "*.parquet" if path.is_dir() else path)
                    ).create_view(name)
            return conn.sql(query).to_arrow_table().to_pylist()

    def _table(self, name):
        return Path(self.path) / f"{name}.parquet"


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring order. Floats are compared with a tolerance."""

    def get_row_key(row):
        return tuple(
            sorted(
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            )
        )

    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus and {len(missing)} missing of {len(expected)} rows\n"
        f"surplus: {str(sorted(unexpected, key=repr)[:2])[:900]}\nmissing: {str(sorted(missing, key=repr)[:2])[:900]}"
    )
    expected_by_key = {get_row_key(row): row for row in expected}
    for row in actual:
        expected_row = expected_by_key[get_row_key(row)]
        assert row.keys() == expected_row.keys()
        for name, value in row.items():
            if isinstance(value, float) and not (
                math.isnan(value) and math.isnan(expected_row[name])
            ):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), f"{name}: {row} != {expected_row}"
