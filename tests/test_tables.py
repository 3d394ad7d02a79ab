"""Tests for the batch, snapshot and upsert tables, and the topic log built on them."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.paths import SharedPath
from logloom.sinks.tables import BatchTable, SnapshotTable, UpsertTable, write_batch
from logloom.sinks.topic_log import TopicLog


@pytest.fixture
def folder(spark, output):
    return SharedPath(spark, output)


def ids(df):
    return sorted(row.id for row in df.collect())


def list_file_names(folder):
    return sorted(path.name for path in Path(str(folder)).iterdir())


def test_write_skips_already_committed_batch(spark, folder):
    table = BatchTable(folder)
    table.write(0, spark.range(2))
    table.write(0, spark.range(100))
    table.write(1, spark.range(5, 6))
    assert (
        ids(BatchTable(folder).read())
        == ids(spark.read.parquet(str(folder)))
        == [0, 1, 5]
    )


def test_partition_values_and_empty_batches_preserve_data_types(spark, folder):
    table = BatchTable(folder, partition_by=["topic"])
    df = spark.createDataFrame(
        [("007", 1), ("", 2), ("a/b", 3)], "topic STRING, id INT"
    )
    table.write(0, df.limit(0))
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()
    table.write(1, df)
    assert sorted(table.read().collect()) == sorted(df.collect())


def test_write_batch_commits_nothing_if_any_table_write_fails(spark, folder):
    healthy = BatchTable(folder / "sound")
    failing = BatchTable(folder / "failing")
    with pytest.raises(PySparkException):
        write_batch(
            0,
            {
                healthy: spark.range(3),
                failing: spark.range(3).where(F.raise_error("broken").isNull()),
            },
        )
    assert list_file_names(healthy.folder) == [] and not failing.has(0)
    with pytest.raises(FileNotFoundError):
        healthy.read()


def test_snapshot_cleanup_deletes_only_current_run_batches_not_needed_for_retry(
    spark, folder
):
    SnapshotTable(folder).write(0, spark.range(1))
    table = SnapshotTable(folder)
    for batch_id in (1, 2, 3):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert list_file_names(folder) == ["batch=0", "batch=2", "batch=3"]
    assert ids(table.before(3)) == [2] and ids(table.read()) == [3]
    assert list(map(str, table.superseded())) == [f"{folder}/batch=0"]


def test_upserts_are_merged_exactly_once_and_compacted(spark, folder):
    table = UpsertTable(
        folder, lambda df: df.groupBy("id").agg(F.sum("total").alias("total"))
    )
    for batch_id in range(11):
        table.write(
            batch_id,
            spark.range(batch_id % 3 + 1).withColumn("total", F.lit(2**batch_id)),
        )
        assert table.read().where("id = 0").collect() == [(0, 2 ** (batch_id + 1) - 1)]
    assert list_file_names(folder) == ["batch=10", "batch=7", "batch=9"]


def records(spark, count):
    return spark.range(count).selectExpr(
        "id", "'t' AS topic", "int(id % 2) AS partition_no", "X'' AS record_value"
    )


def test_offsets_and_delivery_report_continue_across_writers(spark, folder):
    TopicLog(folder).publish(records(spark, 5), ["id"])
    second_batch_df = TopicLog(folder).publish(records(spark, 2), ["id"])
    assert sorted(second_batch_df.select("partition_no", "log_offset").collect()) == [
        (0, 3),
        (1, 2),
    ]
    assert sorted(TopicLog(folder).deliveries.read().collect()) == [
        ("t", 0, 4, 0, 3),
        ("t", 1, 3, 0, 2),
    ]


def test_writer_crash_before_delivery_report_does_not_duplicate_offsets(
    spark, folder, monkeypatch
):
    crashed_writer = TopicLog(folder)
    monkeypatch.setattr(crashed_writer.deliveries, "write", lambda batch_id, df: None)
    crashed_writer.publish(records(spark, 4), ["id"])
    assert TopicLog(folder).publish(records(spark, 1), ["id"]).first().log_offset == 2
