"""Verify that large-input plans return the same rows as plain plans and distribute hot keys across tasks."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logloom.operators import number_sets
from logloom.operators.intervals import join_ranges, min_over_covering_intervals
from logloom.plans import running, sizing
from logloom.plans.lookup import lookup_join, build_pushdown_filter
from logloom.plans.slicing import RangeSlicer
from logloom.plans.workspace import get_shared_root, stage, staging_scope
from tests.support.data import assert_same_rows, collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    tasks = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), *map(F.max, df.columns))
        .collect()
    )
    return max(task.rows for task in tasks) / sum(task.rows for task in tasks)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("slices", [1, 3, 8, 200])
@pytest.mark.parametrize("keys", [[], ["text", "raw"]])
def test_running_aggregates_match_brute_force_for_any_slice_count(
    spark, large_plans, settings, keys, slices
):
    settings(sizing.MIN_SLICE_ROWS, 400 // slices)
    settings("spark.sql.shuffle.partitions", slices)
    rng = random.Random(slices)
    groups = [("hot", b"\xff")] * 30 + [(None, None)] * 10 + [(None, b""), ("", None)]
    groups += [(f"k{i}", b"\x00") for i in range(20)]
    rows = [
        (
            *rng.choice(groups),
            rng.choice([None, 1, 1, 2]),
            row_id,
            rng.choice([None, row_id % 17 - 8]),
        )
        for row_id in range(400)
    ]
    reference_aggs = {
        running.total: sum,
        running.greatest: lambda values: max(values, default=None),
        running.least: lambda values: min(values, default=None),
        running.nearest: lambda values: values[-1] if values else None,
    }
    cases = {
        f"{agg_fn.__name__}_{inclusive}_{backward}": (agg_fn, inclusive, backward)
        for agg_fn in reference_aggs
        for inclusive in (True, False)
        for backward in (True, False)
    }
    df = spark.createDataFrame(
        rows, "text STRING, raw BINARY, tied INT, id INT, value INT"
    )
    columns = {
        name: agg_fn("value", inclusive=inc, backward=back)
        for name, (agg_fn, inc, back) in cases.items()
    }
    result = collect_rows(
        running.with_running_aggregates(df, keys, ["tied", "id"], **columns)
    )
    result.sort(key=lambda row: (row["tied"] or 0, row["id"]))

    assert len(result) == len(rows)
    for row in result:
        partition_rows = [
            other for other in result if all(other[key] == row[key] for key in keys)
        ]
        for name, (agg_fn, inclusive, backward) in cases.items():
            ordered_rows = partition_rows[::-1] if backward else partition_rows
            values = [
                other["value"]
                for other in ordered_rows[: ordered_rows.index(row) + inclusive]
                if other["value"] is not None
            ]
            assert row[name] == reference_aggs[agg_fn](values), name


def test_row_numbering_resumes_from_used_count(spark, large_plans):
    df = spark.createDataFrame(
        [("a", n) for n in range(50)] + [("b", 0)], "key STRING, id INT"
    )
    used_df = spark.createDataFrame(
        [("a", 2**40), ("idle", 3)], "key STRING, used BIGINT"
    )
    numbered = running.number(df, ["key"], ["id"], "no", used=used_df).collect()
    assert sorted(numbered) == [("a", n, 2**40 + n) for n in range(50)] + [("b", 0, 0)]


def test_hot_key_with_tied_timestamps_is_split_across_tasks(spark, large_plans):
    df = spark.range(30_000).select(
        "id", F.expr("if(id % 3 = 0, 0, id) AS key"), F.lit(0).alias("time")
    )
    assert largest_task_share(running.number(df, ["key"], ["time", "id"], "no")) < 0.2


def test_plan_size_is_bounded_with_thousands_of_slices(spark, large_plans, settings):
    settings("spark.sql.shuffle.partitions", 30_000)
    numbered_df = running.number(
        spark.range(30_000).withColumn("key", F.col("id") % 3), ["key"], ["id"], "no"
    )
    assert get_executed_plan(numbered_df.where("no > 5")).count("CASE WHEN") < 50


def test_slices_are_balanced_when_rows_differ_only_in_microseconds_or_bytes(
    spark, large_plans
):
    df = spark.range(8_000).selectExpr(
        "timestamp_micros(id % 2) AS time", "unhex(hex(id + 32768)) AS raw"
    )
    sizes = (
        RangeSlicer(df, [], ["time", "raw"])
        .assign(df)
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert len(sizes) == 8 and max(size["count"] for size in sizes) < 1_600


def test_small_inputs_use_plain_window_without_join(spark):
    df = spark.range(10).withColumn("key", F.col("id") % 2)
    assert "Join" not in get_executed_plan(running.number(df, ["key"], ["id"], "no"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_plans, how):
    df = spark.range(300).select(
        F.col("id").alias("log_offset"), F.expr("nullif(least(id % 9, 4), 1) AS key")
    )
    lookup_df = spark.createDataFrame(
        [(4, "a"), (4, "b"), (0, "c"), (None, "d"), (77, "e")],
        "key BIGINT, found STRING",
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_salted_lookup_distributes_hot_key_across_tasks(spark, large_plans, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", 32)
    df = spark.range(9_000).select(
        F.col("id").alias("log_offset"), F.expr("if(id % 3 = 0, 0, id) AS key")
    )
    assert (
        largest_task_share(lookup_join(df, spark.range(9_000).toDF("key"), ["key"]))
        < 0.1
    )


def test_lookup_table_is_broadcast_only_if_uncompressed_size_is_within_limit(
    spark, settings
):
    settings(sizing.SMALL_INPUT_BYTES, 0)
    settings(sizing.MAX_BROADCAST_BYTES, 100_000)
    df = spark.range(10).toDF("log_offset")
    lookup_df = spark.range(100).toDF("log_offset")
    assert "Broadcast" in get_executed_plan(lookup_join(df, lookup_df, ["log_offset"]))
    assert "Broadcast" not in get_executed_plan(
        lookup_join(
            df, lookup_df.withColumn("text", F.lit("x" * 2_000)), ["log_offset"]
        )
    )


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, settings):
    settings(sizing.MAX_BROADCAST_BYTES, 10**7)
    lookup_df = stage(
        spark.range(2_000)
        .toDF("log_offset")
        .withColumn("text", F.repeat(F.lit("x"), 10_000))
    )
    assert sizing.is_small(lookup_df)
    assert "Broadcast" not in get_executed_plan(
        lookup_join(spark.range(10).toDF("log_offset"), lookup_df, ["log_offset"])
    )


def test_long_keys_are_not_inlined_in_plan(spark, large_plans):
    df = spark.range(300).withColumn(
        "key", F.expr("concat(repeat('k', 50000), id % 3)")
    )
    numbered_df = running.number(df, ["key"], ["id"], "no")
    assert sum(map(len, RangeSlicer(df, ["key"], ["id"])._cuts)) < 1_000
    assert sorted(numbered_df.select("id", "no").collect()) == [
        (n, n // 3) for n in range(300)
    ]


def test_deduplicates_redeliveries_with_single_payload_shuffle(spark, large_plans):
    df = spark.range(600).selectExpr(
        "id % 2 AS key", "id % 300 AS place", "binary(string(id % 300)) AS payload"
    )
    numbered_df = running.number(df, ["key"], ["place"], "no", distinct=True)
    shuffles = [
        line
        for line in get_executed_plan(numbered_df).splitlines()
        if " Exchange " in line
    ]
    assert (
        not any("payload" in line for line in shuffles)
        and sum("REPARTITION" in line for line in shuffles) == 1
    )
    assert sorted(numbered_df.select("place", "no").collect()) == [
        (n, n // 2) for n in range(300)
    ]


def test_pushdown_filter_falls_back_to_range_for_too_many_values(spark):
    df = spark.range(5_000)
    assert df.where(build_pushdown_filter(spark.range(3), "id")).count() == 3
    assert (
        df.where(build_pushdown_filter(spark.range(1, 4_000, 2), "id")).count() == 3_999
    )


def test_range_join_matches_brute_force(spark, large_plans):
    offsets = [*range(900), 10**12]
    ranges = [
        ("k", None, 3, "a"),
        ("k", 3, 700, "b"),
        ("k", 256, 512, "c"),
        ("k", 899, 10**15, "d"),
        ("x", 0, 9, "e"),
    ]
    df = spark.createDataFrame(
        [("k", offset) for offset in offsets], "key STRING, log_offset LONG"
    )
    ranges_df = spark.createDataFrame(
        ranges, "key STRING, low LONG, high LONG, name STRING"
    )
    assert sorted(join_ranges(df, "log_offset", ranges_df, ["key"]).collect()) == [
        (key, offset, name)
        for offset in offsets
        for key, low, high, name in ranges[:-1]
        if (low or 0) <= offset < high
    ]


def test_bitmap_rank_and_anti_join_match_plain_sets(spark, large_plans):
    numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        *range(128, 260),
        9 * 10**12,
        2**63 - 1,
    ]
    df = spark.createDataFrame(
        [("key", number) for number in numbers * 2], "key STRING, number LONG"
    )
    assert sorted(
        number_sets.rank_distinct_numbers(df, ["key"], "number").collect()
    ) == [
        ("key", number, rank, numbers[rank - 1] if rank else None)
        for rank, number in enumerate(numbers)
    ]
    odd_bitmaps_df = number_sets.pack_bitmaps(
        df.where("number % 2 != 0"), ["key"], "number"
    )
    unmatched_df = number_sets.anti_join_bitmaps(
        df.distinct(), odd_bitmaps_df, ["key"], "number"
    )
    assert sorted(row.number for row in unmatched_df.collect()) == [
        number for number in numbers if number % 2 == 0
    ]


def test_min_over_covering_intervals_matches_brute_force(spark):
    rng = random.Random(3)
    starts = [rng.randint(-200, 200) for _ in range(60)]
    intervals = [
        (start, start + rng.choice([1, 2, 7, 64, 100]), rng.randrange(99))
        for start in starts
    ]
    intervals.append((250, 2**30, 50))
    result_df = min_over_covering_intervals(
        spark.range(-300, 400).toDF("point"),
        spark.createDataFrame(intervals, "start LONG, end LONG, value INT"),
        31,
    )
    assert dict(result_df.collect()) == {
        point: min(
            (value for start, end, value in intervals if start <= point < end),
            default=None,
        )
        for point in range(-300, 400)
    }


def test_staged_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(shared_dir.iterdir())
    with staging_scope():
        assert stage(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
