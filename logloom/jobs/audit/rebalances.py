"""Jobs that audit partition rebalances within a consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.model import GROUP_PARTITION_KEY
from logloom.plans import running
from logloom.sources.tables import read_table


def assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each member owned a partition, with the committed offsets at their start and end.

    A span runs from an assignment to the partition's next assignment change, if any. A member should commit
    before releasing a partition: if the committed offset is unchanged at the end of a span, the next member
    reprocesses all of its records. A commit applies from its timestamp (inclusive), and a cleared commit is null.
    """
    changes = read_table(spark, data_dir, "assignment_changes").drop("start_offset")
    commits = read_table(spark, data_dir, "offset_commits").withColumnRenamed(
        "commit_ts", "changed_ts"
    )
    offset = F.when(F.col("committed_offset") >= 0, F.col("committed_offset")).alias(
        "offset"
    )
    # Commits have a null change_id, so they sort before assignment changes with the same timestamp.
    timeline = running.with_running_aggregates(
        changes.unionByName(commits, allowMissingColumns=True),
        GROUP_PARTITION_KEY,
        ["changed_ts", "change_id", "commit_id"],
        in_force=running.greatest(F.struct("commit_id", offset)),
    )
    spans = running.with_running_aggregates(
        timeline.where(F.isnotnull("change_id")).select(
            *changes.columns, "in_force.offset"
        ),
        GROUP_PARTITION_KEY,
        ["change_id"],
        ending=running.nearest(
            F.struct("change_kind", "changed_ts", "offset"),
            backward=True,
            inclusive=False,
        ),
    )
    return spans.where(F.col("change_kind") == "assigned").selectExpr(
        "change_id",
        *GROUP_PARTITION_KEY,
        "member_name",
        "changed_ts AS assigned_ts",
        "ending.changed_ts AS ended_ts",
        "ending.change_kind AS ended_by",
        "offset AS commit_at_start",
        "ending.offset AS commit_at_end",
    )
