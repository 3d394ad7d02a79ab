"""Topic subscriptions: lists of topic names and regex patterns, where patterns start with ``^``."""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.pace import DRAIN, Pace
from logloom.sources.tables import stream_table


class Source(Protocol):
    """A streaming record source other than the stored log, such as a ``Broker``."""

    def stream(
        self, spark: SparkSession, subscription: Sequence[str], pace: Pace
    ) -> DataFrame: ...


def _split_names_and_patterns(
    subscription: Sequence[str],
) -> tuple[list[str], list[str]]:
    entries = [subscription] if isinstance(subscription, str) else list(subscription)
    if not entries:
        raise ValueError("a subscription needs at least one topic name or pattern")
    patterns = [entry for entry in entries if entry.startswith("^")]
    return [entry for entry in entries if entry not in patterns], patterns


def is_subscribed(subscription: Sequence[str]) -> Column:
    """Return a predicate for rows whose topic equals a subscribed name or has a prefix matching a pattern."""
    names, patterns = _split_names_and_patterns(subscription)
    condition = F.col("topic").isin(names)
    for pattern in patterns:
        condition |= F.col("topic").rlike(pattern)
    return condition


def subscription_options(subscription: Sequence[str]) -> dict[str, str]:
    """Build subscription options for Spark's Kafka source, which accepts names or one full-match pattern, not both."""
    names, patterns = _split_names_and_patterns(subscription)
    if not patterns:
        return {"subscribe": ",".join(names)}
    return {
        "subscribePattern": "|".join(
            [*map(re.escape, names), *(f"(?:{pattern}).*" for pattern in patterns)]
        )
    }


def subscribe(
    spark: SparkSession,
    data_dir: str,
    subscription: Sequence[str],
    pace: Pace = DRAIN,
    source: Source | None = None,
) -> DataFrame:
    """Stream the subscribed topics from their earliest offsets, using ``source`` if given or else the stored log."""
    if source is not None:
        return source.stream(spark, subscription, pace)
    return stream_table(spark, data_dir, "topic_log", pace).where(
        is_subscribed(subscription)
    )
