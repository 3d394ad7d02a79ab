"""Append a stream to a topic log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.paths import SharedPath
from logloom.sinks.topic_log import TopicLog
from logloom.sources.pace import DRAIN, Pace
from logloom.streaming.batches import MicroBatch, BatchOutputs, run_batches


def produce(
    records: DataFrame, order_by: Sequence[str], output: SharedPath, pace: Pace = DRAIN
) -> TopicLog:
    """Append each streamed record exactly once to the log in ``output``.

    Offsets continue across batches and restarts.
    """
    log = TopicLog(output)

    def append_batch(batch: MicroBatch) -> BatchOutputs:
        log.append(batch.id, batch.rows, order_by)
        return {}

    run_batches(records, append_batch, output, pace)
    return log
