"""Send a stream of records to a broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import headers
from logloom.paths import SharedPath
from logloom.sinks.tables import BatchTable
from logloom.sources.broker import Broker, order_for_producer, to_kafka_rows
from logloom.sources.pace import Pace
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.consumer import consume


def relay(
    log: DataFrame,
    target: Broker | None,
    output: SharedPath,
    pace: Pace,
    ordered_by: str = "key",
) -> DataFrame:
    """Send records to ``target`` with at-least-once delivery and return the ``relayed`` table.

    If ``target`` is None, the records are written to the ``outgoing`` table instead.
    """
    outgoing = BatchTable(output / "outgoing")
    relayed = BatchTable(output / "relayed")

    def process_batch(batch: MicroBatch) -> BatchOutputs:
        kafka_rows = to_kafka_rows(batch.rows)
        manifest = kafka_rows.select(
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("source_offset").alias("log_offset"),
            F.length("key").alias("key_bytes"),
            F.length("value").alias("value_bytes"),
            headers.header_count("headers").alias("header_count"),
        )
        if target is None:
            return {
                outgoing: order_for_producer(kafka_rows, ordered_by),
                relayed: manifest,
            }
        if not relayed.has(batch.id):
            target.send(order_for_producer(kafka_rows, ordered_by))
        return {relayed: manifest}

    consume(log, process_batch, output, pace)
    return relayed.read()
