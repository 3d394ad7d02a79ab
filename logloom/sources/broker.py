"""Access to live brokers through Spark's Kafka connector, which must be on the classpath.

The caller passes secrets as values. They are never read from files or configuration, and never displayed.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import headers
from logloom.model import HEADERS_TYPE
from logloom.sources.pace import DRAIN, Pace
from logloom.sources.subscription import subscription_options

_KAFKA_HEADERS_TYPE = "ARRAY<STRUCT<key STRING, value BINARY>>"

# "earliest", "latest", or a mapping of topic -> partition -> starting offset.
StartingOffsets = str | Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class SaslPlain:
    """SASL/PLAIN username and password authentication over TLS."""

    username: str
    password: str = field(repr=False)

    def options(self) -> dict[str, str]:
        username, password = (
            text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
            for text in (self.username, self.password)
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";'
            ),
        }


@dataclass(frozen=True)
class MutualTls:
    """Client certificate, PKCS#8 private key and broker CA certificate as PEM strings, so executors need no files."""

    authority_pem: str = field(repr=False)
    certificate_pem: str = field(repr=False)
    key_pem: str = field(repr=False)
    key_password: str | None = field(default=None, repr=False)

    def options(self) -> dict[str, str]:
        password_options = (
            {}
            if self.key_password is None
            else {"kafka.ssl.key.password": self.key_password}
        )
        return {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.truststore.certificates": self.authority_pem,
            "kafka.ssl.keystore.type": "PEM",
            "kafka.ssl.keystore.certificate.chain": self.certificate_pem,
            "kafka.ssl.keystore.key": self.key_pem,
            **password_options,
        }


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. ``servers`` is a comma-separated list of ``host:port`` bootstrap servers."""

    servers: str
    security: SaslPlain | MutualTls | None = None

    def read_options(
        self, subscription: Sequence[str], start: StartingOffsets = "earliest"
    ) -> dict[str, str]:
        """Return Kafka source options. ``start`` applies to the first run; later runs resume from the checkpoint."""
        return {
            **self._connection_options(),
            **subscription_options(subscription),
            "startingOffsets": start if isinstance(start, str) else json.dumps(start),
            "includeHeaders": "true",
        }

    def write_options(self) -> dict[str, str]:
        """Return Kafka sink options that wait for all replicas. Retries neither duplicate nor reorder records."""
        return {
            **self._connection_options(),
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.enable.idempotence": "true",
        }

    def stream(
        self,
        spark: SparkSession,
        subscription: Sequence[str],
        pace: Pace = DRAIN,
        start: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Read the subscribed topics as a stream of log records."""
        _configure_secret_redaction(spark)
        options = self.read_options(subscription, start) | pace.broker_options()
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, kafka_df: DataFrame) -> None:
        """Write a batch of ``to_kafka_rows`` output, preserving order within each task, and wait for all acks."""
        _configure_secret_redaction(kafka_df.sparkSession)
        kafka_df.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()

    def _connection_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **(self.security.options() if self.security else {}),
        }


def _configure_secret_redaction(spark: SparkSession) -> None:
    """Redact the private key from plans and logs, as Spark already does for options containing 'password'."""
    conf_key = "spark.sql.redaction.options.regex"
    private_key_regex = r"keystore\.key"
    if private_key_regex not in spark.conf.get(conf_key):
        spark.conf.set(conf_key, f"{spark.conf.get(conf_key)}|{private_key_regex}")


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to log records. An event-time header takes precedence over the broker timestamp."""
    record_headers = F.col("headers").cast(HEADERS_TYPE)
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.coalesce(headers.extract_event_time(record_headers), "timestamp").alias(
            "event_ts"
        ),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        record_headers.alias("headers"),
    )


def order_for_producer(kafka_df: DataFrame, order_scope: str = "key") -> DataFrame:
    """Repartition and sort rows to preserve offset order per 'key' or per 'partition'; 'nothing' skips this.

    Kafka only preserves order within a single producer, so rows that must stay ordered go through one task, which
    sorts on disk. Per-key ordering lets many tasks write to one partition and distributes null keys across tasks.
    """
    if order_scope == "nothing":
        return kafka_df
    shuffle_keys = {
        "key": ["key", F.when(F.isnull("key"), F.col("source_offset"))],
        "partition": [],
    }
    if order_scope not in shuffle_keys:
        raise ValueError(
            f"records can be ordered by 'key', 'partition' or 'nothing', not by {order_scope!r}"
        )
    return kafka_df.repartition(
        "topic", "partition", *shuffle_keys[order_scope]
    ).sortWithinPartitions("source_offset")


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert log records to Kafka sink rows.

    The sink ignores source_offset and does not accept a timestamp, so the event time is sent in a header.
    """
    original_ts = F.coalesce(headers.extract_event_time(F.col("headers")), "event_ts")
    return records_df.select(
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        headers.set_event_time_header(F.col("headers"), original_ts)
        .cast(_KAFKA_HEADERS_TYPE)
        .alias("headers"),
        F.col("log_offset").alias("source_offset"),
    )
