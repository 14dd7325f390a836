"""Topics as DataFrames of message envelopes.

A topic is either a live Kafka topic or a landed table with Kafka's envelope
columns (``key, value, topic, partition, offset, timestamp``). Everything
downstream works on the envelope columns, so the two are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.schemas import ENVELOPE, ENVELOPE_COLUMNS


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table (Parquet) as a batch DataFrame of envelopes."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def stream_landed_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic (a folder or one file) read as a stream, each file once."""
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str | None = None,
    password: str | None = None,
    group_id_prefix: str | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source, from the earliest offset.

    With credentials the connection uses SASL/PLAIN over TLS, as a hosted
    broker requires. A group id prefix keeps concurrent queries from sharing
    one consumer group.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    if username is not None:
        # Within quotes, a backslash and a quote need a backslash before them.
        name, secret = ((text or "").replace("\\", "\\\\").replace('"', '\\"') for text in (username, password))
        jaas = f'org.apache.kafka.common.security.plain.PlainLoginModule required username="{name}" password="{secret}";'
        options.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": jaas,
            }
        )
    return options


def read_kafka_topic(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """A Kafka topic as envelopes; needs the Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Rows sharing a position are identical copies of one message (a landing
    that wrote a file twice), so keeping any of them is exact. Spark removes
    copies map-side before the shuffle, which carries only one row per
    message and partition.
    """
    return topic.dropDuplicates(["partition", "offset"])


def arrival_order() -> list:
    """Columns giving the order in which a consumer sees messages."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]
