"""The enrichment, loyalty and SQL jobs as restartable Structured Streaming queries.

Each job takes decoded rows as a stream. The decoders of
``spendstream.functions.codecs`` work on streams as they do on tables; there,
``distinct`` makes Spark remember each message's position, so a landed file
that holds a message twice counts it once. Kafka delivers each offset once and
needs no such memory.

* ``keyed_jobs``: the enrichments, loyalty, the changelog of counts and lateness.
* ``start_count_by_user``: a streaming aggregation.

``append_rows`` writes a stream to a table exactly once, whether it holds rows,
encoded messages or a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendstream.functions.codecs import encode_enriched

POLL = "5 seconds"
CONSOLE_SAMPLE_ROWS = 20
MESSAGES_WITH_SOURCE = (
    "key binary, value string, topic string, timestamp timestamp, source_partition int, source_offset bigint, source_timestamp timestamp"
)
SOURCE_POSITION = {c: f"source_{c}" for c in ("partition", "offset", "timestamp")}


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": POLL}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_rows(rows: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a stream to a Parquet table; a restart neither loses nor repeats a row."""
    return start(rows.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def publish_to_kafka(messages: DataFrame, options: dict[str, str], checkpoint: str) -> StreamingQuery:
    """Send encoded messages to the Kafka topic that each names; a restart may send the last batch again."""
    return start(messages.writeStream.format("kafka").options(**options), checkpoint, False)


def encode_with_source(rows: DataFrame) -> DataFrame:
    """Enriched rows as messages that name the purchase message they came from.

    The next job needs this to take purchases in their order of arrival and to
    recognise a message that was written twice.
    """
    return encode_enriched(rows.withColumnsRenamed(SOURCE_POSITION), keep=list(SOURCE_POSITION.values()))


def at_source_position(messages: DataFrame) -> DataFrame:
    """Messages of :func:`encode_with_source` as envelopes in the purchases' place and time."""
    return messages.drop("timestamp").withColumnsRenamed({new: old for old, new in SOURCE_POSITION.items()})


def start_count_by_user(
    transactions: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append the new count of each user with new purchases to a Parquet table, with the number of the ``batch``."""
    counts = transactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions_count"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return start(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, available_now)


def latest_counts(counts: DataFrame) -> DataFrame:
    """The last count of each user in a table of :func:`start_count_by_user`."""
    return counts.groupBy("user_id").agg(F.max_by("transactions_count", "batch").alias("transactions_count"))
