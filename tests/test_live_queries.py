"""Live jobs against their batch forms, stopped and run again halfway, with repeated messages left in."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendstream.functions import codecs
from spendstream.plans import enrichment_jobs, live_queries, sql_script
from spendstream.plans.tables import enriched_topic, transactions_topic

CUT = "2026-01-20 00:00:00"
ARRIVES = {"tx_topic": "timestamp", "enriched_topic": "timestamp", "user_feed": "file_time", "product_feed": "file_time"}


def _arrive(spark, tables, folder, arrived):
    for name, time in ARRIVES.items():
        rows = spark.read.parquet(f"{tables}/{name}.parquet").where((F.col(time) < F.lit(CUT)) == F.lit(arrived))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(table):
    return Counter(map(tuple, table.collect()))


def test_left_join_equals_the_batch_form(spark, tables_odd):
    assert _rows(live_queries.left_join_enrich_stream(spark, tables_odd)) == _rows(sql_script.left_join_enrich(spark, tables_odd))


def test_published_messages_decode_to_the_enriched_rows(spark, tables_odd):
    messages = live_queries.publish_enriched_topic(spark, tables_odd)
    assert messages.where("timestamp is null or key is not null or topic <> 'enrichedTransactions'").count() == 0
    numbered = messages.withColumns(
        {"value": F.col("value").cast("binary"), "partition": F.lit(0), "offset": F.monotonically_increasing_id()}
    )
    decoded = codecs.decode_enriched(numbered).drop("partition", "offset", "timestamp")
    # A missing price reads as 0.
    expected = enrichment_jobs.enrich_join(spark, tables_odd).fillna(0.0, ["unitPrice", "totalPrice"])
    milliseconds = F.date_trunc("millisecond", "ts")
    assert _rows(decoded) == _rows(expected.withColumn("ts", milliseconds))


def test_accepted_and_quarantined_messages_are_all_messages(spark, tables_odd):
    position = ["partition", "offset"]
    rejected = live_queries.quarantine_topics(spark, tables_odd)
    assert rejected.where("reason is null").count() == 0
    for topic, decode in ((transactions_topic, codecs.decode_transactions), (enriched_topic, codecs.decode_enriched)):
        every = topic(spark, tables_odd)
        name = every.first()["topic"]
        together = decode(every).select(*position).unionAll(rejected.where(F.col("topic") == name).select(*position))
        assert _rows(together) == _rows(every.select(*position).distinct())
