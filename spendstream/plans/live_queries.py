"""The live jobs over a tables folder, read as streams.

Each function takes in what has arrived since its last run, stops, and returns
all rows so far. ``at`` names the folder with a job's output and checkpoint; run
a job again with the same folder and it goes on where it stopped. Without it the
job starts afresh under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.functions import codecs
from spendstream.operators import enrich
from spendstream.plans.enrichment_jobs import ENRICHED_COLUMNS
from spendstream.plans.loyalty_jobs import LOYALTY_COLUMNS
from spendstream.plans.sql_script import sql_customers_table, sql_products_table
from spendstream.plans.tables import table_path
from spendstream.plans.topic_jobs import WATERMARK_DELAY_SECONDS
from spendstream.schemas import ENVELOPE
from spendstream.session import configure, scratch_path
from spendstream.sources.dimension_files import PRODUCT_FEED_COLUMNS, USER_FEED_COLUMNS, stream_feed_table
from spendstream.sources.topics import distinct_messages, stream_landed_topic
from spendstream.streaming import keyed_jobs, landing, live_jobs
from spendstream.streaming.batch_tables import BatchTables


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_landed_topic(configure(spark), table_path(tables_dir, name))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions topic; a landed table may hold a message twice, so Spark remembers their positions."""
    return distinct_messages(_topic(spark, tables_dir, "tx_topic"))


def _appended(rows: DataFrame, at: str) -> DataFrame:
    """Run a stream to its end and return its table."""
    live_jobs.append_rows(rows, f"{at}/rows", f"{at}/checkpoint", available_now=True).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{at}/rows")


def _enriched(spark: SparkSession, tables_dir: str, at: str, enrich_batch: Callable) -> BatchTables:
    """Run a live enrichment to its end; its tables are ``enriched``, ``messages`` and ``quarantine``."""
    keyed_jobs.start_enrichment(
        _messages(spark, tables_dir),
        stream_feed_table(spark, table_path(tables_dir, "user_feed")),
        stream_feed_table(spark, table_path(tables_dir, "product_feed")),
        f"{at}/tables",
        f"{at}/checkpoint",
        enrich_batch,
        available_now=True,
    ).awaitTermination()
    return BatchTables(spark, f"{at}/tables")


def enrich_join_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """The inner-join enrichment, live."""
    done = _enriched(spark, tables_dir, at or scratch_path(spark, "enrich-join"), keyed_jobs.join_all)
    return done.read("enriched", keyed_jobs.ENRICHED).select(*ENRICHED_COLUMNS)


def publish_enriched_topic(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """The inner-join enrichment, live, as messages; one without an event time takes its purchase's arrival time."""
    done = _enriched(spark, tables_dir, at or scratch_path(spark, "enriched-topic"), keyed_jobs.join_all)
    stamp = F.coalesce("timestamp", "source_timestamp").alias("timestamp")
    return done.read("messages", live_jobs.MESSAGES_WITH_SOURCE).select("topic", "key", "value", stamp)


def enrich_lookup_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """The lookup enrichment, live."""
    done = _enriched(spark, tables_dir, at or scratch_path(spark, "enrich-lookup"), keyed_jobs.look_up)
    return done.read("enriched", keyed_jobs.ENRICHED).select("partition", "offset", *ENRICHED_COLUMNS)


def count_changelog_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Every change of the purchases per user, live."""
    at = at or scratch_path(spark, "count-changelog")
    keyed_jobs.start_count_changelog(_messages(spark, tables_dir), f"{at}/tables", f"{at}/checkpoint", True).awaitTermination()
    return BatchTables(spark, f"{at}/tables").read("changes", f"partition int, offset bigint, op string, {keyed_jobs.COUNTS}")


def flag_late_transactions_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Each purchase as late or on time against its partition's watermark, live; late ones are also a table of their own."""
    at = at or scratch_path(spark, "late-flags")
    messages = _messages(spark, tables_dir)
    keyed_jobs.start_late_flags(messages, WATERMARK_DELAY_SECONDS, f"{at}/tables", f"{at}/checkpoint", True).awaitTermination()
    return BatchTables(spark, f"{at}/tables").read("flagged", keyed_jobs.FLAGGED)


def dedup_transactions_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Each purchase id once, at its first arrival, live; purchases without an id all pass."""
    at = at or scratch_path(spark, "first-arrivals")
    keyed_jobs.start_dedup(_messages(spark, tables_dir), f"{at}/tables", f"{at}/checkpoint", True).awaitTermination()
    return BatchTables(spark, f"{at}/tables").read("first", keyed_jobs.PURCHASES)


def land_transactions_topic(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Every message of the transactions topic once, unchanged, in a table that grows with the topic."""
    return _landed(spark, tables_dir, "tx_topic", at)


def land_enriched_topic(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Every message of the enriched topic once, unchanged, in a table that grows with the topic."""
    return _landed(spark, tables_dir, "enriched_topic", at)


def _landed(spark: SparkSession, tables_dir: str, name: str, at: str | None) -> DataFrame:
    at = at or scratch_path(spark, f"landed-{name}")
    landing.land_topic(_topic(spark, tables_dir, name), f"{at}/rows", f"{at}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(ENVELOPE).parquet(f"{at}/rows")


def stream_user_files(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """User rows with file, arrival time and line, each once, as their files arrive."""
    rows = stream_feed_table(configure(spark), table_path(tables_dir, "user_feed")).select(*USER_FEED_COLUMNS)
    return _appended(rows, at or scratch_path(spark, "user-files"))


def stream_product_files(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Product rows with file, arrival time and line, each once, as their files arrive."""
    rows = stream_feed_table(configure(spark), table_path(tables_dir, "product_feed")).select(*PRODUCT_FEED_COLUMNS)
    return _appended(rows, at or scratch_path(spark, "product-files"))


def _loyalty(messages: DataFrame, at: str) -> BatchTables:
    """Run the live loyalty job to its end; its tables are ``tiers``, ``messages`` and ``quarantine``."""
    keyed_jobs.start_loyalty(distinct_messages(messages), f"{at}/tables", f"{at}/checkpoint", True).awaitTermination()
    return BatchTables(messages.sparkSession, f"{at}/tables")


def loyalty_levels_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Loyalty tiers from enriched messages, live."""
    done = _loyalty(_topic(spark, tables_dir, "enriched_topic"), at or scratch_path(spark, "loyalty"))
    return done.read("tiers", keyed_jobs.TIERS).select(*LOYALTY_COLUMNS)


def publish_loyalty_topic(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Loyalty tiers from enriched messages, live, as messages stamped with the time they were made."""
    done = _loyalty(_topic(spark, tables_dir, "enriched_topic"), at or scratch_path(spark, "loyalty-topic"))
    return done.read("messages", keyed_jobs.LOYALTY_MESSAGES).select("partition", "offset", "topic", "key", "value", "timestamp")


def transactions_to_loyalty_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Two live jobs: the lookup enrichment writes a topic, and the loyalty job reads it."""
    at = at or scratch_path(spark, "transactions-to-loyalty")
    _enriched(spark, tables_dir, f"{at}/enriched", keyed_jobs.look_up)
    reader = spark.readStream.schema(live_jobs.MESSAGES_WITH_SOURCE).option("recursiveFileLookup", "true")
    messages = live_jobs.at_source_position(reader.parquet(f"{at}/enriched/tables/messages"))
    return _loyalty(messages, f"{at}/loyalty").read("tiers", keyed_jobs.TIERS).select(*LOYALTY_COLUMNS)


def count_by_user_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Messages per user, live."""
    at = at or scratch_path(spark, "count-by-user")
    rows = codecs.decode_sql_transactions(_topic(spark, tables_dir, "tx_topic"))
    live_jobs.start_count_by_user(rows, f"{at}/rows", f"{at}/checkpoint", available_now=True).awaitTermination()
    return live_jobs.latest_counts(spark.read.parquet(f"{at}/rows"))


def left_join_enrich_stream(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """The SQL enrichment: purchases as a stream, customers and products as tables."""
    rows = codecs.decode_sql_transactions(_topic(spark, tables_dir, "tx_topic"))
    customers, products = sql_customers_table(spark, tables_dir), sql_products_table(spark, tables_dir)
    return _appended(enrich.left_join_enrich(rows, customers, products), at or scratch_path(spark, "left-join-enrich"))


def quarantine_topics(spark: SparkSession, tables_dir: str, at: str | None = None) -> DataFrame:
    """Every message of both topics that can't be decoded, unchanged, with the reason."""
    rejected = codecs.quarantine_transactions(_topic(spark, tables_dir, "tx_topic")).unionByName(
        codecs.quarantine_enriched(_topic(spark, tables_dir, "enriched_topic"))
    )
    return _appended(rejected, at or scratch_path(spark, "quarantine"))
