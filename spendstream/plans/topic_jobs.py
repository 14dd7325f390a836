"""Health, lateness and reconciliation reports over the landed topics.

These jobs read the envelope columns as they are and answer operational
questions: how healthy each partition is, which messages were rejected and
why, which purchases were re-sent, which arrive late, and which purchases the
enrichments lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.functions.codecs import (
    DECODED_TRANSACTION_COLUMNS,
    accepted,
    classify_transactions,
    quarantine_transactions,
)
from spendstream.operators.joins import join_dimension
from spendstream.operators.running import first_arrivals, flag_late
from spendstream.plans.enrichment_jobs import ENRICH_JOIN_ROWS_CTES_SQL, ENRICH_LOOKUP_ROWS_CTES_SQL
from spendstream.plans.tables import (
    DECODED_TRANSACTIONS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    accepted_transactions,
    product_rows,
    reference_sql,
    transactions_topic,
    user_rows,
)
from spendstream.sources.topics import distinct_messages

# The out-of-order bound the transaction timestamps are declared with.
WATERMARK_DELAY_SECONDS = 5


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition message counts, offset range and gaps, copies, tombstones and time range.

    Two partial aggregations: first one row per message (counting its
    copies), then one row per partition.
    """
    topic = transactions_topic(spark, tables_dir)
    messages = topic.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
        F.max(F.col("key").isNotNull().cast("int")).alias("_keyed"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    stats = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_copies").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_null_value").cast("bigint").alias("null_values"),
        F.sum("_keyed").cast("bigint").alias("keyed"),
        F.min("_first").alias("first_timestamp"),
        F.max("_last").alias("last_timestamp"),
    )
    return stats.select(
        "partition",
        "messages",
        "rows",
        (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "null_values",
        "keyed",
        "first_timestamp",
        "last_timestamp",
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of rejected purchase messages by reason."""
    rejected = quarantine_transactions(transactions_topic(spark, tables_dir))
    return rejected.groupBy(F.to_date("timestamp").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase ids carried by two or more messages (re-deliveries)."""
    classified = accepted(classify_transactions(transactions_topic(spark, tables_dir)))
    with_id = distinct_messages(
        classified.where(F.col("id").isNotNull()).select("partition", "offset", "timestamp", "id", "value")
    )
    grouped = with_id.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return grouped.where(F.col("messages") >= 2)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase id once, at its first arrival; rows without an id all kept."""
    return first_arrivals(accepted_transactions(spark, tables_dir)).select(*DECODED_TRANSACTION_COLUMNS)


def late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchases with the per-partition watermark in force when each arrived."""
    tx = accepted_transactions(spark, tables_dir).select("partition", "offset", "timestamp", "time")
    return flag_late(tx, WATERMARK_DELAY_SECONDS)


def flag_late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark purchases whose event time is behind the partition's 5-second watermark."""
    return late_flags(spark, tables_dir).select("partition", "offset", "time", "watermark", "is_late")


def late_transactions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: purchases, late ones, ones without time, and the largest lag in seconds."""
    flags = late_flags(spark, tables_dir)
    delay = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1_000_000.0)
    return flags.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("is_late").cast("int")).cast("bigint").alias("late"),
        F.sum(F.col("time").isNull().cast("int")).cast("bigint").alias("null_time"),
        F.max(delay).alias("max_delay_seconds"),
    )


def key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchases with, per key, how many dimension rows carry it and when the first arrived."""
    tx = accepted_transactions(spark, tables_dir)
    users = user_rows(spark, tables_dir).groupBy(F.col("customer_id").alias("_u_key")).agg(
        F.count(F.lit(1)).alias("user_rows"), F.min("file_time").alias("user_arrival")
    )
    products = product_rows(spark, tables_dir).groupBy(F.col("prod_id").alias("_p_key")).agg(
        F.count(F.lit(1)).alias("product_rows"), F.min("file_time").alias("product_arrival")
    )
    with_u = join_dimension(tx, users.where(F.col("_u_key").isNotNull()), "user_id", "_u_key", how="left",
                            row_id=["partition", "offset"])
    with_p = join_dimension(with_u, products.where(F.col("_p_key").isNotNull()), "product_id", "_p_key",
                            how="left", row_id=["partition", "offset"])
    return with_p.drop("_u_key", "_p_key")


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose user or product never appears in the dimension files."""
    rows = key_presence(spark, tables_dir)
    no_user, no_product = F.col("user_rows").isNull(), F.col("product_rows").isNull()
    reason = (
        F.when(no_user & no_product, F.lit("no_user_no_product"))
        .when(no_user, F.lit("no_user"))
        .when(no_product, F.lit("no_product"))
    )
    return rows.where(no_user | no_product).select(
        "partition", "offset", "time", "user_id", "product_id", reason.alias("reason")
    )


def lost_lookup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases the inner join keeps but the lookup drops because a dimension row came later."""
    rows = key_presence(spark, tables_dir)
    user_late = F.col("user_arrival") > F.col("timestamp")
    product_late = F.col("product_arrival") > F.col("timestamp")
    lost = F.col("user_rows").isNotNull() & F.col("product_rows").isNotNull() & (user_late | product_late)
    missing = F.when(user_late & product_late, F.lit("both")).when(user_late, F.lit("user")).otherwise(F.lit("product"))
    return rows.where(lost).select(
        "partition", "offset", "timestamp", "user_id", "product_id", missing.alias("missing"),
        "user_arrival", "product_arrival",
    )


def join_match_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: purchases, key matches, purchases each enrichment keeps, and inner-join rows."""
    rows = key_presence(spark, tables_dir)
    has_user, has_product = F.col("user_rows").isNotNull(), F.col("product_rows").isNotNull()
    looked_up = (F.col("user_arrival") <= F.col("timestamp")) & (F.col("product_arrival") <= F.col("timestamp"))
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(has_user.cast("int")).cast("bigint").alias("with_user"),
        F.sum(has_product.cast("int")).cast("bigint").alias("with_product"),
        F.sum((has_user & has_product).cast("int")).cast("bigint").alias("inner_matched"),
        F.sum(F.coalesce(looked_up, F.lit(False)).cast("int")).cast("bigint").alias("lookup_matched"),
        F.coalesce(F.sum(F.col("user_rows") * F.col("product_rows")), F.lit(0)).cast("bigint").alias("join_rows"),
    )


# ----------------------------------------------------------- reference SQL

TOPIC_PARTITION_STATS_SQL = """
SELECT "partition", count(*) AS messages, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE null_value) AS null_values, count(*) FILTER (WHERE keyed) AS keyed,
       min(first_ts) AS first_timestamp, max(last_ts) AS last_timestamp
FROM (SELECT "partition", "offset", count(*) AS copies, bool_or(value IS NULL) AS null_value,
             bool_or(key IS NOT NULL) AS keyed, min("timestamp") AS first_ts, max("timestamp") AS last_ts
      FROM tx_topic GROUP BY ALL)
GROUP BY "partition"
"""

QUARANTINE_SUMMARY_SQL = reference_sql(
    """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS messages
FROM tx_classified WHERE reason IS NOT NULL GROUP BY ALL""",
    DECODED_TRANSACTIONS_CTES_SQL,
)

DUPLICATE_TRANSACTION_IDS_SQL = reference_sql(
    """SELECT id, count(*) AS messages, count(DISTINCT value) AS distinct_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM tx_classified WHERE reason IS NULL AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2""",
    DECODED_TRANSACTIONS_CTES_SQL,
)

DEDUP_TRANSACTIONS_SQL = reference_sql(
    """SELECT * FROM tx WHERE id IS NULL
UNION ALL
SELECT * FROM tx WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1""",
    DECODED_TRANSACTIONS_CTES_SQL,
)

LATE_FLAGS_CTES_SQL = """
flags AS (
    SELECT "partition", "offset", "timestamp", "time", wm AS watermark, COALESCE("time" < wm, false) AS is_late
    FROM (SELECT *, max("time") OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm
          FROM tx)
)"""

FLAG_LATE_TRANSACTIONS_SQL = reference_sql(
    'SELECT "partition", "offset", "time", watermark, is_late FROM flags', DECODED_TRANSACTIONS_CTES_SQL,
    LATE_FLAGS_CTES_SQL,
)

LATE_TRANSACTIONS_DAILY_SQL = reference_sql(
    """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS transactions, count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE "time" IS NULL) AS null_time,
       max((epoch_us("timestamp") - epoch_us("time")) / 1000000.0)::DOUBLE AS max_delay_seconds
FROM flags GROUP BY ALL""",
    DECODED_TRANSACTIONS_CTES_SQL,
    LATE_FLAGS_CTES_SQL,
)

KEY_PRESENCE_CTES_SQL = """
presence AS (
    SELECT t.*, u.n AS user_rows, u.first_at AS user_arrival, p.n AS product_rows, p.first_at AS product_arrival
    FROM tx t
    LEFT JOIN (SELECT customer_id, count(*) AS n, min(file_time) AS first_at FROM usr GROUP BY ALL) u
           ON u.customer_id = t.user_id
    LEFT JOIN (SELECT prod_id, count(*) AS n, min(file_time) AS first_at FROM prod GROUP BY ALL) p
           ON p.prod_id = t.product_id
)"""

UNMATCHED_TRANSACTIONS_SQL = reference_sql(
    """SELECT "partition", "offset", "time", user_id, product_id,
       CASE WHEN user_rows IS NULL AND product_rows IS NULL THEN 'no_user_no_product'
            WHEN user_rows IS NULL THEN 'no_user' ELSE 'no_product' END AS reason
FROM presence WHERE user_rows IS NULL OR product_rows IS NULL""",
    DECODED_TRANSACTIONS_CTES_SQL, USER_ROWS_CTES_SQL, PRODUCT_ROWS_CTES_SQL, KEY_PRESENCE_CTES_SQL,
)

LOST_LOOKUP_TRANSACTIONS_SQL = reference_sql(
    """SELECT j."partition", j."offset", j."timestamp", t.user_id, t.product_id,
       CASE WHEN t.user_arrival > t."timestamp" AND t.product_arrival > t."timestamp" THEN 'both'
            WHEN t.user_arrival > t."timestamp" THEN 'user' ELSE 'product' END AS missing,
       t.user_arrival, t.product_arrival
FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM joined) j
JOIN presence t USING ("partition", "offset")
WHERE NOT EXISTS (SELECT 1 FROM looked_up l WHERE l."partition" = j."partition" AND l."offset" = j."offset")""",
    DECODED_TRANSACTIONS_CTES_SQL, USER_ROWS_CTES_SQL, PRODUCT_ROWS_CTES_SQL, KEY_PRESENCE_CTES_SQL,
    ENRICH_JOIN_ROWS_CTES_SQL, ENRICH_LOOKUP_ROWS_CTES_SQL,
)

JOIN_MATCH_RATES_DAILY_SQL = reference_sql(
    """SELECT CAST(timezone('UTC', t."timestamp") AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE user_rows IS NOT NULL) AS with_user,
       count(*) FILTER (WHERE product_rows IS NOT NULL) AS with_product,
       count(*) FILTER (WHERE user_rows IS NOT NULL AND product_rows IS NOT NULL) AS inner_matched,
       count(*) FILTER (WHERE l."offset" IS NOT NULL) AS lookup_matched,
       COALESCE(sum(user_rows * product_rows), 0)::BIGINT AS join_rows
FROM presence t LEFT JOIN looked_up l USING ("partition", "offset")
GROUP BY ALL""",
    DECODED_TRANSACTIONS_CTES_SQL, USER_ROWS_CTES_SQL, PRODUCT_ROWS_CTES_SQL, KEY_PRESENCE_CTES_SQL,
    ENRICH_LOOKUP_ROWS_CTES_SQL,
)

LAND_TRANSACTIONS_TOPIC_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\" FROM tx_topic"
LAND_ENRICHED_TOPIC_SQL = (
    "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\" FROM enriched_topic"
)
