"""Batch forms of the enrichment jobs and the topic codecs, over a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
runs until the caller acts on it (beyond small size checks that decide
between a broadcast and a shuffled join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.functions import codecs
from spendstream.operators import enrich
from spendstream.plans.tables import (
    DECODED_ENRICHED_CTES_SQL,
    DECODED_TRANSACTIONS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    accepted_enriched,
    accepted_transactions,
    enriched_topic,
    product_rows,
    reference_sql,
    transactions_topic,
    user_rows,
)

ENRICHED_COLUMNS = [
    "ts", "id", "userId", "user", "email", "productId", "product", "category", "amount", "unitPrice", "totalPrice",
]


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted purchase messages as typed rows (rejected ones: :func:`quarantined_transactions`)."""
    return accepted_transactions(spark, tables_dir)


def quarantined_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codecs.quarantine_transactions(transactions_topic(spark, tables_dir))


def decode_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted enriched messages as typed rows, absent prices as 0.0."""
    return accepted_enriched(spark, tables_dir)


def quarantined_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codecs.quarantine_enriched(enriched_topic(spark, tables_dir))


def encode_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded enriched rows written back as ``enrichedTransactions`` messages."""
    return codecs.encode_enriched(accepted_enriched(spark, tables_dir), keep=["partition", "offset"])


def replay_transactions_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchases re-serialized as ``transactions`` messages."""
    return codecs.encode_transactions(accepted_transactions(spark, tables_dir), keep=["partition", "offset"])


def enrich_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner-join enrichment with each row's message position and time."""
    return enrich.enrich_join(
        accepted_transactions(spark, tables_dir), user_rows(spark, tables_dir), product_rows(spark, tables_dir)
    )


def enrich_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default enrichment as a backfill: every user and product version of each purchase."""
    return enrich_join_rows(spark, tables_dir).select(*ENRICHED_COLUMNS)


def enrich_lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup enrichment with each row's message position and time."""
    return enrich.enrich_lookup(
        accepted_transactions(spark, tables_dir), user_rows(spark, tables_dir), product_rows(spark, tables_dir)
    )


def enrich_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup enrichment as a backfill: the rows in force at each message's arrival."""
    return enrich_lookup_rows(spark, tables_dir).select("partition", "offset", *ENRICHED_COLUMNS)


def repair_lost_enrichments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that the lookup lost to a late file, as they should have been enriched."""
    rows = enrich.repair_lookup(
        accepted_transactions(spark, tables_dir), user_rows(spark, tables_dir), product_rows(spark, tables_dir)
    )
    return rows.select("partition", "offset", *ENRICHED_COLUMNS, "available_at")


def inner_join_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First half of the default enrichment: purchases paired with every matching user row."""
    joined = enrich.inner_join_users(accepted_transactions(spark, tables_dir), user_rows(spark, tables_dir))
    return joined.select(
        "partition", "offset", "time", "id", "user_id", "product_id", "amount", "name", "mail",
        F.col("user_file").alias("file"), F.col("user_line").alias("line"),
    )


def lookup_latest_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First lookup step: purchases with the user row in force, product fields empty."""
    return enrich.lookup_latest_user(accepted_transactions(spark, tables_dir), user_rows(spark, tables_dir))


# ----------------------------------------------------------- reference SQL

# Latest dimension row per key and arrival instant (the only candidates for a lookup).
LATEST_PER_ARRIVAL_CTES_SQL = """
usr_at AS (
    SELECT * FROM usr WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, file_time ORDER BY file DESC, line DESC) = 1
),
prod_at AS (
    SELECT * FROM prod WHERE prod_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prod_id, file_time ORDER BY file DESC, line DESC) = 1
)"""

DECODE_TRANSACTIONS_SQL = reference_sql(
    'SELECT "partition", "offset", "timestamp", "time", id, user_id, product_id, amount FROM tx',
    DECODED_TRANSACTIONS_CTES_SQL,
)

DECODE_ENRICHED_SQL = reference_sql("SELECT * FROM en", DECODED_ENRICHED_CTES_SQL)

ENRICH_JOIN_ROWS_CTES_SQL = """
joined AS (
    SELECT t."partition", t."offset", t."timestamp", t."time" AS ts, t.id, t.user_id AS "userId", u.name AS "user",
           u.mail AS email, t.product_id AS "productId", p.product, p.category, t.amount, p.price AS "unitPrice",
           (t.amount::FLOAT * p.price)::FLOAT AS "totalPrice"
    FROM tx t JOIN usr u ON u.customer_id = t.user_id JOIN prod p ON p.prod_id = t.product_id
)"""

ENRICH_JOIN_SQL = reference_sql(
    'SELECT ts, id, "userId", "user", email, "productId", product, category, amount, "unitPrice", "totalPrice" '
    "FROM joined",
    DECODED_TRANSACTIONS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    ENRICH_JOIN_ROWS_CTES_SQL,
)

ENRICH_LOOKUP_ROWS_CTES_SQL = (
    LATEST_PER_ARRIVAL_CTES_SQL
    + """,
looked_up AS (
    SELECT t."partition", t."offset", t."timestamp", t."time" AS ts, t.id, t.user_id AS "userId", u.name AS "user",
           u.mail AS email, t.product_id AS "productId", p.product, p.category, t.amount, p.price AS "unitPrice",
           (t.amount::FLOAT * p.price)::FLOAT AS "totalPrice"
    FROM tx t
    ASOF JOIN usr_at u ON u.customer_id = t.user_id AND t."timestamp" >= u.file_time
    ASOF JOIN prod_at p ON p.prod_id = t.product_id AND t."timestamp" >= p.file_time
)"""
)

ENRICH_LOOKUP_SQL = reference_sql(
    'SELECT "partition", "offset", ts, id, "userId", "user", email, "productId", product, category, amount, '
    '"unitPrice", "totalPrice" FROM looked_up',
    DECODED_TRANSACTIONS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    ENRICH_LOOKUP_ROWS_CTES_SQL,
)

INNER_JOIN_USERS_SQL = reference_sql(
    """SELECT t."partition", t."offset", t."time", t.id, t.user_id, t.product_id, t.amount, u.name, u.mail, u.file, u.line
FROM tx t JOIN usr u ON u.customer_id = t.user_id""",
    DECODED_TRANSACTIONS_CTES_SQL,
    USER_ROWS_CTES_SQL,
)

LOOKUP_LATEST_USER_SQL = reference_sql(
    """SELECT t."partition", t."offset", t."time" AS ts, t.id, t.user_id AS "userId", u.name AS "user", u.mail AS email,
       t.product_id AS "productId", NULL::VARCHAR AS product, NULL::VARCHAR AS category, t.amount,
       0.0::FLOAT AS "unitPrice", 0.0::FLOAT AS "totalPrice"
FROM tx t ASOF JOIN usr_at u ON u.customer_id = t.user_id AND t."timestamp" >= u.file_time""",
    DECODED_TRANSACTIONS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    LATEST_PER_ARRIVAL_CTES_SQL,
)

ENCODE_ENRICHED_SQL = reference_sql(
    """SELECT "partition", "offset", NULL::BLOB AS key,
       json_object('ts', strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+0000'), 'id', id, 'userId', "userId",
                   'user', "user", 'email', email, 'productId', "productId", 'product', product,
                   'category', category, 'amount', amount, 'unitPrice', "unitPrice",
                   'totalPrice', "totalPrice")::VARCHAR AS value,
       'enrichedTransactions' AS topic, ts AS "timestamp"
FROM en""",
    DECODED_ENRICHED_CTES_SQL,
)

REPLAY_TRANSACTIONS_TO_TOPIC_SQL = reference_sql(
    """SELECT "partition", "offset", NULL::BLOB AS key,
       json_object('time', strftime("time" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), 'id', id,
                   'user_id', user_id, 'product_id', product_id, 'amount', amount)::VARCHAR AS value,
       'transactions' AS topic, COALESCE("time", "timestamp") AS "timestamp"
FROM tx""",
    DECODED_TRANSACTIONS_CTES_SQL,
)
