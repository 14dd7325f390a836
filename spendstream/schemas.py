"""Record layouts of the purchase topics, the dimension files and the SQL tables.

Schemas are fixed and flat; nothing is inferred from data. CSV files have no
header and bind by position, JSON messages bind by field name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka message envelope; a landed topic table has the same columns.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Field names of a purchase message, in the order its serializer writes them.
TRANSACTION_FIELDS = ["time", "id", "user_id", "product_id", "amount"]
TRANSACTION = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

# Field names of an enriched purchase message, in serializer order.
ENRICHED_FIELDS = [
    "ts",
    "id",
    "userId",
    "user",
    "email",
    "productId",
    "product",
    "category",
    "amount",
    "unitPrice",
    "totalPrice",
]
ENRICHED_TEXT_FIELDS = ["id", "userId", "user", "email", "productId", "product", "category"]
ENRICHED = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("unitPrice", T.FloatType()),
        T.StructField("totalPrice", T.FloatType()),
    ]
)

LOYALTY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("sum", T.FloatType()),
        T.StructField("level", T.StringType()),
    ]
)

# Headerless CSV files, bound by position.
USER_CSV = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("mail", T.StringType()),
    ]
)
PRODUCT_CSV = T.StructType(
    [
        T.StructField("prod_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.FloatType()),
    ]
)
# Where a dimension row came from: file path, arrival time and 1-based line.
FILE_PROVENANCE = ["file", "file_time", "line"]

# The SQL script's tables, typed as its DDL declares them.
SQL_CUSTOMERS = "user_id INT, name STRING, email STRING"
SQL_PRODUCTS = "product_id INT, product STRING, category STRING, price FLOAT"
SQL_TRANSACTIONS = "id STRING, user_id INT, amount BIGINT, product_id INT, time STRING"

# Text layouts of the two timestamp fields.
TRANSACTION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ENRICHED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

TOPIC_TRANSACTIONS = "transactions"
TOPIC_ENRICHED = "enrichedTransactions"
TOPIC_LOYALTY = "loyaltyLevels"
