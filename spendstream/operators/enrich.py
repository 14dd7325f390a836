"""The three ways to attach user and product data to purchases.

* Inner join (the default job): every accepted purchase paired with every
  user row and every product row carrying its key, whenever they arrived.
* Latest-value lookup: each purchase takes the latest user and product row
  that had arrived when the purchase message did; a miss is dropped.
* Left join (the SQL script): integer keys, unmatched purchases kept with
  nulls.

Keys compare as exact text in the first two (no trimming; null never
matches) and as integers in the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstream.functions.pricing import line_total
from spendstream.operators.joins import join_dimension

MESSAGE_ID = ["partition", "offset"]


def _users(users: DataFrame) -> DataFrame:
    return users.select("customer_id", "name", "mail", "file", "file_time", "line")


def inner_join_users(tx: DataFrame, users: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Every transaction with every user row whose ``customer_id`` equals its ``user_id``."""
    dim = _users(users).withColumnRenamed("file", "user_file").withColumnRenamed("line", "user_line")
    dim = dim.drop("file_time")
    return join_dimension(tx, dim, "user_id", "customer_id", row_id=MESSAGE_ID, max_broadcast_rows=max_broadcast_rows)


def enrich_join(
    tx: DataFrame, users: DataFrame, products: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Inner-join enrichment: one row per transaction, user version and product version.

    Output has the enriched record's columns plus the transaction message's
    ``partition``, ``offset`` and ``timestamp``.
    """
    with_users = join_dimension(
        tx,
        users.select("customer_id", "name", "mail"),
        "user_id",
        "customer_id",
        row_id=MESSAGE_ID,
        max_broadcast_rows=max_broadcast_rows,
    )
    with_products = join_dimension(
        with_users,
        products.select("prod_id", "product", "category", "price"),
        "product_id",
        "prod_id",
        row_id=MESSAGE_ID,
        max_broadcast_rows=max_broadcast_rows,
    )
    return project_enriched(with_products, keep=["partition", "offset", "timestamp"])


def project_enriched(joined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename a joined row into the enriched record and price it."""
    return joined.select(
        *(keep or []),
        F.col("time").alias("ts"),
        F.col("id"),
        F.col("user_id").alias("userId"),
        F.col("name").alias("user"),
        F.col("mail").alias("email"),
        F.col("product_id").alias("productId"),
        F.col("product"),
        F.col("category"),
        F.col("amount"),
        F.col("price").cast("float").alias("unitPrice"),
        line_total(F.col("amount"), F.col("price")).alias("totalPrice"),
    )


# ------------------------------------------------------- latest-value lookup


def validity_intervals(dim: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Turn dimension versions into intervals ``[valid_from, valid_to)`` per key.

    Versions are ordered by ``(file_time, file, line)``. Among rows that
    arrived at the same instant only the last can ever be the latest, so
    each key keeps one row per arrival time; ``valid_to`` is the key's next
    arrival time. The grouping is a partial aggregation, and the window then
    sees at most one row per key and file arrival, so a key with many rows
    never loads one task.
    """
    rows = dim.where(F.col(key).isNotNull())
    latest = rows.groupBy(key, "file_time").agg(
        F.max_by(F.struct(*payload), F.struct("file", "line")).alias("_row")
    )
    nxt = Window.partitionBy(key).orderBy("file_time")
    return latest.select(
        F.col(key),
        F.col("file_time").alias("valid_from"),
        F.lead("file_time").over(nxt).alias("valid_to"),
        *[F.col(f"_row.{c}").alias(c) for c in payload],
    )


def lookup_latest(
    facts: DataFrame,
    intervals: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str = "timestamp",
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Attach to each fact the dimension version valid at its ``at`` time.

    A version arrived before the fact when its arrival time is at or before
    ``at`` (a tie counts as before). This is an as-of join expressed as an
    equi-join on the key plus a range condition on the interval, so it runs
    as a broadcast or sort-merge join with no per-key Python.
    """
    dim = intervals.withColumnRenamed("valid_from", "_valid_from").withColumnRenamed("valid_to", "_valid_to")
    in_force = (F.col("_valid_from") <= F.col(at)) & (F.col("_valid_to").isNull() | (F.col(at) < F.col("_valid_to")))
    joined = join_dimension(
        facts, dim, fact_key, dim_key, how=how, condition=in_force, row_id=MESSAGE_ID,
        max_broadcast_rows=max_broadcast_rows,
    )
    return joined.drop("_valid_from", "_valid_to", dim_key)


def user_intervals(users: DataFrame) -> DataFrame:
    return validity_intervals(users, "customer_id", ["name", "mail"])


def product_intervals(products: DataFrame) -> DataFrame:
    return validity_intervals(products, "prod_id", ["product", "category", "price"])


def lookup_latest_user(tx: DataFrame, users: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """First lookup step: each transaction with the user row in force, half filled.

    Product fields are null and both prices 0 until the product lookup runs.
    """
    joined = lookup_latest(tx, user_intervals(users), "user_id", "customer_id", max_broadcast_rows=max_broadcast_rows)
    return joined.select(
        "partition",
        "offset",
        F.col("time").alias("ts"),
        "id",
        F.col("user_id").alias("userId"),
        F.col("name").alias("user"),
        F.col("mail").alias("email"),
        F.col("product_id").alias("productId"),
        F.lit(None).cast("string").alias("product"),
        F.lit(None).cast("string").alias("category"),
        "amount",
        F.lit(0.0).cast("float").alias("unitPrice"),
        F.lit(0.0).cast("float").alias("totalPrice"),
    )


def enrich_lookup(
    tx: DataFrame, users: DataFrame, products: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Lookup enrichment: at most one row per message, misses dropped.

    Output: ``partition, offset, timestamp`` of the message, then the
    enriched record's columns.
    """
    with_user = lookup_latest(tx, user_intervals(users), "user_id", "customer_id", max_broadcast_rows=max_broadcast_rows)
    with_product = lookup_latest(
        with_user, product_intervals(products), "product_id", "prod_id", max_broadcast_rows=max_broadcast_rows
    )
    return project_enriched(with_product, keep=["partition", "offset", "timestamp"])


def intervals_from_start(dim: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """:func:`validity_intervals`, and each key's first row for all time before it; ``arrived`` is when a row came."""
    known = validity_intervals(dim, key, payload).withColumn("arrived", F.col("valid_from"))
    first = dim.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*payload), F.struct("file_time", "file", "line")).alias("_row"), F.min("file_time").alias("arrived")
    )
    start = F.lit("0001-01-01").cast("timestamp").alias("valid_from")
    fields = [F.col(f"_row.{c}").alias(c) for c in payload]
    return known.unionByName(first.select(key, start, F.col("arrived").alias("valid_to"), *fields, "arrived"))


def repair_lookup(tx: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The purchases that :func:`enrich_lookup` drops because a user or product row came late.

    They take the first row that came. Output as :func:`enrich_lookup`, and
    ``available_at``: when the last of a purchase's rows had come.
    """
    known_users = intervals_from_start(users, "customer_id", ["name", "mail"]).withColumnRenamed("arrived", "_user_at")
    known_products = intervals_from_start(products, "prod_id", ["product", "category", "price"])
    found = lookup_latest(tx, known_users, "user_id", "customer_id")
    found = lookup_latest(found, known_products.withColumnRenamed("arrived", "_product_at"), "product_id", "prod_id")
    late = found.withColumn("available_at", F.greatest("_user_at", "_product_at")).where("available_at > timestamp")
    return project_enriched(late, keep=["partition", "offset", "timestamp", "available_at"])


# ------------------------------------------------------------- SQL left join


def left_join_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Each SQL transaction with every customer row of its integer user id, or one null row."""
    dim = customers.select(F.col("user_id").alias("_c_user_id"), "name")
    joined = join_dimension(transactions, dim, "user_id", "_c_user_id", how="left", row_id=MESSAGE_ID)
    return joined.select("id", "user_id", "name", "amount", "product_id")


def left_join_enrich(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The SQL enrichment: two left joins by integer ids, then the 32-bit total."""
    cust = customers.select(F.col("user_id").alias("_c_user_id"), "name")
    prod = products.select(F.col("product_id").alias("_p_product_id"), "product", "category", "price")
    with_c = join_dimension(transactions, cust, "user_id", "_c_user_id", how="left", row_id=MESSAGE_ID)
    with_p = join_dimension(with_c, prod, "product_id", "_p_product_id", how="left", row_id=MESSAGE_ID)
    return with_p.select(
        "id",
        "user_id",
        "name",
        "product_id",
        "product",
        "category",
        "amount",
        F.col("price").cast("float").alias("price"),
        line_total(F.col("amount"), F.col("price")).alias("total"),
    )
