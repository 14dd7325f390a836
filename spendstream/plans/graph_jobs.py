"""Graph reports: linked user accounts, buyer-product components and product centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.operators.baskets import basket_groups
from spendstream.operators.graphs import connected_components, weighted_pagerank
from spendstream.plans.sales_reports import baskets
from spendstream.plans.tables import accepted_transactions, user_rows


def shared_email_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids linked, directly or through others, by sharing a mail in any version.

    Ids sharing a mail are linked to that mail's smallest id (a star), never
    pairwise, so a mail shared by many ids adds one edge per id.
    """
    rows = user_rows(spark, tables_dir).where(F.col("customer_id").isNotNull())
    mail = F.lower(F.regexp_replace(F.col("mail"), r"^\s+|\s+$", ""))
    with_mail = rows.select("customer_id", mail.alias("_mail")).where(
        F.col("_mail").isNotNull() & (F.col("_mail") != "")
    ).distinct()
    hubs = with_mail.groupBy("_mail").agg(F.min("customer_id").alias("_hub"))
    edges = with_mail.join(hubs, "_mail").select(F.col("customer_id").alias("a"), F.col("_hub").alias("b"))
    labels = connected_components(edges.where(F.col("a") != F.col("b")))
    sizes = labels.groupBy(F.col("label").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, F.col("label") == F.col("_group")).select(
        F.col("node").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )


def buyer_product_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the bipartite user-product purchase graph, named by their smallest product id.

    Nodes are tagged ``p:`` or ``u:`` so users and products stay apart and
    every product label sorts before every user label.
    """
    rows = accepted_transactions(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    edges = rows.select(
        F.concat(F.lit("u:"), "user_id").alias("a"), F.concat(F.lit("p:"), "product_id").alias("b")
    ).distinct()
    labels = connected_components(edges)
    kinds = labels.select(
        "node", "label", F.substring("node", 1, 1).alias("_kind"), F.expr("substring(node, 3)").alias("_id")
    )
    counts = kinds.groupBy(F.col("label").alias("_label")).agg(
        F.count(F.when(F.col("_kind") == "u", F.lit(1))).alias("component_users"),
        F.count(F.when(F.col("_kind") == "p", F.lit(1))).alias("component_products"),
    )
    users = kinds.where(F.col("_kind") == "u").join(counts, F.col("label") == F.col("_label"))
    return users.select(
        F.col("_id").alias("user_id"),
        F.expr("substring(label, 3)").alias("component"),
        "component_users",
        "component_products",
    )


def product_copurchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of products over the co-purchase graph (weight = shared baskets)."""
    ranks = weighted_pagerank(basket_groups(baskets(spark, tables_dir), ["userId", "day"], "productId"))
    return ranks.select(F.col("node").alias("productId"), "rank")
