"""Approximate reports: mergeable sketches instead of exact distinct sets or sorts.

Each report aggregates partially on every task and merges small sketches at
the end, so a group of any size (a whole topic partition, a busy day) costs
one pass and bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.plans.sales_reports import priced
from spendstream.plans.tables import accepted_transactions

# HLL sketch size (log2 of buckets): relative error about 0.8%, and exact
# coupon counting for small groups.
HLL_LG_K = 14
# Rank accuracy of the quantile sketches (error about 1/accuracy of n).
PRICE_QUANTILE_ACCURACY = 10_000
LAG_QUANTILE_ACCURACY = 100_000
# A product is a heavy hitter of a day at this share of the day's rows.
HEAVY_HITTER_SHARE = 0.01


def distinct_buyers_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per event date and category, from HLL sketches."""
    rows = priced(spark, tables_dir)
    day = F.to_date(F.coalesce(F.col("ts"), F.col("timestamp")))
    sketches = rows.groupBy(day.alias("day"), "category").agg(
        F.hll_sketch_agg(F.col("userId"), HLL_LG_K).alias("_sketch")
    )
    return sketches.select("day", "category", F.hll_sketch_estimate("_sketch").cast("double").alias("buyers_estimate"))


def total_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of purchase value per category (values from the data)."""
    rows = priced(spark, tables_dir).where(F.col("totalPrice").isNotNull())
    q = F.percentile_approx("totalPrice", [0.5, 0.9, 0.99], PRICE_QUANTILE_ACCURACY)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "category",
        "n",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p90"),
        F.col("_q")[2].cast("float").alias("p99"),
    )


def heavy_hitter_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products taking at least 1% of a day's purchase messages, by arrival date.

    One pass: counts per (day, product) are combined map-side, and the daily
    totals (one row per day) are joined back by broadcast.
    """
    rows = accepted_transactions(spark, tables_dir).where(F.col("product_id").isNotNull())
    day = F.to_date("timestamp").alias("day")
    counts = rows.groupBy(day, "product_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    totals = counts.groupBy(F.col("day").alias("_day")).agg(F.sum("estimated_count").alias("day_rows"))
    joined = counts.join(F.broadcast(totals), F.col("day") == F.col("_day"))
    return joined.where(F.col("estimated_count") >= F.col("day_rows") * F.lit(HEAVY_HITTER_SHARE)).select(
        "day", "product_id", "estimated_count", "day_rows"
    )


def message_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: the delay from event time to append time, its quantiles and maximum."""
    rows = accepted_transactions(spark, tables_dir).where(F.col("time").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.99, 0.999], LAG_QUANTILE_ACCURACY)
    agg = rows.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(delay).alias("max_delay"))
    return agg.select(
        "partition", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), F.col("_q")[2].alias("p999"),
        "max_delay",
    )
