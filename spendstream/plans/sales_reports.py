"""Sales reports over point-in-time priced purchases.

Every report reads the lookup enrichment: each accepted purchase priced with
the user and product rows in force when its message arrived. Money sums are
doubles over 32-bit totals, null totals ignored, refunds (negative amounts)
included unless a report says otherwise. The event date is the UTC date of
``ts``, or of the message time when ``ts`` is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.operators.baskets import count_pairs
from spendstream.operators.rankings import count_strictly_worse, top_k_per_group
from spendstream.plans.enrichment_jobs import ENRICH_LOOKUP_ROWS_CTES_SQL, enrich_lookup_rows
from spendstream.plans.tables import (
    DECODED_TRANSACTIONS_CTES_SQL,
    PRODUCT_ROWS_CTES_SQL,
    USER_ROWS_CTES_SQL,
    reference_sql,
)
from spendstream.session import cut_lineage

# Sessions split where consecutive purchases are more than this far apart.
SESSION_GAP = "30 minutes"



def _event_day():
    return F.to_date(F.coalesce(F.col("ts"), F.col("timestamp")))


def _revenue():
    return F.sum(F.col("totalPrice").cast("double"))


def _units():
    return F.sum(F.col("amount").cast("bigint"))


def priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup-enriched purchases with message position and time."""
    return enrich_lookup_rows(spark, tables_dir)


def daily_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and category: purchases, units, revenue and distinct buyers."""
    return priced(spark, tables_dir).groupBy(_event_day().alias("day"), "category").agg(
        F.count(F.lit(1)).alias("purchases"),
        _units().alias("units"),
        _revenue().alias("revenue"),
        F.count_distinct("userId").alias("buyers"),
    )


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category (ties by product id)."""
    sales = priced(spark, tables_dir).groupBy("category", "productId").agg(
        _revenue().alias("revenue"), _units().alias("units")
    )
    top = top_k_per_group(
        sales, ["category"], [F.col("revenue").desc_nulls_last(), F.col("productId").asc()], k, "productId"
    )
    return top.select("category", "rank", "productId", "revenue", "units")


def user_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime purchases, units, spend, refunds, distinct products and first/last purchase per user."""
    return priced(spark, tables_dir).groupBy("userId").agg(
        F.count(F.lit(1)).alias("purchases"),
        _units().alias("units"),
        _revenue().alias("spend"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("refunds"),
        F.count_distinct("productId").alias("distinct_products"),
        F.min("ts").alias("first_purchase"),
        F.max("ts").alias("last_purchase"),
    )


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per one-hour event-time window."""
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull())
    return rows.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("purchases"), _revenue().alias("revenue")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases", "revenue")


def user_spend_sliding_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's purchases and spend in 24-hour windows starting every hour.

    An hour lies in 24 windows, but these start on two dates at most. So the
    purchases are added up by hour, each hour is sent to those dates, and a
    date's windows are made from its hours where they meet: nothing 24 times as
    large as the purchases is shuffled or kept.
    """
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull())
    hours = rows.groupBy("userId", F.floor(F.unix_seconds("ts") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), _revenue().alias("spend")
    )
    dates = F.array_distinct(F.array(F.floor((F.col("hour") - 23) / 24), F.floor(F.col("hour") / 24)))
    by_date = hours.select("userId", F.explode(dates).alias("_date"), F.struct("hour", "purchases", "spend").alias("_hour"))
    by_date = by_date.groupBy("userId", "_date").agg(F.collect_list("_hour").alias("_hours"))
    first = F.col("_date") * 24
    windows = by_date.select("userId", "_hours", F.explode(F.sequence(first, first + 23)).alias("_start"))
    within = F.filter("_hours", lambda h: h["hour"].between(F.col("_start"), F.col("_start") + 23))
    windows = windows.select("userId", "_start", within.alias("_hours")).where(F.size("_hours") > 0)
    spends = F.filter(F.col("_hours.spend"), lambda x: x.isNotNull())
    return windows.select(
        "userId",
        F.timestamp_seconds(F.col("_start") * 3600).alias("window_start"),
        F.timestamp_seconds((F.col("_start") + 24) * 3600).alias("window_end"),
        F.aggregate("_hours.purchases", F.lit(0).cast("long"), lambda total, x: total + x).alias("purchases"),
        F.when(F.size(spends) > 0, F.aggregate(spends, F.lit(0.0), lambda total, x: total + x)).alias("spend"),
    )


def purchase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's shopping sessions: runs of purchases at most 30 minutes apart.

    Spark's session windows merge sessions partially before the shuffle, so a
    very active user arrives at the final merge as a list of sessions rather
    than as every purchase.
    """
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull())
    # A purchase exactly one gap after the previous still belongs to its session.
    gap = f"{SESSION_GAP} 1 microsecond"
    return rows.groupBy("userId", F.session_window("ts", gap).alias("s")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("purchases"),
        _revenue().alias("spend"),
    ).select("userId", "session_start", "session_end", "purchases", "spend")


def returns_by_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and category: refunds (negative quantities), units returned and money refunded."""
    rows = priced(spark, tables_dir).where(F.col("amount") < 0)
    return rows.groupBy(_event_day().alias("day"), "category").agg(
        F.count(F.lit(1)).alias("returns"), (-_units()).alias("units_returned"), (-_revenue()).alias("refunded")
    )


def revenue_by_price_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each product at each unit price it sold for."""
    return priced(spark, tables_dir).groupBy("productId", "unitPrice").agg(
        F.count(F.lit(1)).alias("purchases"),
        _units().alias("units"),
        _revenue().alias("revenue"),
        F.min("ts").alias("first_sale"),
        F.max("ts").alias("last_sale"),
    )


def category_share_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's spend per category and its share of the user's total."""
    per_category = priced(spark, tables_dir).groupBy("userId", "category").agg(_revenue().alias("spend"))
    totals = per_category.groupBy(F.col("userId").alias("_user")).agg(F.sum("spend").alias("_total"))
    joined = per_category.join(totals, F.col("userId").eqNullSafe(F.col("_user")))
    share = F.when(F.col("_total") != 0, F.col("spend") / F.col("_total"))
    return joined.select("userId", "category", "spend", share.alias("share"))


def top_customers_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest-spending users of each event date (ties by user id)."""
    daily = priced(spark, tables_dir).groupBy(_event_day().alias("day"), "userId").agg(
        _revenue().alias("spend"), F.count(F.lit(1)).alias("purchases")
    )
    top = top_k_per_group(daily, ["day"], [F.col("spend").desc_nulls_last(), F.col("userId").asc()], k, "userId")
    return top.select("day", "rank", "userId", "spend", "purchases")


def _user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull())
    return rows.select("userId", F.to_date("ts").alias("day")).distinct()


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: buyers, first-time buyers and returning buyers."""
    days = _user_days(spark, tables_dir)
    firsts = days.groupBy(F.col("userId").alias("_user")).agg(F.min("day").alias("_first_day"))
    joined = days.join(firsts, F.col("userId") == F.col("_user"))
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("day") == F.col("_first_day"), F.lit(1))).alias("new_buyers"),
    ).select("day", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase and how many members buy in each later month."""
    months = _user_days(spark, tables_dir).select("userId", F.trunc("day", "month").alias("month")).distinct()
    cohorts = months.groupBy(F.col("userId").alias("_user")).agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy(F.col("cohort_month").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, F.col("userId") == F.col("_user")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    since = F.months_between("month", "cohort_month").cast("int")
    return active.join(sizes, F.col("cohort_month") == F.col("_cohort")).select(
        "cohort_month", "month", since.alias("months_since"), "cohort_size", "active_users"
    )


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per user, each scored 1 to 5 by rank."""
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull())
    # Everything below reads one row per user, so the purchases are priced once.
    users = cut_lineage(
        rows.groupBy("userId").agg(
            F.max("ts").alias("_last"), F.count(F.lit(1)).alias("frequency"), _revenue().alias("monetary")
        )
    )
    latest, n = users.agg(F.max("_last"), F.count(F.lit(1))).first()
    recency = (F.unix_micros(F.lit(latest)) - F.unix_micros("_last")) / F.lit(86_400_000_000.0)
    users = users.withColumn("recency_days", recency).drop("_last")
    scored = count_strictly_worse(users, "recency_days", "userId", higher_is_better=False, out_col="_cr")
    scored = count_strictly_worse(scored, "frequency", "userId", higher_is_better=True, out_col="_cf")
    scored = count_strictly_worse(scored, "monetary", "userId", higher_is_better=True, out_col="_cm")

    def score(c: str):
        return (F.lit(1) + F.floor(F.col(c) * 5 / F.lit(n))).cast("int")

    return scored.select(
        "userId", "recency_days", "frequency", "monetary",
        score("_cr").alias("r_score"), score("_cf").alias("f_score"), score("_cm").alias("m_score"),
    )


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product that a user bought on a day, once."""
    rows = priced(spark, tables_dir).where(F.col("ts").isNotNull() & (F.col("amount") > 0))
    return rows.select("userId", F.to_date("ts").alias("day"), "productId").distinct()


def co_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought by the same user on the same day: baskets and distinct users per pair."""
    pairs = count_pairs(baskets(spark, tables_dir), "userId", "day", "productId")
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "baskets", "users")


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: buyers, buyers who bought it again on a later day, and their share."""
    days = baskets(spark, tables_dir).groupBy("productId", "userId").agg(F.count(F.lit(1)).alias("_days"))
    per_product = days.groupBy("productId").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_days") >= 2, F.lit(1))).alias("repeat_buyers")
    )
    return per_product.withColumn("rate", F.col("repeat_buyers") / F.col("buyers"))


# ----------------------------------------------------------- reference SQL

_LOOKUP = (DECODED_TRANSACTIONS_CTES_SQL, USER_ROWS_CTES_SQL, PRODUCT_ROWS_CTES_SQL, ENRICH_LOOKUP_ROWS_CTES_SQL)
_DAY_SQL = "CAST(timezone('UTC', COALESCE(ts, \"timestamp\")) AS DATE)"
_TS_DAY_SQL = "CAST(timezone('UTC', ts) AS DATE)"

DAILY_REVENUE_BY_CATEGORY_SQL = reference_sql(
    f"""SELECT {_DAY_SQL} AS day, category, count(*) AS purchases, sum(amount)::BIGINT AS units,
       sum("totalPrice"::DOUBLE) AS revenue, count(DISTINCT "userId") AS buyers
FROM looked_up GROUP BY ALL""",
    *_LOOKUP,
)

TOP_PRODUCTS_PER_CATEGORY_SQL = reference_sql(
    """SELECT category, rank, "productId", revenue, units FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, "productId") AS INTEGER)
              AS rank
    FROM (SELECT category, "productId", sum("totalPrice"::DOUBLE) AS revenue, sum(amount)::BIGINT AS units
          FROM looked_up GROUP BY ALL))
WHERE rank <= 10""",
    *_LOOKUP,
)

USER_SPEND_SUMMARY_SQL = reference_sql(
    """SELECT "userId", count(*) AS purchases, sum(amount)::BIGINT AS units, sum("totalPrice"::DOUBLE) AS spend,
       count(*) FILTER (WHERE amount < 0) AS refunds, count(DISTINCT "productId") AS distinct_products,
       min(ts) AS first_purchase, max(ts) AS last_purchase
FROM looked_up GROUP BY ALL""",
    *_LOOKUP,
)

HOURLY_REVENUE_SQL = reference_sql(
    """SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, sum("totalPrice"::DOUBLE) AS revenue
FROM looked_up WHERE ts IS NOT NULL GROUP BY ALL""",
    *_LOOKUP,
)

USER_SPEND_SLIDING_24H_SQL = reference_sql(
    """SELECT "userId", s AS window_start, s + INTERVAL 24 HOUR AS window_end, count(*) AS purchases,
       sum("totalPrice"::DOUBLE) AS spend
FROM looked_up, LATERAL (SELECT unnest(generate_series(date_trunc('hour', ts) - INTERVAL 23 HOUR,
                                                       date_trunc('hour', ts), INTERVAL 1 HOUR)) AS s)
WHERE ts IS NOT NULL GROUP BY ALL""",
    *_LOOKUP,
)

PURCHASE_SESSIONS_SQL = reference_sql(
    """SELECT "userId", min(ts) AS session_start, max(ts) AS session_end, count(*) AS purchases,
       sum("totalPrice"::DOUBLE) AS spend
FROM (SELECT *, sum(new_session) OVER (PARTITION BY "userId" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "userId" ORDER BY ts) <= INTERVAL 30 MINUTE
                      THEN 0 ELSE 1 END AS new_session
            FROM looked_up WHERE ts IS NOT NULL))
GROUP BY "userId", session""",
    *_LOOKUP,
)

RETURNS_BY_CATEGORY_DAILY_SQL = reference_sql(
    f"""SELECT {_DAY_SQL} AS day, category, count(*) AS returns, (-sum(amount))::BIGINT AS units_returned,
       -sum("totalPrice"::DOUBLE) AS refunded
FROM looked_up WHERE amount < 0 GROUP BY ALL""",
    *_LOOKUP,
)

REVENUE_BY_PRICE_VERSION_SQL = reference_sql(
    """SELECT "productId", "unitPrice", count(*) AS purchases, sum(amount)::BIGINT AS units,
       sum("totalPrice"::DOUBLE) AS revenue, min(ts) AS first_sale, max(ts) AS last_sale
FROM looked_up GROUP BY ALL""",
    *_LOOKUP,
)

CATEGORY_SHARE_BY_USER_SQL = reference_sql(
    """SELECT "userId", category, spend, CASE WHEN total <> 0 THEN spend / total END AS share
FROM (SELECT *, sum(spend) OVER (PARTITION BY "userId") AS total
      FROM (SELECT "userId", category, sum("totalPrice"::DOUBLE) AS spend FROM looked_up GROUP BY ALL))""",
    *_LOOKUP,
)

TOP_CUSTOMERS_DAILY_SQL = reference_sql(
    f"""SELECT day, rank, "userId", spend, purchases FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY spend DESC NULLS LAST, "userId") AS INTEGER) AS rank
    FROM (SELECT {_DAY_SQL} AS day, "userId", sum("totalPrice"::DOUBLE) AS spend, count(*) AS purchases
          FROM looked_up GROUP BY ALL))
WHERE rank <= 10""",
    *_LOOKUP,
)

_USER_DAYS_SQL = f"""
user_days AS (SELECT DISTINCT "userId", {_TS_DAY_SQL} AS day FROM looked_up WHERE ts IS NOT NULL)"""

NEW_VS_RETURNING_DAILY_SQL = reference_sql(
    """SELECT day, count(*) AS buyers, count(*) FILTER (WHERE day = first_day) AS new_buyers,
       count(*) FILTER (WHERE day <> first_day) AS returning_buyers
FROM (SELECT *, min(day) OVER (PARTITION BY "userId") AS first_day FROM user_days) GROUP BY day""",
    *_LOOKUP,
    _USER_DAYS_SQL,
)

MONTHLY_COHORT_RETENTION_SQL = reference_sql(
    """SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_users
FROM (SELECT *, min(month) OVER (PARTITION BY "userId") AS cohort_month
      FROM (SELECT DISTINCT "userId", CAST(date_trunc('month', day) AS DATE) AS month FROM user_days)) m
JOIN (SELECT cohort_month AS c, count(*) AS cohort_size
      FROM (SELECT "userId", min(CAST(date_trunc('month', day) AS DATE)) AS cohort_month FROM user_days GROUP BY 1)
      GROUP BY 1) s ON s.c = m.cohort_month
GROUP BY cohort_month, month, cohort_size""",
    *_LOOKUP,
    _USER_DAYS_SQL,
)

RFM_SCORES_SQL = reference_sql(
    """SELECT "userId", recency_days, frequency, monetary,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                           - count(*) OVER (PARTITION BY recency_days)) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                           - count(*) OVER (PARTITION BY frequency)) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                           - count(*) OVER (PARTITION BY monetary)) / count(*) OVER ()) AS INTEGER) AS m_score
FROM (SELECT "userId",
             (epoch_us((SELECT max(ts) FROM looked_up)) - epoch_us(max(ts))) / 86400000000.0 AS recency_days,
             count(*) AS frequency, sum("totalPrice"::DOUBLE) AS monetary
      FROM looked_up WHERE ts IS NOT NULL GROUP BY "userId")""",
    *_LOOKUP,
)

_BASKETS_SQL = f"""
baskets AS (SELECT DISTINCT "userId", {_TS_DAY_SQL} AS day, "productId" FROM looked_up
            WHERE ts IS NOT NULL AND amount > 0)"""

CO_PURCHASED_PRODUCTS_SQL = reference_sql(
    """SELECT a."productId" AS product_a, b."productId" AS product_b, count(*) AS baskets,
       count(DISTINCT a."userId") AS users
FROM baskets a JOIN baskets b ON a."userId" = b."userId" AND a.day = b.day AND a."productId" < b."productId"
GROUP BY ALL""",
    *_LOOKUP,
    _BASKETS_SQL,
)

REPEAT_PURCHASE_RATE_SQL = reference_sql(
    """SELECT "productId", count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS rate
FROM (SELECT "productId", "userId", count(*) AS days FROM baskets GROUP BY ALL) GROUP BY ALL""",
    *_LOOKUP,
    _BASKETS_SQL,
)
