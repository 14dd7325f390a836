"""Jobs over the user and product CSV rows: current tables, history and validation.

Arrival order of dimension rows is ``(file_time, file, line)``. Keys are the
id text exactly as written, so ``' 2001234'``, ``'02001234'`` and
``'2001234'`` are three keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.operators.ordered import rank_within_key, with_following, with_previous
from spendstream.plans.tables import PRODUCT_ROWS_CTES_SQL, USER_ROWS_CTES_SQL, product_rows, reference_sql, user_rows

ARRIVAL = ["file_time", "file", "line"]


def latest_per_key(rows: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Last write wins: per non-null key, the whole latest row by arrival.

    ``max_by`` is a partial aggregation, so a key with many versions is
    reduced before the shuffle. Merging files one at a time in arrival order
    gives the same table, because the latest row of the union is the latest
    of the latest rows.
    """
    latest = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*payload, "file_time"), F.struct(*ARRIVAL)).alias("_row"))
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in payload], F.col("_row.file_time"))


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-users table: latest whole row per user id."""
    return latest_per_key(user_rows(spark, tables_dir), "customer_id", ["name", "mail"])


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-products table: latest whole row per product id."""
    return latest_per_key(product_rows(spark, tables_dir), "prod_id", ["product", "category", "price"])


def user_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user row as a version with its validity interval."""
    rows = user_rows(spark, tables_dir).where(F.col("customer_id").isNotNull())
    ranked = rank_within_key(rows, "customer_id", ARRIVAL, "version")
    versions = with_following(ranked, "customer_id", "version", ["file_time"])
    return versions.select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        "name",
        "mail",
        F.col("file_time").alias("valid_from"),
        F.col("next_file_time").alias("valid_to"),
        F.col("next_file_time").isNull().alias("is_current"),
    )


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods per product: runs of equal consecutive prices, with when each began and ended."""
    rows = product_rows(spark, tables_dir).where(F.col("prod_id").isNotNull())
    ranked = rank_within_key(rows, "prod_id", ARRIVAL, "_rank")
    paired = with_previous(ranked, "prod_id", "_rank", ["price"])
    starts = paired.where((F.col("_rank") == 1) | ~F.col("price").eqNullSafe(F.col("previous_price")))
    periods = rank_within_key(starts.select("prod_id", "price", "file_time", "_rank"), "prod_id", ["_rank"], "period")
    periods = with_following(periods, "prod_id", "period", ["file_time"])
    return periods.select(
        "prod_id",
        F.col("period").cast("int").alias("period"),
        "price",
        F.col("file_time").alias("valid_from"),
        F.col("next_file_time").alias("valid_to"),
    )


def _problems(checks: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull())


_CANONICAL_ID = r"^[1-9][0-9]*\z"


def validate_user_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user CSV row and problem: missing or malformed ids, names and mails, shared mails."""
    rows = user_rows(spark, tables_dir)
    norm = F.lower(F.trim(F.col("mail")))
    sharing = (
        rows.where(F.col("customer_id").isNotNull() & F.col("mail").isNotNull())
        .groupBy(norm.alias("_mail"))
        .agg(F.count_distinct("customer_id").alias("_ids"))
    )
    joined = rows.join(sharing, norm == F.col("_mail"), "left")
    mail = F.col("mail")
    bad_mail = mail.isNotNull() & (
        (F.size(F.split(mail, "@", -1)) != 2) | mail.rlike(r"\s") | ~F.split(mail, "@", -1).getItem(1).contains(".")
    )
    shared = F.when(F.col("customer_id").isNull(), F.col("_ids") >= 1).otherwise(F.col("_ids") >= 2)
    problems = _problems(
        [
            ("null_id", F.col("customer_id").isNull()),
            ("bad_id", F.col("customer_id").isNotNull() & ~F.col("customer_id").rlike(_CANONICAL_ID)),
            ("null_name", F.col("name").isNull()),
            ("null_mail", mail.isNull()),
            ("bad_mail", bad_mail),
            ("shared_mail", F.coalesce(shared, F.lit(False))),
        ]
    )
    return joined.select("file", "line", "customer_id", F.explode(problems).alias("problem"))


def validate_product_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product CSV row and problem: ids, names, categories and prices that break matching or pricing."""
    rows = product_rows(spark, tables_dir)
    category = F.col("category")
    problems = _problems(
        [
            ("null_id", F.col("prod_id").isNull()),
            ("bad_id", F.col("prod_id").isNotNull() & ~F.col("prod_id").rlike(_CANONICAL_ID)),
            ("null_product", F.col("product").isNull()),
            ("null_category", category.isNull()),
            ("category_case", category.isNotNull() & (category != F.lower(category))),
            ("null_price", F.col("price").isNull()),
            ("non_positive_price", F.col("price").isNotNull() & ((F.col("price") <= 0) | F.isnan("price"))),
        ]
    )
    return rows.select("file", "line", "prod_id", F.explode(problems).alias("problem"))


# ----------------------------------------------------------- reference SQL

STREAM_USER_FILES_SQL = reference_sql("SELECT * FROM usr", USER_ROWS_CTES_SQL)
STREAM_PRODUCT_FILES_SQL = reference_sql("SELECT * FROM prod", PRODUCT_ROWS_CTES_SQL)

CURRENT_USERS_SQL = reference_sql(
    """SELECT customer_id, name, mail, file_time FROM usr WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_time DESC, file DESC, line DESC) = 1""",
    USER_ROWS_CTES_SQL,
)

CURRENT_PRODUCTS_SQL = reference_sql(
    """SELECT prod_id, product, category, price, file_time FROM prod WHERE prod_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY file_time DESC, file DESC, line DESC) = 1""",
    PRODUCT_ROWS_CTES_SQL,
)

USER_HISTORY_SCD2_SQL = reference_sql(
    """SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, mail, file_time AS valid_from,
       lead(file_time) OVER w AS valid_to, lead(file_time) OVER w IS NULL AS is_current
FROM usr WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY file_time, file, line)""",
    USER_ROWS_CTES_SQL,
)

PRODUCT_PRICE_HISTORY_SQL = reference_sql(
    """SELECT prod_id, CAST(row_number() OVER w AS INTEGER) AS period, price, file_time AS valid_from,
       lead(file_time) OVER w AS valid_to
FROM (SELECT *, lag(price) OVER (PARTITION BY prod_id ORDER BY file_time, file, line) AS prev,
             row_number() OVER (PARTITION BY prod_id ORDER BY file_time, file, line) AS rn
      FROM prod WHERE prod_id IS NOT NULL)
WHERE rn = 1 OR price IS DISTINCT FROM prev
WINDOW w AS (PARTITION BY prod_id ORDER BY file_time, file, line)""",
    PRODUCT_ROWS_CTES_SQL,
)

VALIDATE_USER_FILES_SQL = reference_sql(
    """SELECT file, line, customer_id, problem FROM (
    SELECT u.*, s.ids FROM usr u LEFT JOIN (
        SELECT lower(trim(mail)) AS m, count(DISTINCT customer_id) AS ids FROM usr
        WHERE customer_id IS NOT NULL AND mail IS NOT NULL GROUP BY 1) s ON lower(trim(u.mail)) = s.m
), LATERAL (
    SELECT 'null_id' AS problem WHERE customer_id IS NULL
    UNION ALL SELECT 'bad_id' WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '[1-9][0-9]*')
    UNION ALL SELECT 'null_name' WHERE name IS NULL
    UNION ALL SELECT 'null_mail' WHERE mail IS NULL
    UNION ALL SELECT 'bad_mail' WHERE mail IS NOT NULL AND (len(string_split(mail, '@')) <> 2
        OR regexp_matches(mail, '\\s') OR NOT contains(string_split(mail, '@')[2], '.'))
    UNION ALL SELECT 'shared_mail' WHERE (customer_id IS NULL AND ids >= 1) OR (customer_id IS NOT NULL AND ids >= 2)
)""",
    USER_ROWS_CTES_SQL,
)

VALIDATE_PRODUCT_FILES_SQL = reference_sql(
    """SELECT file, line, prod_id, problem FROM prod, LATERAL (
    SELECT 'null_id' AS problem WHERE prod_id IS NULL
    UNION ALL SELECT 'bad_id' WHERE prod_id IS NOT NULL AND NOT regexp_full_match(prod_id, '[1-9][0-9]*')
    UNION ALL SELECT 'null_product' WHERE product IS NULL
    UNION ALL SELECT 'null_category' WHERE category IS NULL
    UNION ALL SELECT 'category_case' WHERE category IS NOT NULL AND category <> lower(category)
    UNION ALL SELECT 'null_price' WHERE price IS NULL
    UNION ALL SELECT 'non_positive_price' WHERE price IS NOT NULL AND (price <= 0 OR isnan(price))
)""",
    PRODUCT_ROWS_CTES_SQL,
)
