"""The interactive SQL script: three tables, seven statements.

The script registers a customers and a products table over the dimension
CSV rows and a transactions table over the topic, all with integer ids, then
runs two scans, a scan of the topic, an equality filter, a per-user count and
two left joins. Here the tables are temporary views and every statement is
a function; the count's changelog form is derived from the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.functions.codecs import decode_sql_transactions
from spendstream.functions.text_keys import decimal_int32
from spendstream.operators import enrich
from spendstream.operators.ordered import rank_within_key
from spendstream.operators.running import count_changes
from spendstream.plans.tables import (
    DECODED_TRANSACTIONS_CTES_SQL,
    product_rows,
    reference_sql,
    transactions_topic,
    user_rows,
)

# The script's filter names one user id; by default the busiest account
# (the shared guest checkout), which every day of data contains.
DEFAULT_FILTER_USER = 1000

SQL_TRANSACTION_COLUMNS = ["id", "user_id", "amount", "product_id", "time"]


def sql_transaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL-typed transactions with their message's partition, offset and time."""
    return decode_sql_transactions(transactions_topic(spark, tables_dir))


def sql_transactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions table, registered as the view ``transactions``."""
    df = sql_transaction_rows(spark, tables_dir).select(*SQL_TRANSACTION_COLUMNS)
    df.createOrReplaceTempView("transactions")
    return df


def sql_customers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user CSV row with an integer id, registered as the view ``customers``."""
    df = user_rows(spark, tables_dir).select(
        decimal_int32(F.col("customer_id")).alias("user_id"), "name", F.col("mail").alias("email")
    )
    df.createOrReplaceTempView("customers")
    return df


def sql_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product CSV row with an integer id, registered as the view ``products``."""
    df = product_rows(spark, tables_dir).select(
        decimal_int32(F.col("prod_id")).alias("product_id"), "product", "category", F.col("price").cast("float")
    )
    df.createOrReplaceTempView("products")
    return df


def filter_by_user(spark: SparkSession, tables_dir: str, user_id: int = DEFAULT_FILTER_USER) -> DataFrame:
    """All transactions of one integer user id; a null id never matches."""
    return sql_transactions_table(spark, tables_dir).where(F.col("user_id") == F.lit(user_id))


def count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled per-user transaction counts; null ids form one group."""
    return sql_transactions_table(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions_count")
    )


def count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog of the running per-user count: ``+I`` for a first row, then ``-U``/``+U`` pairs."""
    rows = sql_transaction_rows(spark, tables_dir)
    ranked = rank_within_key(rows, "user_id", ["timestamp", "partition", "offset"], "_k")
    return count_changes(ranked)


def left_join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with every customer row of its integer user id, or one null row."""
    return enrich.left_join_customers(
        sql_transaction_rows(spark, tables_dir), sql_customers_table(spark, tables_dir)
    )


def left_join_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The script's enrichment: two left joins by integer ids, priced in 32 bits."""
    return enrich.left_join_enrich(
        sql_transaction_rows(spark, tables_dir),
        sql_customers_table(spark, tables_dir),
        sql_products_table(spark, tables_dir),
    )


def sql_session(spark: SparkSession, tables_dir: str, user_id: int = DEFAULT_FILTER_USER) -> DataFrame:
    """Register ``customers``, ``products`` and ``transactions`` for SQL, and size up the script's answers.

    One row per statement of the script: its number, the table it gives, and how
    many rows that has.
    """
    tables = {
        "customers": sql_customers_table(spark, tables_dir),
        "products": sql_products_table(spark, tables_dir),
        "transactions": sql_transactions_table(spark, tables_dir),
        "transactions of one user": filter_by_user(spark, tables_dir, user_id),
        "transactions per user": count_by_user(spark, tables_dir),
        "transactions with customers": left_join_customers(spark, tables_dir),
        "priced transactions": left_join_enrich(spark, tables_dir),
    }
    sizes = [
        table.agg(F.lit(number).alias("statement"), F.lit(name).alias("answer"), F.count(F.lit(1)).alias("rows"))
        for number, (name, table) in enumerate(tables.items(), start=1)
    ]
    return reduce(DataFrame.unionAll, sizes)


# ----------------------------------------------------------- reference SQL


def _int_sql(t: str, x: str, low: str, high: str, as_type: str) -> str:
    whole = f"""(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} AS HUGEINT)
             WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS HUGEINT)
             WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({x}), '[+-]?[0-9]{{1,30}}')
                  THEN TRY_CAST(trim({x}) AS HUGEINT) END)"""
    return f"CAST(CASE WHEN {whole} BETWEEN {low} AND {high} THEN {whole} END AS {as_type})"


SQL_TRANSACTIONS_CTES_SQL = f"""
sqltx AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN t_id IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN x_id END AS id,
           {_int_sql("t_user_id", "x_user_id", "-2147483648", "2147483647", "INTEGER")} AS user_id,
           {_int_sql("t_amount", "x_amount", "-9223372036854775808", "9223372036854775807", "BIGINT")} AS amount,
           {_int_sql("t_product_id", "x_product_id", "-2147483648", "2147483647", "INTEGER")} AS product_id,
           CASE WHEN t_time IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN x_time END AS "time"
    FROM tx_fields WHERE is_obj
)"""

_INT_TEXT_SQL = """CAST(CASE WHEN TRY_CAST(CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
        '[+-]?[0-9]{{1,30}}') THEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END AS HUGEINT)
        BETWEEN -2147483648 AND 2147483647
    THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS HUGEINT) END AS INTEGER)"""

SQL_CUSTOMERS_CTES_SQL = f"""
customers AS (
    SELECT {_INT_TEXT_SQL.format(c="customer_id")} AS user_id, name, mail AS email
    FROM (SELECT DISTINCT customer_id, name, mail, file, line FROM user_feed)
)"""

SQL_PRODUCTS_CTES_SQL = f"""
products AS (
    SELECT {_INT_TEXT_SQL.format(c="prod_id")} AS product_id, product, category, price
    FROM (SELECT DISTINCT prod_id, product, category, price, file, line FROM product_feed)
)"""

# Only the field-typing steps of the decoded-transaction fragment are needed.
_TX_FIELDS_CTES_SQL = DECODED_TRANSACTIONS_CTES_SQL.split("tx_values AS")[0].rstrip().rstrip(",")

SQL_TRANSACTIONS_TABLE_SQL = reference_sql(
    "SELECT id, user_id, amount, product_id, \"time\" FROM sqltx", _TX_FIELDS_CTES_SQL, SQL_TRANSACTIONS_CTES_SQL
)
SQL_CUSTOMERS_TABLE_SQL = reference_sql("SELECT * FROM customers", SQL_CUSTOMERS_CTES_SQL)
SQL_PRODUCTS_TABLE_SQL = reference_sql("SELECT * FROM products", SQL_PRODUCTS_CTES_SQL)

FILTER_BY_USER_SQL = reference_sql(
    f'SELECT id, user_id, amount, product_id, "time" FROM sqltx WHERE user_id = {DEFAULT_FILTER_USER}',
    _TX_FIELDS_CTES_SQL,
    SQL_TRANSACTIONS_CTES_SQL,
)
COUNT_BY_USER_SQL = reference_sql(
    "SELECT user_id, count(*) AS transactions_count FROM sqltx GROUP BY user_id",
    _TX_FIELDS_CTES_SQL,
    SQL_TRANSACTIONS_CTES_SQL,
)
COUNT_CHANGELOG_SQL = reference_sql(
    """SELECT "partition", "offset", c.op, user_id, c.n AS transactions_count
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset") AS k FROM sqltx),
     LATERAL (SELECT '+I' AS op, 1::BIGINT AS n WHERE k = 1
              UNION ALL SELECT '-U', k - 1 WHERE k > 1
              UNION ALL SELECT '+U', k WHERE k > 1) c""",
    _TX_FIELDS_CTES_SQL,
    SQL_TRANSACTIONS_CTES_SQL,
)
LEFT_JOIN_CUSTOMERS_SQL = reference_sql(
    "SELECT t.id, t.user_id, c.name, t.amount, t.product_id FROM sqltx t LEFT JOIN customers c ON t.user_id = c.user_id",
    _TX_FIELDS_CTES_SQL,
    SQL_TRANSACTIONS_CTES_SQL,
    SQL_CUSTOMERS_CTES_SQL,
)
LEFT_JOIN_ENRICH_SQL = reference_sql(
    """SELECT t.id, t.user_id, c.name, t.product_id, p.product, p.category, t.amount, p.price,
       (t.amount::FLOAT * p.price)::FLOAT AS total
FROM sqltx t LEFT JOIN customers c ON t.user_id = c.user_id LEFT JOIN products p ON t.product_id = p.product_id""",
    _TX_FIELDS_CTES_SQL,
    SQL_TRANSACTIONS_CTES_SQL,
    SQL_CUSTOMERS_CTES_SQL,
    SQL_PRODUCTS_CTES_SQL,
)
