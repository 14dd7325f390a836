"""The tables a deployment provides, by name, inside one tables folder.

A tables folder holds one Parquet dataset per table: the landed topics
``tx_topic`` and ``enriched_topic`` and the landed dimension rows
``user_feed`` and ``product_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstream.functions.codecs import decode_enriched, decode_transactions
from spendstream.session import configure
from spendstream.sources.dimension_files import read_product_feed, read_user_feed
from spendstream.sources.topics import read_landed_topic


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def transactions_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return _spread(read_landed_topic(spark, table_path(tables_dir, "tx_topic")))


def enriched_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return _spread(read_landed_topic(spark, table_path(tables_dir, "enriched_topic")))


def _spread(topic: DataFrame) -> DataFrame:
    """Deal a topic of fewer files than cores to all cores, so that parsing it isn't left to a few.

    Copies of a message are removed by the same columns later, without another
    shuffle. Topics of many files are parsed where they are read.
    """
    cores = topic.sparkSession.sparkContext.defaultParallelism
    return topic.repartition(cores, "partition", "offset") if len(topic.inputFiles()) < cores else topic


def user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_user_feed(spark, table_path(tables_dir, "user_feed"))


def product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_product_feed(spark, table_path(tables_dir, "product_feed"))


def accepted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transactions(transactions_topic(spark, tables_dir))


def accepted_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_enriched(enriched_topic(spark, tables_dir))


# ------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, registered as views
# under their names. Tests run each query's reference SQL and compare it with
# the Spark result. These fragments define the shared inputs: decoded
# messages, one per (partition, offset), and dimension rows, one per
# (file, line). Each is a list of CTEs that a query's SQL extends.

_TX_FIELD_NAMES = "'time', 'id', 'user_id', 'product_id', 'amount'"
_ENRICHED_FIELD_NAMES = (
    "'ts', 'id', 'userId', 'user', 'email', 'productId', 'product', 'category', 'amount', 'unitPrice', 'totalPrice'"
)
_TEXT_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"


def _lenient_int_sql(t: str, x: str) -> str:
    return f"""CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} AS HUGEINT)
             WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS HUGEINT)
             WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({x}), '[+-]?[0-9]{{1,30}}')
                  THEN TRY_CAST(trim({x}) AS HUGEINT) END"""


def _field_cols_sql(names: list[str]) -> str:
    cols = []
    for n in names:
        cols.append(f"CASE WHEN is_obj THEN json_type(s, '$.{n}') END AS t_{n}")
        cols.append(f"CASE WHEN is_obj THEN json_extract_string(s, '$.{n}') END AS x_{n}")
    return ",\n           ".join(cols)


def _ok_sql(n: str) -> str:
    return f"(t_{n} IS NULL OR t_{n} = 'NULL')"


DECODED_TRANSACTIONS_CTES_SQL = f"""
tx_text AS (
    SELECT DISTINCT "partition", "offset", "timestamp", value, TRY(decode(value)) AS s FROM tx_topic
),
tx_obj AS (
    SELECT *, COALESCE(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_obj FROM tx_text
),
tx_fields AS (
    SELECT *,
           {_field_cols_sql(["time", "id", "user_id", "product_id", "amount"])},
           CASE WHEN is_obj THEN len(list_filter(json_keys(s), lambda k: k NOT IN ({_TX_FIELD_NAMES}))) > 0 END
               AS has_unknown
    FROM tx_obj
),
tx_values AS (
    SELECT *,
           {_lenient_int_sql("t_amount", "x_amount")} AS amount_whole,
           CASE WHEN t_time = 'VARCHAR'
                 AND regexp_full_match(x_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')
                THEN try_strptime(x_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS time_parsed
    FROM tx_fields
),
tx_classified AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT is_obj THEN 'bad_json'
                WHEN has_unknown THEN 'unknown_field'
                WHEN NOT ({_ok_sql("amount")} OR amount_whole BETWEEN -2147483648 AND 2147483647) THEN 'bad_amount'
                WHEN NOT ({_ok_sql("time")} OR time_parsed IS NOT NULL) THEN 'bad_time'
                WHEN NOT (({_ok_sql("id")} OR t_id IN {_TEXT_TYPES})
                      AND ({_ok_sql("user_id")} OR t_user_id IN {_TEXT_TYPES})
                      AND ({_ok_sql("product_id")} OR t_product_id IN {_TEXT_TYPES})) THEN 'bad_field'
           END AS reason,
           timezone('UTC', time_parsed) AS "time",
           CASE WHEN t_id IN {_TEXT_TYPES} THEN x_id END AS id,
           CASE WHEN t_user_id IN {_TEXT_TYPES} THEN x_user_id END AS user_id,
           CASE WHEN t_product_id IN {_TEXT_TYPES} THEN x_product_id END AS product_id,
           CAST(CASE WHEN amount_whole BETWEEN -2147483648 AND 2147483647 THEN amount_whole END AS INTEGER) AS amount
    FROM tx_values
),
tx AS (
    SELECT "partition", "offset", "timestamp", "time", id, user_id, product_id, amount
    FROM tx_classified WHERE reason IS NULL
)"""

_FLOAT_TEXT = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _float_sql(n: str) -> str:
    return f"""CASE WHEN {_ok_sql(n)} THEN CAST(0.0 AS FLOAT)
                WHEN t_{n} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(x_{n} AS FLOAT)
                WHEN t_{n} = 'VARCHAR' AND regexp_full_match(trim(x_{n}), {_FLOAT_TEXT})
                    THEN TRY_CAST(trim(x_{n}) AS FLOAT) END"""


_ENRICHED_TEXT = ["id", "userId", "user", "email", "productId", "product", "category"]

DECODED_ENRICHED_CTES_SQL = f"""
en_text AS (
    SELECT DISTINCT "partition", "offset", "timestamp", value, TRY(decode(value)) AS s FROM enriched_topic
),
en_obj AS (
    SELECT *, COALESCE(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_obj FROM en_text
),
en_fields AS (
    SELECT *,
           {_field_cols_sql(["ts", *_ENRICHED_TEXT, "amount", "unitPrice", "totalPrice"])},
           CASE WHEN is_obj THEN len(list_filter(json_keys(s), lambda k: k NOT IN ({_ENRICHED_FIELD_NAMES}))) > 0 END
               AS has_unknown
    FROM en_obj
),
en_values AS (
    SELECT *,
           {_lenient_int_sql("t_amount", "x_amount")} AS amount_whole,
           CASE WHEN t_ts = 'VARCHAR'
                 AND regexp_full_match(x_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}(Z|[+]0000)')
                THEN try_strptime(left(x_ts, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS ts_parsed,
           {_float_sql("unitPrice")} AS unit_price,
           {_float_sql("totalPrice")} AS total_price
    FROM en_fields
),
en_classified AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT is_obj THEN 'bad_json'
                WHEN has_unknown THEN 'unknown_field'
                WHEN NOT ({_ok_sql("amount")} OR amount_whole BETWEEN -2147483648 AND 2147483647) THEN 'bad_amount'
                WHEN NOT ({_ok_sql("ts")} OR ts_parsed IS NOT NULL) THEN 'bad_time'
                WHEN NOT ({" AND ".join(f"({_ok_sql(n)} OR t_{n} IN {_TEXT_TYPES})" for n in _ENRICHED_TEXT)}
                          AND unit_price IS NOT NULL AND total_price IS NOT NULL) THEN 'bad_field'
           END AS reason,
           timezone('UTC', ts_parsed) AS ts,
           {", ".join(f'CASE WHEN t_{n} IN {_TEXT_TYPES} THEN x_{n} END AS "{n}"' for n in _ENRICHED_TEXT)},
           CAST(CASE WHEN amount_whole BETWEEN -2147483648 AND 2147483647 THEN amount_whole END AS INTEGER) AS amount,
           unit_price AS "unitPrice",
           total_price AS "totalPrice"
    FROM en_values
),
en AS (
    SELECT "partition", "offset", "timestamp", ts, id, "userId", "user", email, "productId", product, category,
           amount, "unitPrice", "totalPrice"
    FROM en_classified WHERE reason IS NULL
)"""

USER_ROWS_CTES_SQL = """
usr AS (
    SELECT DISTINCT customer_id, name, mail, file, file_time, line FROM user_feed
)"""

PRODUCT_ROWS_CTES_SQL = """
prod AS (
    SELECT DISTINCT prod_id, product, category, price, file, file_time, line FROM product_feed
)"""


def reference_sql(body: str, *ctes: str) -> str:
    """A full reference query: the named CTE fragments, then ``body``."""
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + body
