"""Compare a Spark result with the same query's reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tx_topic", "enriched_topic", "user_feed", "product_feed"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normal(value, kind: str):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if kind == "float32":
        return float(np.float32(value))
    if kind == "float64":
        return float(f"{float(value):.9g}")
    if kind == "time":
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(value, datetime.date):
        return pd.Timestamp(value).value // 1000
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _kinds(pdf: pd.DataFrame) -> dict[str, str]:
    kinds = {}
    for c, dt in pdf.dtypes.items():
        s = str(dt)
        if s == "float32":
            kinds[c] = "float32"
        elif s.startswith("float"):
            kinds[c] = "float64"
        elif s.startswith("datetime"):
            kinds[c] = "time"
        else:
            kinds[c] = "other"
    return kinds


def rows_of(pdf: pd.DataFrame, float32_cols: set[str]) -> Counter:
    kinds = _kinds(pdf)
    for c in float32_cols:
        kinds[c] = "float32"
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_normal(v, kinds[c]) for v, c in zip(rec, pdf.columns))] += 1
    return out


def compare(spark_df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert equal column names and equal row multisets."""
    left = spark_df.toPandas()
    right = duck(tables_dir).execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    keep = [c for c in left.columns if c not in ignore]
    left, right = left[keep], right[keep]
    f32 = {f.name for f in spark_df.schema.fields if f.dataType.simpleString() == "float" and f.name in keep}
    a, b = rows_of(left, f32), rows_of(right, f32)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs reference {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
