"""Joining large fact streams to dimension tables.

The dimension is broadcast only after its row count has been checked against
a limit. Beyond the limit the join is shuffled; keys that hold a large share
of the facts (a guest-checkout account, a best-selling product) are then
salted: their fact rows are spread over several buckets by a hash of the row,
and their few dimension rows are copied into every bucket, so no single task
receives a hot key's whole share. Adaptive execution's skew-join split stays
enabled as a second line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstream.session import broadcast_row_limit, cut_lineage

# A key is hot when it holds at least this share of the fact rows. At most
# 1/HOT_KEY_SHARE keys can qualify, which bounds what is collected.
HOT_KEY_SHARE = 0.002
SALT_BUCKETS = 32


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (default: the session limit)."""
    limit = broadcast_row_limit(dim.sparkSession) if max_rows is None else max_rows
    if limit <= 0:
        return False
    return dim.limit(limit + 1).count() <= limit


def hot_keys(facts: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null keys holding at least ``share`` of the rows of ``facts``.

    Counting is a partial aggregation (one row per key per task before the
    shuffle). The result has at most ``1/share`` keys by construction.
    """
    total = facts.count()
    if total == 0:
        return []
    threshold = max(2, math.ceil(total * share))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = counts.where(F.col("count") >= threshold).limit(int(1 / share) + 1)
    return [row[key] for row in hot.collect()]


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    condition: Column | None = None,
    row_id: list[str] | None = None,
    max_broadcast_rows: int | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``facts.fact_key = dim.dim_key`` (plus ``condition``).

    ``dim`` columns must not share names with ``facts`` columns. ``row_id``
    names fact columns that identify a row (used to spread hot keys).
    """
    on = F.col(fact_key) == F.col(dim_key)
    if condition is not None:
        on = on & condition
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), on, how)
    if facts.isStreaming:
        # A stream-static join: the static side is re-read each micro-batch.
        return facts.join(dim, on, how)

    # Counting the keys and joining both read the facts: they are computed once.
    facts = cut_lineage(facts)
    hot = hot_keys(facts, fact_key)
    if not hot:
        return facts.join(dim, on, how)
    is_hot_fact = F.col(fact_key).isin(hot)
    identity = [F.col(c) for c in (row_id or facts.columns)]
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot_fact, F.pmod(F.xxhash64(*identity), F.lit(salt_buckets))).otherwise(F.lit(0))
    )
    copies = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_dim = dim.withColumn("_dim_salt", F.explode(copies))
    joined = salted_facts.join(salted_dim, on & (F.col("_salt") == F.col("_dim_salt")), how)
    return joined.drop("_salt", "_dim_salt")
