"""Position and predecessor of each row within its key, without one task per key.

A window ``partitionBy(key).orderBy(...)`` sends all rows of a key to one
task, so a key holding a third of the data becomes a third of the job on one
core. Here rows are range-partitioned on ``(key, order...)`` instead, which
splits a hot key over many tasks; each task numbers its rows in sorted order,
and a small table of per-split counts turns local numbers into positions
within the key. The predecessor of a row is then an equi-join on
``(key, position)``, whose pairs are unique and spread evenly.

Range bounds are sampled from the input, whose row order after a shuffle is
not fixed, so two reads of the same range-partitioned rows may place them in
different splits. The tagged rows are therefore written once to the
checkpoint folder and both the per-split summary and the rows read that
copy; a lost executor then re-reads the checkpoint instead of re-deriving
the splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstream.session import cut_lineage


def _order_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def rank_within_key(
    df: DataFrame, key: str, order: list[Column | str], rank_col: str = "rank", num_partitions: int | None = None
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its key.

    ``order`` must be unique within a key for the result to be deterministic.
    A null key is a group of its own.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    ranged = df.repartitionByRange(parts, F.col(key), *cols).sortWithinPartitions(F.col(key), *cols)
    tagged = cut_lineage(
        ranged.withColumn("_split", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    # One row per (split, key): at most (#keys + #splits) rows in total.
    splits = tagged.groupBy("_split", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = splits.select(F.col("_split").alias("_s_split"), F.col(key).alias("_s_key"), "_before", "_first")
    joined = tagged.join(offsets, (F.col("_split") == F.col("_s_split")) & F.col(key).eqNullSafe(F.col("_s_key")))
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return joined.withColumn(rank_col, rank).drop("_split", "_pos", "_before", "_first", "_s_split", "_s_key")


def with_previous(
    ranked: DataFrame, key: str, rank_col: str, columns: list[str], prefix: str = "previous_"
) -> DataFrame:
    """Add the ``columns`` of the row ranked just before each row of its key.

    The first row of a key gets nulls. The join is on ``(key, rank)``, a
    unique pair, so a hot key spreads over all join tasks.
    """
    prev = ranked.select(
        F.col(key).alias("_pk"),
        (F.col(rank_col) + 1).alias("_pr"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = F.col(key).eqNullSafe(F.col("_pk")) & (F.col(rank_col) == F.col("_pr"))
    return ranked.join(prev, cond, "left").drop("_pk", "_pr")


def with_following(
    ranked: DataFrame, key: str, rank_col: str, columns: list[str], prefix: str = "next_"
) -> DataFrame:
    """Add the ``columns`` of the row ranked just after each row of its key (nulls for the last)."""
    nxt = ranked.select(
        F.col(key).alias("_nk"),
        (F.col(rank_col) - 1).alias("_nr"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = F.col(key).eqNullSafe(F.col("_nk")) & (F.col(rank_col) == F.col("_nr"))
    return ranked.join(nxt, cond, "left").drop("_nk", "_nr")


def max_of_earlier(
    df: DataFrame, key: str, order: list[Column | str], value: str, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: the largest non-null ``value`` among earlier rows of the same key.

    A running maximum is associative, so it is computed in parallel even when
    a key (such as one topic partition) holds most of the data: rows are
    range-partitioned on ``(key, order)``; each split computes the maximum
    over its own earlier rows, and the maxima of whole earlier splits of the
    same key (a table of one row per split and key) supply the rest.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    ranged = cut_lineage(df.repartitionByRange(parts, F.col(key), *cols).withColumn("_split", F.spark_partition_id()))
    within = Window.partitionBy("_split", key).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(within))
    splits = ranged.groupBy("_split", key).agg(F.max(value).alias("_split_max"))
    earlier = Window.partitionBy(key).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    carry = splits.select(
        F.col("_split").alias("_c_split"), F.col(key).alias("_c_key"), F.max("_split_max").over(earlier).alias("_carry")
    )
    joined = local.join(carry, (F.col("_split") == F.col("_c_split")) & F.col(key).eqNullSafe(F.col("_c_key")))
    result = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out_col, result).drop("_split", "_local", "_c_split", "_c_key", "_carry")
