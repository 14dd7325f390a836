"""Top-k per group and scores by rank, without one task holding a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstream.operators.ordered import rank_within_key

TOP_K_BUCKETS = 64


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, tie_key: str, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    Two rounds: rows are first ranked inside (group, hash bucket of
    ``tie_key``) and only each bucket's first ``k`` survive; the final rank
    runs over at most ``k x buckets`` candidates per group. A group with
    millions of members therefore never sorts in one task.
    """
    bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(TOP_K_BUCKETS))
    pre = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = pre.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def count_strictly_worse(df: DataFrame, value: str, id_col: str, higher_is_better: bool, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows have a strictly worse ``value``.

    Rows are ranked from worst to best over the whole table (range-split, so
    no single task sorts everything); the rows tied on a value share the
    rank of the first of them, and that rank minus one counts the strictly
    worse rows. A null value is worse than any other.
    """
    direction = F.col(value).asc_nulls_first() if higher_is_better else F.col(value).desc_nulls_first()
    keyed = df.withColumn("_all", F.lit(0))
    ranked = rank_within_key(keyed, "_all", [direction, F.col(id_col).asc()], "_rank")
    firsts = ranked.groupBy(F.col(value).alias("_tied")).agg(F.min("_rank").alias("_first_rank"))
    joined = ranked.join(firsts, F.col(value).eqNullSafe(F.col("_tied")))
    return joined.withColumn(out_col, F.col("_first_rank") - 1).drop("_all", "_rank", "_first_rank", "_tied")
