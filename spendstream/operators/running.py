"""Running counts, watermarks and first arrivals of purchases, for batch and live jobs alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.operators.ordered import max_of_earlier


def count_changes(ranked: DataFrame) -> DataFrame:
    """The changes of a running count per user, from each purchase's place ``_k`` among its user's.

    ``+I`` for the first, then ``-U`` with the old count and ``+U`` with the new one.
    """
    change = lambda op, count: F.struct(F.lit(op).alias("op"), count.cast("bigint").alias("transactions_count"))
    k = F.col("_k")
    changes = F.when(k == 1, F.array(change("+I", k))).otherwise(F.array(change("-U", k - 1), change("+U", k)))
    return ranked.select("partition", "offset", "user_id", F.explode(changes).alias("_c")).select(
        "partition", "offset", "_c.op", "user_id", "_c.transactions_count"
    )


def flag_late(purchases: DataFrame, delay_seconds: int, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``watermark`` and ``is_late`` to purchases.

    The watermark trails the largest event time before a purchase in its
    partition. ``earlier`` has each partition's largest ``time`` so far.
    """
    flagged = max_of_earlier(purchases, "partition", ["offset"], "time", "_max_before")
    if earlier is not None:
        known = earlier.select(F.col("partition").alias("_partition"), F.col("time").alias("_known"))
        flagged = flagged.join(F.broadcast(known), F.col("partition") == F.col("_partition"), "left")
        flagged = flagged.withColumn("_max_before", F.greatest("_max_before", "_known"))
    watermark = F.col("_max_before") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    is_late = F.coalesce(F.col("time") < watermark, F.lit(False))
    return flagged.select(*purchases.columns, watermark.alias("watermark"), is_late.alias("is_late"))


def first_arrivals(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep each non-null id's first row by (timestamp, partition, offset); keep all null-id rows.

    ``min_by`` over the arrival order is a partial aggregation, so an id
    repeated many times is reduced map-side before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset")
    firsts = (
        rows.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min_by(F.struct(*rows.columns), order).alias("_first"))
        .select("_first.*")
    )
    return firsts.unionByName(rows.where(F.col(id_col).isNull()))
