"""Bounded, repeatable samples of rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_sample(ids: DataFrame, rows: int, role: int) -> DataFrame:
    """At most ``rows`` ids, the same ones every time, marked with the role they play in training."""
    return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", F.lit(role).alias("role"))


def sampled_texts(documents: DataFrame, *samples: DataFrame) -> DataFrame:
    """``role, text`` of the sampled documents. Samples are bounded, so they are sent to every task."""
    chosen = samples[0]
    for sample in samples[1:]:
        chosen = chosen.unionAll(sample)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.dropna()), "doc_id").select("role", "text")
