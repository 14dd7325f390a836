"""Turn raw documents into token ids for training, in five stages.

Junk goes, one document of each group of near copies stays, passages that
repeat across documents are removed, as are passages of evaluation items, and
what is left is encoded. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.llm import decontamination, piece_codec, quality, queries, set_join, substring_dedup
from spendstream.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = queries.quality_model(spark, sf_dir, docs)
    return quality.score_quality(docs, model, "_score").where(F.col("_score") >= queries.GOOD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id; rows without an id stay."""
    groups = set_join.similar_groups(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    first = docs.join(kept.hint("shuffle_hash"), F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that occur in two places."""
    return _same_columns(substring_dedup.remove_repeats(docs), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what documents share with evaluation items."""
    items = queries.table(spark, sf_dir, "benchmark", "item_id", "text")
    return _same_columns(decontamination.remove_overlaps(docs, items), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = piece_codec.encode_texts(docs.select("doc_id", "text"), model)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return done.select("doc_id", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes_exactly"))


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns the stage was given, with the length of the text brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; intermediate tables lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        at = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
