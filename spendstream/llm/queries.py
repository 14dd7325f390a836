"""Run each text operator over the tables of a folder and report compact, checkable results.

The operators return texts, spans and ids; these queries reduce them to
counts and digests per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstream.llm import (
    decontamination,
    language_models,
    mixing,
    nearest_vectors,
    piece_codec,
    quality,
    set_join,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
    whitening,
)

SHARDS = 40
# A document counts as good from this score on.
GOOD = 0.7


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of near-equal bytes over all documents; copies of a text lie side by side."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long")
    rows = table(spark, tables_dir, "documents", "doc_id", "text")
    done = sharding.assign_shards(rows, SHARDS, text, F.col("doc_id"), size)
    # Sizes and digests are those of the texts that arrived in the shards.
    return done.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.mark_overlaps(
        table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        sha256(F.array_join("hit_items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages that repeat, and a digest of what it keeps."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents", "doc_id", "text"))
    blank = r"[\x20\x09-\x0D]+"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "), r"^ | \z", "")
    return kept.select("doc_id", "n_words", "n_removed", sha256(words).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = piece_codec.encode_texts(table(spark, tables_dir, "documents", "doc_id", "text"), model)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from four fifths of the labels."""
    documents = table(spark, tables_dir, "documents", "doc_id", "text")
    labels = table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out(5, 0))
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that learns from good and unlabelled ones."""
    documents = table(spark, tables_dir, "documents", "doc_id", "text")
    scored = quality.score_quality(documents, quality_model(spark, tables_dir, documents))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> quality.QualityModel:
    """Train on three quarters of the trusted labels; documents with any label never count as unlabelled."""
    labels = table(spark, tables_dir, "labels", "doc_id", "quality")
    good = labels.where((F.col("quality") == 1) & ~held_out(4, 2))
    return quality.train_quality(documents, good, labels)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document reads like the ones labelled good than like the whole corpus; lower is closer."""
    documents = table(spark, tables_dir, "documents", "doc_id", "text")
    good = table(spark, tables_dir, "labels", "doc_id", "quality").where("quality = 1")
    return language_models.score_texts(documents, good)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product, for every twentieth id, in steps of 1/64."""
    whole = nearest_vectors.whole_numbers(F.col("embedding"), 64)
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding").select("vec_id", whole.alias("vector"))
    return nearest_vectors.top_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of alike documents that each document belongs to."""
    return set_join.similar_groups(table(spark, tables_dir, "documents", "doc_id", "text"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    documents = table(spark, tables_dir, "documents", "doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, mixing.weights_by_rank(documents, [1, 2, 3]), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "passes", "source")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components, in steps of 1/1024."""
    vector = whitening.shifted_whole_numbers(F.col("embedding"), 1024, 100_000)
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding").select("vec_id", vector.alias("vector"))
    done = whitening.whiten(vectors, 8)
    parts = done.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in each document, with a digest of the groups."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    done = token_alignment.align_tokens(table(spark, tables_dir, "documents", "doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(sha256(F.col("groups")))
    return done.withColumn("groups_sha256", digest).drop("groups")
