"""User and product rows from headerless CSV files.

Each row carries where it came from: the file path, the time the file
appeared (its modification time) and its 1-based line. That provenance is the
arrival order used by the lookup enrichment and by every last-write-wins
table, so it is kept as ordinary columns.

Two forms are supported: a landed feed table that already holds the rows with
their provenance, and a folder of raw CSV files, read in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendstream.schemas import FILE_PROVENANCE, PRODUCT_CSV, USER_CSV

USER_FEED_COLUMNS = [f.name for f in USER_CSV.fields] + FILE_PROVENANCE
PRODUCT_FEED_COLUMNS = [f.name for f in PRODUCT_CSV.fields] + FILE_PROVENANCE


def read_feed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A landed feed table, one row per distinct (file, line).

    Rows sharing (file, line) are copies from a file ingested twice.
    """
    return spark.read.parquet(path).select(*columns).dropDuplicates(["file", "line"])


def stream_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed feed table as a stream, one row per distinct (file, line)."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("recursiveFileLookup", "true")
    return reader.parquet(path).dropDuplicates(["file", "line"])


def read_user_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_feed_table(spark, path, USER_FEED_COLUMNS)


def read_product_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_feed_table(spark, path, PRODUCT_FEED_COLUMNS)


def parse_csv_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Type text lines by position: empty fields become null, nothing is trimmed, a doubled quote is one."""
    parsed = F.from_csv(
        F.col("text"),
        schema.simpleString()[len("struct<") : -1].replace(":", " "),
        {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'},
    )
    fields = [F.col("_row")[f.name].alias(f.name) for f in schema.fields]
    return lines.where(F.col("text") != "").withColumn("_row", parsed).select(*fields, *FILE_PROVENANCE)


def number_lines(raw: DataFrame) -> DataFrame:
    """Give every text line its 1-based line number within its file.

    ``raw`` holds ``text``, ``file``, ``file_time`` and ``_block`` (the byte
    offset of the split the line was read from). A large file is read as
    several splits in parallel, so numbering happens in two steps: lines are
    counted per split (one small row per split), the counts of earlier splits
    of the same file become an offset, and each line adds its position inside
    its split. No step gathers a whole file into one task.
    """
    indexed = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = indexed.groupBy("file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first_pos")
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # One row per file split: small enough to broadcast whatever the data size.
    numbered = indexed.join(F.broadcast(splits.select("file", "_block", "_before", "_first_pos")), ["file", "_block"])
    line = (F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1).cast("int")
    return numbered.select("text", "file", "file_time", line.alias("line"))


def _text_with_provenance(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All CSV files under ``folder`` (recursively) as typed rows with provenance.

    Lines may end in LF or CRLF, and a file need not end in a newline.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    return parse_csv_lines(number_lines(_text_with_provenance(raw)), schema)


def stream_csv_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files in ``folder`` as a stream of text lines with provenance.

    Each file is read once, oldest first; the file source remembers the files
    it has read in the query's checkpoint. Line numbering and typing happen per
    micro-batch (see ``streaming.landing``) because numbering needs the whole
    batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _text_with_provenance(reader.text(folder))
