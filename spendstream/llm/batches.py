"""Run a function over the Arrow batches of a DataFrame, in bounded pieces.

The operators on text hand whole rows to Python as Arrow batches. Texts differ
in length by orders of magnitude, so batches are bounded by bytes as well as
rows, and an operator's working memory follows the batch, not the partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendstream.session import configure

BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for the text operators: the library's own, and bounded Arrow batches."""
    configure(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, after which the Python worker gives its freed memory back to the system.

    Spark keeps workers for later tasks. What an idle one holds on to would be
    missing in the executor.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return wrapped


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that an operator is about to add (names compare as Spark compares them)."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def append_columns(
    df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed batch by batch in Python.

    ``compute`` gets a batch and returns one Arrow array per added column. The
    other columns pass through untouched, except those in ``drop`` and those
    that an added column replaces.
    """
    prepare(df.sparkSession)
    fields = T.StructType.fromDDL(added).fields
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*own, *compute(batch)], names=names)

    return df.mapInArrow(tidy(run), T.StructType([*kept, *fields]))
