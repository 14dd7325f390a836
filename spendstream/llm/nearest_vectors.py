"""Exact top-k inner-product search of many query vectors over many vectors.

Vectors are dealt into shards of bounded size, each indexed by an M-tree.
Queries travel in blocks to every shard, and the best of each shard are merged.
A task holds one shard and one block, however large either table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, tidy
from spendstream.llm.metric_tree import MetricTree

SHARD_VECTORS = 16384
BLOCK_QUERIES = 1024


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector has a null or non-finite one."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers as
    doubles; products must stay below 2**53). Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller id, a query never finds its own id, and one
    with fewer candidates gets all. Null vectors and ids take no part, nor do
    vectors of another length than the query's. Rows equal in id and vector
    count once.
    """
    prepare(vectors.sparkSession)
    found = _packed(vectors, SHARD_VECTORS, "shard").join(
        _packed(queries, BLOCK_QUERIES, "block").withColumnsRenamed({"ids": "query_ids", "rows": "query_rows"}), "width"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if last != (row["width"], row["shard"]):
                    last, tree = (row["width"], row["shard"]), MetricTree(*_unpack(row["ids"], row["rows"], row["width"]))
                names, queries = _unpack(row["query_ids"], row["query_rows"], row["width"])
                who, ids, products = tree.search(queries, k, names)
                columns = [names[who], ids, products.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = found.repartition(tasks, "width", "shard", "block")
    near = spread.mapInArrow(tidy(search), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(table: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of about ``size`` vectors of one width: their ids and components as bytes."""
    rows = table.select("vec_id", "vector").dropna().distinct().withColumn("width", F.size("vector"))
    groups = rows.groupBy("width").count().collect()
    parts = F.coalesce(*[F.when(F.col("width") == g.width, F.lit(1 + g["count"] // size)) for g in groups], F.lit(1))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        flat = table["vector"].combine_chunks()
        flat = (flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat).flatten().to_numpy()
        columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32())]
        blobs = [pa.array([x.tobytes()], pa.binary()) for x in (table["vec_id"].to_numpy(), flat)]
        return pa.Table.from_arrays([*columns, *blobs], names=["width", name, "ids", "rows"])

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    return dealt.groupBy("width", name).applyInArrow(pack, f"width int, {name} int, ids binary, rows binary")


def _unpack(ids: bytes, rows: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, dtype=np.int64)
    return names, np.frombuffer(rows, dtype=np.float64).reshape(len(names), width)
