"""Find equal 64-bit hashes across a whole corpus, moving them as packed arrays.

Text operators compare hundreds of millions of hashes. One Spark row per hash
would cost more in row overhead than in data, so hashes travel as numpy arrays,
one array per batch and slice of the hash range. Spark shuffles the slices; a
task gets all hashes of its slice and sorts them in memory. The number of
slices is ``spark.sql.shuffle.partitions``, which sets the memory of a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendstream.llm.batches import prepare, tidy

U64 = np.uint64
# A filter takes this many bits whatever the size of the corpus; a fuller one only lets more through.
FILTER_BITS = 1 << 27
FILTER_SLICES = 64


def slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_slice(hashes: np.ndarray, *others: np.ndarray, count: int) -> Iterator[tuple]:
    """Split arrays by the slice each hash falls in: ``(slice, hashes, *others)``, empty ones left out."""
    own = ((hashes >> U64(32)) * U64(count)) >> U64(32)
    order = np.argsort(own.astype(np.int32), kind="stable")
    bounds = np.searchsorted(own[order], np.arange(count + 1, dtype=U64))
    for k in np.flatnonzero(np.diff(bounds)):
        take = order[bounds[k] : bounds[k + 1]]
        yield int(k), hashes[take], *(x[take] for x in others)


def gather(df: DataFrame, columns: list[str], emit: Callable[[pa.RecordBatch], Iterator[tuple]], count: int) -> DataFrame:
    """Run ``emit`` on every batch; it yields ``(slice, array, ...)``. Rows of one slice end in one partition."""
    prepare(df.sparkSession)
    names = ["slice", *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *(np.ascontiguousarray(x).tobytes() for x in arrays)) for k, *arrays in emit(batch)]
            kinds = [pa.int32(), *[pa.binary()] * len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

    packed = df.mapInArrow(tidy(run), ", ".join(["slice int", *(f"`{c}` binary" for c in columns)]))
    return packed.repartitionById(count, packed["slice"])


def joined(batches: Iterator[pa.RecordBatch], *kinds: str) -> list[np.ndarray]:
    """All arrays of a partition, end to end, column by column; the slice number is left out."""
    parts: list[list[np.ndarray]] = [[] for _ in kinds]
    for batch in batches:
        for i, kind in enumerate(kinds):
            parts[i] += [np.frombuffer(x, dtype=kind) for x in batch.column(i + 1).to_pylist()]
    return [np.concatenate(p) if p else np.zeros(0, dtype=k) for p, k in zip(parts, kinds)]


def repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hashes that occur more than once, equal ones together, and where each group starts among them."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    use = (same[1:] | same[:-1])[: len(ordered)]
    return order[use], np.flatnonzero(~same[:-1][use])


class HashFilter:
    """A Bloom filter with two bits per hash and a fixed size: no member is ever missed."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = U64(FILTER_BITS - 1)
        return hashes & last, (hashes * U64(0x9E3779B97F4A7C15)) >> U64(64 - FILTER_BITS.bit_length() + 1)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        first, second = self.places(hashes)
        found = np.flatnonzero((self.bits[first >> U64(3)] >> (first & U64(7)).astype(np.uint8)) & 1)
        second = second[found]
        mask = np.zeros(len(hashes), dtype=bool)
        mask[found[(self.bits[second >> U64(3)] >> (second & U64(7)).astype(np.uint8)) & 1 == 1]] = True
        return mask


def filter_rows(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """What a task contributes to a filter: its bits by slice, as 32-bit numbers."""
    places = np.unique(np.concatenate(HashFilter.places(hashes)))
    width = FILTER_BITS // FILTER_SLICES
    bounds = np.searchsorted(places, np.arange(FILTER_SLICES + 1, dtype=U64) * U64(width))
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), (places[bounds[k] : bounds[k + 1]] - U64(int(k) * width)).astype(np.uint32)


def build_filter(contributions: DataFrame) -> HashFilter:
    """Join ``slice, bits`` rows (made with ``gather`` and ``filter_rows``) into one filter of fixed size."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = slots.setdefault(k, np.zeros(FILTER_BITS // FILTER_SLICES, dtype=bool))
                own[np.frombuffer(bits, dtype=np.uint32)] = True
        for k, own in slots.items():
            packed = np.packbits(own, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed], pa.binary())], names=["slice", "bits"])

    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    width = len(bits) // FILTER_SLICES
    for row in contributions.mapInArrow(tidy(merge), "slice int, bits binary").collect():
        bits[row.slice * width : (row.slice + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return HashFilter(bits)
