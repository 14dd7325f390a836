"""Split a corpus into shards of near-equal bytes with one exchange (histogram sort).

Rows are keyed by a hash of their text, so equal texts lie next to each other.
The borders between shards are found by counting: bytes below ever finer
candidate keys, exact and over all rows, until each border is within tolerance
of its place. Only these counts reach Spark's driver. A text so common that no
border between two texts is close enough is split between its copies, by row
key. Then every row moves once, straight to its shard.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, without
from spendstream.session import cut_lineage

# A border may miss its place by this share of a shard.
TOLERANCE = 0.002
# Candidates between two neighbouring probes in each pass, as a power of two.
PROBE_BITS = 10
# Rows are numbered in this many parts per shard, each by a task of its own.
PARTS = 16

KEY_BITS = 126


def assign_shards(rows: DataFrame, shards: int, key: Column, row_key: Column, size: Column, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, a row's number in its shard without gaps from 0.

    ``key`` groups rows that should stay together, ``row_key`` tells rows of a
    group apart, ``size`` is a row's weight (null counts as 0). Each border lies
    within ``tolerance`` of a shard's mean size from its ideal place, or as near
    as whole rows allow; rows equal in both keys stay together. With fewer rows
    than shards, some shards are empty. Columns of those names are replaced.
    """
    prepare(rows.sparkSession)
    # Two 63-bit keys, compared one after the other, as if they were one number of 126 bits.
    keyed = without(rows, "shard", "slot", "_group", "_row", "_size", "_part").withColumns(
        {
            "_group": F.shiftrightunsigned(F.xxhash64(key), 1),
            "_row": F.shiftrightunsigned(F.xxhash64(row_key, F.lit("row")), 1),
            "_size": F.coalesce(size, F.lit(0)).cast("long"),
        }
    )
    counts = cut_lineage(keyed.groupBy("_group", "_row").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_n")))
    borders = _find_borders(counts, shards, tolerance)
    placed = keyed.withColumn("shard", _shard_of(borders))
    part = F.pmod("_row", F.lit(PARTS)).cast("int")
    totals = counts.select(_shard_of(borders).alias("shard"), part.alias("part"), "_n").groupBy("shard", "part").agg(F.sum("_n"))
    first: dict[tuple[int, int], int] = {}
    begun = dict.fromkeys(range(shards), 0)
    for shard, number, n in sorted(tuple(r) for r in totals.collect()):
        first[shard, number] = begun[shard]
        begun[shard] += n
    return _number(placed.withColumn("_part", part), first).drop("_group", "_row", "_size", "_part")


def _number(placed: DataFrame, first: dict[tuple[int, int], int]) -> DataFrame:
    """Number rows within each part of a shard, after all rows of the parts before it."""
    offsets = F.array(*[F.lit(first.get((s, p), 0)).cast("long") for s in range(max([0, *(k[0] for k in first)]) + 1) for p in range(PARTS)])
    order = Window.partitionBy("shard", "_part").orderBy("_group", "_row")
    start = F.element_at(offsets, F.col("shard") * PARTS + F.col("_part") + 1)
    return placed.withColumn("slot", start + F.row_number().over(order) - 1)


def _shard_of(borders: list[int]) -> Column:
    """The number of borders at or below a row's key."""
    if not borders:
        return F.lit(0)
    keys = [divmod(border, 1 << 63) for border in borders]
    known = F.array(*[F.struct(F.lit(group).cast("long").alias("_group"), F.lit(row).cast("long").alias("_row")) for group, row in keys])
    own = F.struct("_group", "_row")
    return F.size(F.filter(known, lambda border: border <= own))


def _find_borders(counts: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut the rows into ``shards`` parts: a row belongs below a border if its key is smaller."""
    total = counts.agg(F.sum("_size")).first()[0] or 0
    targets = [total * s // shards for s in range(1, shards)]
    slack = tolerance * total / shards
    # For each border: the interval of keys it lies in, as its prefix, and the bytes below the interval.
    borders: dict[int, int] = {}
    open_at = {t: (0, 0) for t in range(len(targets))}
    depth = 0
    while open_at:
        step = min(PROBE_BITS, 63 - depth % 63)
        prefixes = sorted({prefix for prefix, _ in open_at.values()})
        sizes: dict[int, dict[int, tuple[int, int]]] = {p: {} for p in prefixes}
        for prefix, slot, size, keys in _histogram(counts, prefixes, depth, step).collect():
            sizes[prefixes[prefix]][slot] = size, keys
        depth += step
        for t, (prefix, below) in list(open_at.items()):
            own = sizes[prefix]
            slots = sorted(own)
            sums = list(accumulate((own[s][0] for s in slots), initial=below))
            at = min(max(0, bisect_left(sums, targets[t]) - 1), max(0, len(slots) - 1))
            near = min((at, min(at + 1, len(slots))), key=lambda i: abs(sums[i] - targets[t]))
            # A single key can't be split: the nearer of its two sides is as close as it gets.
            if abs(sums[near] - targets[t]) <= slack or not slots or depth == KEY_BITS or own[slots[at]][1] == 1:
                slot = slots[near] if near < len(slots) else (slots[-1] + 1 if slots else 0)
                borders[t] = ((prefix << step) + slot) << (KEY_BITS - depth)
                del open_at[t]
            else:
                open_at[t] = ((prefix << step) + slots[at], sums[at])
    return [borders[t] for t in range(len(targets))]


def _histogram(counts: DataFrame, prefixes: list[int], depth: int, step: int) -> DataFrame:
    """Exact bytes and number of keys per next ``step`` bits of the key, for the keys that start with one of the prefixes."""
    if depth < 63:
        word, given, own = F.col("_group"), depth, F.shiftright("_group", 63 - depth) if depth else F.lit(0)
        wanted = [(own == p) for p in prefixes]
    else:
        word, given = F.col("_row"), depth - 63
        wanted = []
        for p in prefixes:
            group, row = p >> given, p & ((1 << given) - 1)
            wanted.append((F.col("_group") == group) & (F.shiftright("_row", 63 - given) == row if given else F.lit(True)))
    which = F.coalesce(*[F.when(w, F.lit(i)) for i, w in enumerate(wanted)])
    slot = F.shiftright(word, 63 - given - step).bitwiseAND((1 << step) - 1)
    return counts.select(which.alias("prefix"), slot.alias("slot"), "_size").dropna(subset=["prefix"]).groupBy("prefix", "slot").agg(F.sum("_size"), F.count(F.lit(1)))
