"""Exact Jaccard join of documents on word shingles, and the groups it forms.

After Deng, Li, Wen and Feng (2016). Two sets that differ in at most ``H``
shingles, dealt by hash into more than ``H`` segments, agree on a whole
segment. So documents are compared only if they share one:

* **Size bands.** ``H`` follows from the sizes, so the number of segments depends
  on the size band of the larger set; a set also signs up for the next bands, as
  far as a larger partner can lie.
* **Segment subsets, by cost.** A set with ``n`` non-empty segments needs only
  ``H + 1`` of them, if both sides leave out segments in one order. They leave
  out those whose rarest shingle is most common, so common passages bring no
  documents together that share nothing else.
* **One-deletion neighbourhoods.** A set with too few non-empty segments is dealt
  into half as many larger ones, and signs each once whole and once without each
  of its shingles: two sets then agree on a segment up to one shingle. Where
  nothing is left to sign, agreeing means little; there it signs its rarest
  shingles, of which two linked sets share at least one.
* **Exact check.** Pairs that share a signature are compared shingle by shingle.

Equal sets are one node, however many documents have them. The sets behind one
signature are never paired off. Those that share most signatures with others are
compared with the rest first, as the original of many copies does. Where that
leaves a group in several components, more members ask those of other
components, until the group is one component or every member has had its turn.
Each set has a bitmap of 512 parities; two bitmaps differ in no more places than
their sets do, so most pairs that can't be linked are ruled out before they exist.
The others are compared by larger bitmaps, less than a tenth of a set's size, which leave
little more than the linked ones. Only their sets are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, tidy
from spendstream.llm.exchange import HashFilter, build_filter, by_slice, filter_rows, gather, joined, repeated, slices
from spendstream.llm.word_arrays import NOT_SPACE, U64, mix, windows, words_of
from spendstream.operators.graphs import connected_components
from spendstream.session import broadcast_row_limit, cut_lineage, scratch_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# How many members of a group ask first, and how much that grows each time.
ASKING, GROWTH = 2, 16
# Shingles are counted in this many cells; the counts only order segments, so shared cells do no harm.
COUNT_BITS = 18

# What is moved of a signature. Two that are taken for one only cost a comparison.
SIGNATURE_BYTES = 5
# Parities that describe a set where sets meet, in numbers of 64; a power of two.
PARITY_LONGS = 8

LOW = U64((1 << 48) - 1)
_SHORT = U64(0xA5A5A5A5A5A5A5A5)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and distinct shingle hashes of each text; a text with fewer words is one shingle, one without has none."""
    for words in words_of(texts, NOT_SPACE, lower=True):
        runs = windows(words.hashes, shingle_words)
        for i in range(len(words.offsets) - 1):
            start, end = int(words.offsets[i]), int(words.offsets[i + 1])
            if end - start >= shingle_words:
                yield words.first_row + i, np.unique(runs[start : end - shingle_words + 1])
            elif end > start:
                yield words.first_row + i, windows(words.hashes[start:end], end - start) ^ _SHORT
            else:
                yield words.first_row + i, words.hashes[:0]


def set_key(shingles: np.ndarray) -> int:
    """Names a set of shingles, as a signed 64-bit number."""
    return int(mix(mix(shingles).sum(dtype=U64) + U64(len(shingles))).astype(np.int64))


def most_apart(size: int, other: int, percent: int) -> int:
    """How many shingles two linked sets of these sizes can differ in."""
    return (size + other) * (100 - percent) // (100 + percent)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each of two to four cells per shingle, as signed 64-bit numbers."""
    longs = max(PARITY_LONGS, 1 << (len(shingles) // 32).bit_length())
    cells = (mix(shingles) >> U64(40)) % U64(64 * longs)
    odd = np.bincount(cells.astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def fold(odd: np.ndarray, longs: int) -> np.ndarray:
    """The parities of the same set in fewer cells."""
    return np.bitwise_xor.reduce(odd.reshape(-1, longs), axis=0)


def signatures(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Hashes that any linked set shares at least one of; see the module's description."""
    size = len(shingles)
    largest = size * 100 // percent
    token = mix(shingles)
    cost = counts[shingles >> U64(64 - COUNT_BITS)]
    found = []
    for band in range((size - 1).bit_length(), (largest - 1).bit_length() + 1):
        top = 1 << band  # sizes in a band go up to here
        apart = most_apart(size, min(top, largest), percent)
        segment = (shingles >> U64(16)) % U64(max(1, top // 2))
        order = np.argsort(segment, kind="stable")
        first = np.flatnonzero(np.diff(segment[order], prepend=U64(2**64 - 1)))
        whole = mix(np.add.reduceat(token[order], first) + U64(2 * band)) ^ mix(segment[order][first])
        if len(first) > apart:
            rarest = np.minimum.reduceat(cost[order], first)
            found.append(whole[np.lexsort((whole, rarest))[: apart + 1]])
            continue
        # A partner may have enough segments, so these count too.
        found.append(whole)
        parts = most_apart(top, top, percent) // 2 + 1
        segment = ((shingles >> U64(16)) % U64(parts)).astype(np.int64)
        sums, held = np.zeros(parts, dtype=U64), np.bincount(segment, minlength=parts)
        np.add.at(sums, segment, token)
        tag = mix(np.arange(parts, dtype=U64) + U64(1 << 32))
        more = held[segment] > 1
        found += [mix(sums + U64(2 * band + 1))[held > 0] ^ tag[held > 0], mix(sums[segment] - token + U64(2 * band + 1))[more] ^ tag[segment][more]]
        if (held < 2).any():
            rare = token[np.lexsort((shingles, cost))[: size - -(-size * percent // 100) + 1]]
            found.append((mix(rare + U64(2 * band + 1))[:, None] ^ tag[held < 2]).ravel())
    return np.unique(np.concatenate(found))


def similar_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``documents`` needs ``doc_id`` (long) and ``text``. Words are separated by ASCII
    white space, A-Z folded. Two sets are linked if their intersection is at
    least ``percent`` (50 or more) of their union. Returns, for each row,
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its group.
    Null, empty and blank texts have no shingles and stand alone, as do rows
    without an id. Sets are told apart by 64-bit hashes, the shingles of two sets
    by 48 bits.
    """
    spark = prepare(documents.sparkSession)
    source, count = documents.select("doc_id", "text"), slices(spark)
    sets = _summarise(source, shingle_words)
    counts = _shingle_counts(sets)
    shared = spark.sparkContext.broadcast(counts)

    def sign(batch: pa.RecordBatch) -> Iterator[tuple]:
        signed, owners, seen = [np.zeros(0, U64)], [], set()
        for _, shingles in shingle_sets(batch.column("text"), shingle_words):
            key = set_key(shingles)
            if len(shingles) and key not in seen:
                seen.add(key)
                signed.append(signatures(shingles, shared.value, percent))
                owners.append(key)
        owner = np.repeat(np.arange(len(owners)), [len(s) for s in signed[1:]])
        for k, hashes, own in by_slice(np.concatenate(signed), owner, count=count):
            # ``own`` rises, so each set is named once, with its number of signatures.
            first = np.flatnonzero(np.diff(own, prepend=-1))
            names = np.array(owners, dtype=np.int64)[own[first]]
            yield k, _low_bytes(hashes, SIGNATURE_BYTES), names, np.diff(np.append(first, len(own))).astype(np.uint16)

    groups_at = scratch_path(spark, "signature-groups")
    gather(source, ["hashes", "owners", "sizes"], sign, count).mapInArrow(tidy(_shared_signatures), "pairs binary, crowd long, member long").write.parquet(groups_at)
    groups = spark.read.parquet(groups_at)
    links = _find_links(source, sets, groups, shingle_words, percent)
    return _label(sets, links)


def _low_bytes(hashes: np.ndarray, width: int = 6) -> np.ndarray:
    """The low bytes of each hash; six are enough to tell the shingles of two sets apart."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :width]


def _from_low_bytes(packed: np.ndarray, width: int = 6) -> np.ndarray:
    whole = np.zeros((len(packed) // width, 8), dtype=np.uint8)
    whole[:, :width] = packed.reshape(-1, width)
    return whole.view(U64).ravel()


def _summarise(source: DataFrame, shingle_words: int) -> DataFrame:
    """One row per document, ``doc_id, key, n_shingles``; and per task, rows of ``cells``: shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "key", "n_shingles", "slice", "cells"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        cells = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            keys, sizes, seen = [], [], []
            for _, shingles in shingle_sets(batch.column("text"), shingle_words):
                keys.append(set_key(shingles))
                sizes.append(len(shingles))
                seen.append(shingles)
            cells += np.bincount((np.concatenate([np.zeros(0, U64), *seen]) >> U64(64 - COUNT_BITS)).astype(np.int64), minlength=len(cells))
            empty = pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *empty], names=names)
        packed = [x.tobytes() for x in np.split(cells, 64)]
        columns = [*(pa.nulls(64, k) for k in kinds[:3]), pa.array(range(64), pa.int32()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    at = scratch_path(source.sparkSession, "shingle-sets")
    source.mapInArrow(tidy(run), "doc_id long, key long, n_shingles long, slice int, cells binary").write.parquet(at)
    return source.sparkSession.read.parquet(at)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each cell; of fixed size."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype=np.int64) for x in table["cells"].to_pylist())
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([total.tobytes()], pa.binary())})

    rows = sets.where("slice is not null").select("slice", "cells").groupBy("slice").applyInArrow(add, "slice int, cells binary").collect()
    parts = {r.slice: np.frombuffer(r.cells, dtype=np.int64) for r in rows}
    return np.concatenate([parts.get(k, np.zeros((1 << COUNT_BITS) // 64, np.int64)) for k in range(64)])


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets behind one signature, packed; larger groups member by member, equal ones under one name."""
    packed, names, times = joined(batches, "u1", "i8", "u2")
    hashes, owners = _from_low_bytes(packed, SIGNATURE_BYTES), np.repeat(names, times)
    # The same set may come from several batches.
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[fresh], owners[fresh]
    places, firsts = repeated(hashes)
    sizes = np.diff(np.append(firsts, len(places)))
    members = owners[places]
    groups = mix(np.add.reduceat(mix(members.astype(U64)), firsts)) if len(firsts) else hashes[:0]
    small = np.repeat(sizes == 2, sizes)
    found = np.unique(members[small].reshape(-1, 2), axis=0)
    names = ["pairs", "crowd", "member"]
    for start in range(0, len(found), 1 << 16):
        packed = found[start : start + (1 << 16)].tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names=names)
    large = np.zeros(len(sizes), dtype=bool)
    large[np.unique(groups, return_index=True)[1]] = True
    large = np.repeat(large & (sizes > 2), sizes)
    crowds = np.repeat(groups, sizes)[large].astype(np.int64), members[large]
    for start in range(0, len(crowds[0]), 1 << 16):
        own = [pa.array(x[start : start + (1 << 16)]) for x in crowds]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(own[0]), pa.binary()), *own], names=names)


def _find_links(source: DataFrame, sets: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All verified links between sets that matter to components, as ``a, b``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                both = np.frombuffer(packed, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    pairs = cut_lineage(groups.where("pairs is not null").select("pairs").mapInArrow(tidy(unpack), "a long, b long").distinct())
    crowds = cut_lineage(groups.where("crowd is not null").select("crowd", "member").distinct())
    shingles = _candidate_sets(source, sets, pairs, crowds, shingle_words)
    described = shingles.select(F.col("key").alias("member"), "n", "odd").dropDuplicates(["member"])
    members = crowds.groupBy("member").agg(F.count(F.lit(1)).alias("weight"), F.lit(False).alias("asked"))
    members = cut_lineage(members.join(described, "member"))
    links = cut_lineage(_verify(pairs, shingles, percent))
    asking = ASKING
    while True:
        labels = connected_components(links).select(F.col("node").alias("member"), "label")
        known = members.join(labels, "member", "left").withColumn("label", F.coalesce("label", "member"))
        # Groups that have become one component need no more comparisons.
        labelled = crowds.join(known.select("member", "label"), "member")
        mixed = labelled.groupBy("crowd").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high").select("crowd")
        crowds = cut_lineage(crowds.join(mixed, "crowd", "left_semi"), instead_of=crowds)
        ranked = crowds.join(known.select("member", "weight", "asked"), "member")
        askers = cut_lineage((_nominees(ranked) if asking == ASKING else _first_in_line(ranked, asking)).withColumn("asks", F.lit(True)))
        if not askers.limit(1).count():
            return links
        known = known.join(askers, "member", "left").withColumn("asks", F.col("asks").isNotNull())
        links = cut_lineage(links.unionAll(_verify(_questions(crowds.join(known, "member"), percent), shingles, percent)), instead_of=links)
        members = cut_lineage(known.select("member", "weight", (F.col("asked") | F.col("asks")).alias("asked"), "n", "odd"), instead_of=members)
        asking *= GROWTH


def _nominees(crowds: DataFrame) -> DataFrame:
    """For each member, the one with most signatures in common with others among all it shares a group with.

    Copies of one original name the original, so few sets ask.
    """
    own = F.struct("weight", "member")
    best = crowds.groupBy("crowd").agg(F.max(F.when(~F.col("asked"), own)).alias("_best"))
    named = crowds.select("crowd", F.col("member").alias("_by")).join(best, "crowd").groupBy("_by").agg(F.max("_best").alias("_best"))
    return named.select(F.col("_best.member").alias("member")).dropna().distinct()


def _first_in_line(crowds: DataFrame, asking: int) -> DataFrame:
    """The next members of each group that haven't asked yet."""
    turn = Window.partitionBy("crowd").orderBy("asked", F.desc("weight"), "member")
    return crowds.withColumn("_turn", F.row_number().over(turn)).where(~F.col("asked") & (F.col("_turn") <= asking)).select("member").distinct()


def _questions(crowds: DataFrame, percent: int) -> DataFrame:
    """Members that ask, with every member of another component they share a group with and may be linked to."""
    named = {"member": "a", "label": "_label", "n": "_n", "odd": "_odd"}
    one = crowds.where("asks").select("crowd", *named).withColumnsRenamed(named)
    apart = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("_odd")[i])) for i in range(PARITY_LONGS))
    near = apart * (100 + percent) <= (F.col("n") + F.col("_n")) * (100 - percent)
    fresh = (F.col("label") != F.col("_label")) & ~F.col("asked") & (~F.col("asks") | (F.col("a") < F.col("member")))
    return one.join(crowds, "crowd").where(fresh & near).select("a", F.col("member").alias("b")).distinct()


def _candidate_sets(source: DataFrame, sets: DataFrame, pairs: DataFrame, crowds: DataFrame, shingle_words: int) -> DataFrame:
    """``key, shingles, n, parities, odd`` of every set that takes part in a comparison, and few others.

    A set is taken from the document with the smallest id that has it, so copies
    are not moved to be told apart. Where ids repeat, so may sets.
    """
    spark = source.sparkSession
    count = slices(spark)

    def places(keys: np.ndarray, ids: pa.Array) -> np.ndarray:
        return mix(keys.astype(U64) ^ mix(ids.fill_null(0).to_numpy().astype(U64)))

    def mark(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield from filter_rows(places(batch.column("key").to_numpy(), batch.column("doc_id")))

    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).unionAll(crowds.select("member")).distinct()
    firsts = sets.where("slice is null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    wanted: HashFilter = build_filter(gather(firsts.join(keys, "key", "left_semi"), ["bits"], mark, count))
    shared = spark.sparkContext.broadcast(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, set_key(s), s) for row, s in shingle_sets(batch.column("text"), shingle_words) if len(s)]
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            held = shared.value.may_hold(places(np.array([r[1] for r in rows], dtype=np.int64), ids))
            found = {rows[i][1]: rows[i][2] for i in np.flatnonzero(held)}
            odd = [parities(s) for s in found.values()]
            columns = [
                pa.array(list(found), pa.int64()),
                pa.array([_low_bytes(np.sort(s & LOW)).tobytes() for s in found.values()], pa.binary()),
                pa.array([len(s) for s in found.values()], pa.int64()),
                pa.array([x.tobytes() for x in odd], pa.binary()),
                pa.array([fold(x, PARITY_LONGS) for x in odd], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "shingles", "n", "parities", "odd"])

    at = scratch_path(spark, "candidate-sets")
    source.mapInArrow(tidy(pick), "key long, shingles binary, n long, parities binary, odd array<long>").write.parquet(at)
    return spark.read.parquet(at)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are alike enough, by counting common shingles if their parities allow it."""

    def may_be_linked(left: bytes, right: bytes, n: int, m: int) -> bool:
        x, y = (np.frombuffer(s, dtype=np.int64) for s in (left, right))
        longs = min(len(x), len(y))
        apart = int(np.bitwise_count((fold(x, longs) ^ fold(y, longs)).view(U64)).sum())
        return 100 * min(n, m) >= percent * max(n, m) and apart <= most_apart(n, m, percent)

    def linked(left: bytes, right: bytes, n: int, m: int) -> bool:
        x, y = (_from_low_bytes(np.frombuffer(s, dtype=np.uint8)) for s in (left, right))
        common = int((x[np.minimum(np.searchsorted(x, y), n - 1)] == y).sum())
        return 100 * common >= percent * (n + m - common)

    return _compare(_compare(pairs, sets, "parities", may_be_linked), sets, "shingles", linked)


def _compare(pairs: DataFrame, sets: DataFrame, column: str, alike: Callable[[bytes, bytes, int, int], bool]) -> DataFrame:
    """The pairs that pass a test of one column of both sets, and of their sizes. Only what pairs need is moved."""
    pairs = cut_lineage(pairs)
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if pairs.count() <= broadcast_row_limit(pairs.sparkSession):
        keys = F.broadcast(keys)
    own = sets.select("key", "n", F.col(column).alias("own")).join(keys, "key", "left_semi").dropDuplicates(["key"])
    one, other = (own.withColumnsRenamed({"key": side, "n": f"n_{side}", "own": f"own_{side}"}) for side in ("a", "b"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(name) for name in ("own_a", "own_b", "n_a", "n_b")]
            mask = pa.array([alike(*(x.as_py() for x in row)) for row in zip(*sides)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(mask), batch.column("b").filter(mask)], names=["a", "b"])

    return pairs.join(one, "a").join(other, "b").mapInArrow(tidy(test), "a long, b long")


def _label(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Give every document the smallest id among the documents of its component."""
    rows = sets.where("slice is null").select("doc_id", "key", "n_shingles")
    labels = connected_components(links).select(F.col("node").alias("key"), "label")
    firsts = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    lowest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "label").select("key", "component_id")
    alone = F.when((F.col("n_shingles") == 0) | F.col("component_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    together = rows.join(named, "key", "left")
    return together.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"))
