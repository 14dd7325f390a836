"""Choose training text that reads like a target collection (cross-entropy difference).

After Moore and Lewis (2010): a document's score is the mean, over its n-grams,
of a target model's loss minus that of a model of all texts; low scores read like
the target. The n-grams are single words and pairs of words, counted over the
whole corpus, so rare words and topics count however large the corpus is.

The target model gives an n-gram the odds it has in all texts, times how much
more often the target holds it than its share of the corpus would suggest. Few
occurrences move that rate little (``PRIOR_COUNT``). A document's own n-grams are
left out of the counts it is scored with; otherwise each target text would be
recognised by the words that only it has.

Counts and scores meet in one pass. Each batch of documents sends its n-grams,
and the texts they are in, to slices of the hash range. A slice sums the counts
and answers each batch with what its n-grams add to each text. Of n-grams that
many texts of a batch share, only the counts travel, and the totals come back,
so the most frequent words don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, tidy
from spendstream.llm.exchange import by_slice, slices
from spendstream.llm.word_arrays import NOT_SPACE, SINGLE, window_rows, windows, words_of
from spendstream.session import broadcast_row_limit

# An n-gram's rate in the target counts as if it had been seen, and expected, this many times more.
PRIOR_COUNT = 1.0
# An n-gram in more texts of a batch than this sends its counts only.
COMMON_TEXTS = 128
# Texts are numbered within a batch in 15 bits; the highest bit marks those of the target.
MOST_TEXTS = 1 << 15

TEXTS, RARE, COMMON = range(3)
_NAMES = ["slice", "batch", "kind", "ids", "parts"]


def token_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and pairs of words, the number of the text each is in, and the words per text."""
    grams, rows, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for words in words_of(texts, NOT_SPACE, False, SINGLE):
        size = np.diff(words.offsets)
        row = np.repeat(np.arange(words.first_row, words.first_row + len(size), dtype=np.uint16), size)
        inside = window_rows(words.offsets, 2)
        grams += [words.hashes, windows(words.hashes, 2)[inside]]
        rows += [row, row[:-1][inside]]
        sizes.append(size)
    return np.concatenate(grams), np.concatenate(rows), np.concatenate(sizes)


def loss_difference(total: np.ndarray, target: np.ndarray, own: np.ndarray, in_target: np.ndarray, share: float) -> np.ndarray:
    """The target model's loss minus the background model's, for n-grams that a text holds ``own`` times."""
    return np.log((share * (total - own) + PRIOR_COUNT) / (target - own * in_target + PRIOR_COUNT))


def score_texts(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score``, the mean loss difference per n-gram, for every document.

    The target are the documents whose ``doc_id`` is in ``target``. Without any,
    both models are the same and every score is 0. Null and empty texts have no
    tokens and no score (null). ``documents`` must come in the same order when a
    task reads them again, as they do from files.
    """
    spark = prepare(documents.sparkSession)
    wanted = target.select(F.col("doc_id").alias("_wanted")).dropna().distinct()
    # Beyond the limit texts move for this join; the ids are the smaller side, so it needs no sort.
    small = wanted.count() <= broadcast_row_limit(spark)
    marked = documents.select("doc_id", "text").join(wanted.hint("broadcast" if small else "shuffle_hash"), F.col("doc_id") == F.col("_wanted"), "left")
    texts = marked.select("doc_id", "text", F.col("_wanted").isNotNull().alias("target"))
    if not small:
        # A task that runs again must number its texts as before, but rows that moved arrive in any order.
        texts = texts.sortWithinPartitions("doc_id", F.xxhash64("text"))
    size = F.octet_length("text")
    total, near = texts.agg(F.sum(size), F.sum(F.when(F.col("target"), size))).first()
    share = (near or 0) / (total or 1)

    count = slices(spark)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"slice int, batch long, kind int, ids array<{kind}>, parts array<binary>"
    sent = texts.mapInArrow(tidy(lambda batches: _send(batches, count)), schema)
    answered = sent.repartitionById(count, sent["slice"]).mapInArrow(tidy(lambda batches: _answer(batches, share)), schema)
    return answered.groupBy("batch").applyInArrow(lambda rows: _score(rows, share), f"doc_id {kind}, n_tokens long, score double")


def _pack(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    """Rows of slice, batch, kind, ids and a list of arrays."""
    kinds = [pa.int32(), pa.int64(), pa.int32(), ids, pa.list_(pa.binary())]
    columns = [*zip(*[(*r[:4], [np.ascontiguousarray(x).tobytes() for x in r[4]]) for r in rows])] or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)


def _send(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """For each batch: a row about its texts, and rows of n-grams for the slices."""
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for first in range(0, whole.num_rows, MOST_TEXTS):
            batch = whole.slice(first, MOST_TEXTS)
            yield _pack(_rows_of(batch, number, count), pa.list_(batch.column("doc_id").type))
            number += 1


def _rows_of(batch: pa.RecordBatch, number: int, count: int) -> list[tuple]:
    chosen = np.array(batch.column("target").to_pylist(), dtype=np.uint16)
    grams, rows, sizes = token_grams(batch.column("text"))
    # Texts come in order, so after a stable sort each n-gram's texts do too.
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    first = np.flatnonzero(_changes(grams) | _changes(rows))
    times = np.diff(first, append=len(grams)).astype(np.uint32)
    grams, rows = grams[first], rows[first]
    rows |= chosen[rows] << 15
    starts = np.flatnonzero(_changes(grams))
    spread = np.diff(starts, append=len(grams))
    common = np.repeat(spread > COMMON_TEXTS, spread)

    found = []
    for k, own, texts, n in by_slice(grams[~common], rows[~common], times[~common], count=count):
        at = np.flatnonzero(_changes(own))
        found.append((k, number, RARE, None, [own[at], np.diff(at, append=len(own)).astype(np.int32), texts, n]))
    shared, texts, n = grams[common], rows[common], times[common]
    at = np.flatnonzero(_changes(shared))
    if len(at):
        for k, own, everywhere, near in by_slice(shared[at], *_sums(texts, n, at), count=count):
            found.append((k, number, COMMON, None, [own, everywhere, near]))
    which = (np.cumsum(_changes(shared)) - 1).astype(np.uint32)
    found.append((number % count, number, TEXTS, batch.column("doc_id").to_pylist(), [sizes, which, texts, n]))
    return found


def _changes(values: np.ndarray) -> np.ndarray:
    """Mask over the values that differ from the one before."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _sums(texts: np.ndarray, times: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each n-gram in all texts and in those of the target."""
    times = times.astype(np.int64)
    return np.add.reduceat(times, starts), np.add.reduceat(times * (texts >> 15), starts)


def _answer(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Sum the counts of a slice; tell each batch what its texts gain by rare n-grams, and the totals of common ones."""
    asked, grams, everywhere, near = [], [], [], []
    for batch in batches:
        texts = batch.filter(pc.equal(batch.column("kind"), TEXTS))
        if texts.num_rows:
            yield texts
        ids = batch.schema.field("ids").type
        for k, number, kind, parts in zip(*(batch.column(c).to_pylist() for c in ("slice", "batch", "kind", "parts"))):
            if kind == RARE:
                own, spread, rows, times = (np.frombuffer(x, t) for x, t in zip(parts, ("u8", "i4", "u2", "u4")))
                n, n_near = _sums(rows, times, np.cumsum(spread) - spread)
                asked.append((k, number, kind, len(own), (spread, rows, times)))
            elif kind == COMMON:
                own, n, n_near = (np.frombuffer(x, t) for x, t in zip(parts, ("u8", "i8", "i8")))
                asked.append((k, number, kind, len(own), ()))
            else:
                continue
            grams.append(own)
            everywhere.append(n)
            near.append(n_near)
    if not asked:
        return
    joined = np.concatenate(grams)
    order = np.argsort(joined, kind="stable")
    new = _changes(joined[order])
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    totals = [np.add.reduceat(np.concatenate(n)[order], np.flatnonzero(new)) for n in (everywhere, near)]
    at = 0
    for k, number, kind, size, rest in asked:
        total, target = (t[group[at : at + size]] for t in totals)
        at += size
        if kind == RARE:
            spread, rows, times = rest
            gains = times * loss_difference(np.repeat(total, spread), np.repeat(target, spread), times, rows >> 15, share)
            parts = [np.bincount(rows & (MOST_TEXTS - 1), gains).astype(np.float32)]
        else:
            parts = [total, target]
        yield _pack([(k, number, kind, None, parts)], ids)


def _score(rows: pa.Table, share: float) -> pa.Table:
    """Add up the answers to one batch."""
    rows = rows.sort_by("slice")  # sums come out the same in every run
    answers = [*zip(rows["kind"].to_pylist(), rows["parts"].to_pylist())]
    about = next(parts for kind, parts in answers if kind == TEXTS)
    sizes, which, texts, times = (np.frombuffer(x, t) for x, t in zip(about, ("i8", "u4", "u2", "u4")))
    sums = np.zeros(len(sizes))
    for gains in (np.frombuffer(parts[0], "f4") for kind, parts in answers if kind == RARE):
        sums[: len(gains)] += gains
    if len(which):
        # N-grams were numbered in the order of their hashes, which is that of the slices.
        total, target = (np.concatenate([np.frombuffer(parts[i], "i8") for kind, parts in answers if kind == COMMON])[which] for i in (0, 1))
        gains = times * loss_difference(total, target, times, texts >> 15, share)
        sums += np.bincount(texts & (MOST_TEXTS - 1), gains, len(sizes))
    means = sums / np.maximum(2 * sizes - 1, 1)
    ids = rows["ids"].combine_chunks().drop_null().flatten()
    return pa.table({"doc_id": ids, "n_tokens": sizes, "score": pa.array(means, pa.float64(), mask=sizes == 0)})
