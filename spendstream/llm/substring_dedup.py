"""Remove passages that repeat anywhere in a corpus.

A passage is ``WINDOW_WORDS`` consecutive words. Every such window holds one
whole block of a fixed grid of half that length, so a repeated passage always
joins a grid block of one text to a rolling window of the other:

1. *Index* the non-overlapping grid blocks of all texts in a fixed-size filter.
2. *Probe* it with the rolling block-length windows of all texts. Hashes that
   pass are compared exactly, which leaves the blocks that occur twice.
3. *Extend*: around each such block, hash the passages that contain it and keep
   those found in two places. Neighbouring ones merge to maximal repeats.

All occurrences of a repeated passage are found, whatever their number; groups
of copies never form pairs, since equality of hashes is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import append_columns, prepare, tidy, without
from spendstream.llm.exchange import build_filter, by_slice, filter_rows, gather, joined, repeated, slices
from spendstream.llm.word_arrays import NOT_SPACE, U64, Words, mix, window_rows, windows, words_of

WINDOW_WORDS = 35


def mark_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find every passage of ``window_words`` words that starts in two places, in one text or two.

    ``documents`` needs ``doc_id`` (long) and ``text``. Words are separated by
    ASCII white space and compared as they are. Returns ``doc_id, repeats``
    for documents that hold such passages; ``repeats`` packs the word positions
    at which they start (32-bit integers, in no order). Null, empty and short
    texts hold none. Rows that share a ``doc_id`` count as places of their own
    but are reported together.
    """
    spark = prepare(documents.sparkSession)
    count, block = slices(spark), (window_words + 1) // 2
    source = documents.select("doc_id", "text")

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
        """Rolling block hashes, which of them lie within one text, and which on its grid."""
        for words in words_of(batch.column("text"), NOT_SPACE, lower=False):
            rolling = windows(words.hashes, block)
            inside = window_rows(words.offsets, block)
            at = np.arange(len(rolling))
            grid = (at - words.offsets[np.searchsorted(words.offsets, at, side="right") - 1]) % block == 0
            yield words, rolling, inside, inside & grid

    def index(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, rolling, _, grid in pieces(batch):
            yield from filter_rows(rolling[grid])

    blocks = spark.sparkContext.broadcast(build_filter(gather(source, ["bits"], index, count)))

    def probe(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, rolling, inside, grid in pieces(batch):
            hits = np.flatnonzero(inside)
            hits = hits[grid[hits] | blocks.value.may_hold(rolling[hits])]
            yield from by_slice(rolling[hits], count=count)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (hashes,) = joined(batches, "u8")
        places, firsts = repeated(hashes)
        for k, bits in filter_rows(hashes[places[firsts]]):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([bits.tobytes()], pa.binary())], names=["slice", "bits"])

    twice = gather(source, ["hashes"], probe, count).mapInArrow(tidy(shared), "slice int, bits binary")
    anchors = spark.sparkContext.broadcast(build_filter(twice.repartitionById(count, twice["slice"])))

    def extend(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        for words, rolling, inside, _ in pieces(batch):
            passages = windows(words.hashes, window_words)
            if not len(passages):
                continue
            seen = np.concatenate([[0], np.cumsum(inside & anchors.value.may_hold(rolling))])
            reach = window_words - block + 1
            starts = np.flatnonzero(window_rows(words.offsets, window_words) & (seen[reach:][: len(passages)] > seen[: len(passages)]))
            row = np.searchsorted(words.offsets, starts, side="right") - 1
            owner, at = row + words.first_row, (starts - words.offsets[row]).astype(np.int32)
            for k, hashes, own, places in by_slice(passages[starts], owner, at, count=count):
                # ``own`` rises, so each document is named once, with its number of windows.
                first = np.flatnonzero(np.diff(own, prepend=-1))
                sizes = np.diff(np.append(first, len(own))).astype(np.int32)
                names = np.where(known[own[first]], ids[own[first]], np.iinfo(np.int64).min).astype(np.int64)
                yield k, hashes, places, names, sizes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages found in two places, packed by the slice that their document belongs to."""
        hashes, places, names, sizes = joined(batches, "u8", "i4", "i8", "i4")
        found = np.sort(repeated(hashes)[0])
        owner = names[np.repeat(np.arange(len(names)), sizes)[found]]
        rows = [(k, o.tobytes(), p.tobytes()) for k, _, o, p in by_slice(mix(owner.astype(U64)), owner, places[found], count=count)]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int32(), pa.binary(), pa.binary()])]
        yield pa.RecordBatch.from_arrays(columns, names=["slice", "names", "places"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, places = joined(batches, "i8", "i4")
        order = np.argsort(names, kind="stable")
        names, places = names[order], places[order]
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[: len(names)])
        ends = np.append(first[1:], len(names))
        for start in range(0, len(first), 2000):
            own = slice(start, start + 2000)
            packed = [places[i:j].tobytes() for i, j in zip(first[own], ends[own])]
            yield pa.RecordBatch.from_arrays([pa.array(names[first[own]]), pa.array(packed, pa.binary())], names=["doc_id", "repeats"])

    passages = gather(source, ["hashes", "places", "names", "sizes"], extend, count)
    found = passages.mapInArrow(tidy(compare), "slice int, names binary, places binary")
    return found.repartitionById(count, found["slice"]).mapInArrow(tidy(collect), "doc_id long, repeats binary")


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the words that repeated passages cover, in all their occurrences.

    Adds ``n_words`` and ``n_removed``. A text that loses words becomes its
    other words joined by single blanks; any other text, null and empty ones
    included, stays as it is. Coverage is judged on the texts as given.
    Columns of those names are replaced; all others stay.
    """
    base = without(documents, "n_words", "n_removed", "repeats", "_owner")
    marks = mark_repeats(documents, window_words).withColumnRenamed("doc_id", "_owner")
    # The marks are the smaller side, so texts are not sorted for this join.
    together = base.join(marks.hint("shuffle_hash"), F.col("doc_id") == F.col("_owner"), "left")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, marks = batch.column("text").to_pylist(), batch.column("repeats").to_pylist()
        total, removed = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for words in words_of(batch.column("text"), NOT_SPACE, lower=False):
            total[words.first_row : words.first_row + len(words.offsets) - 1] = np.diff(words.offsets)
            for i in range(len(words.offsets) - 1):
                row = words.first_row + i
                if marks[row] is None:
                    continue
                own = slice(words.offsets[i], words.offsets[i + 1])
                change = np.zeros(own.stop - own.start + window_words + 1, dtype=np.int64)
                starts = np.unique(np.frombuffer(marks[row], dtype=np.int32))
                starts = starts[starts <= own.stop - own.start - window_words]
                change[starts] += 1
                change[starts + window_words] -= 1
                keep = np.cumsum(change)[: own.stop - own.start] == 0
                removed[row] = len(keep) - keep.sum()
                if removed[row]:
                    texts[row] = b" ".join(
                        words.data[s:e].tobytes() for s, e in zip(words.starts[own][keep], words.ends[own][keep])
                    ).decode()
        return [pa.array(texts, pa.string()), pa.array(total), pa.array(removed)]

    done = append_columns(together, "text string, n_words long, n_removed long", cut, drop=("repeats", "_owner"))
    return done.select(*base.columns, "n_words", "n_removed")
