"""Find and remove passages of evaluation items from training documents.

A phrase is ``PHRASE_WORDS`` consecutive words of an item (a shorter item is
one phrase). Each batch of documents is a training shard: its words get an
FM-index, every phrase is sought by backward search, the occurrences are
located, and overlapping ones merge into spans to remove. Words that no phrase
can cover never enter the index: only runs of item words, at least as long as
the shortest phrase, are kept. That leaves out no occurrence.

Items are read in blocks of bounded size, and documents pass through one
search per block without a shuffle, so neither table has to be small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import append_columns, prepare, without
from spendstream.llm.fm_index import ShardIndex
from spendstream.llm.word_arrays import ALPHANUMERIC, Words, words_of

PHRASE_WORDS = 10
# Item text handed to every task at once; more items make more blocks.
BLOCK_BYTES = 16 << 20

SPANS = "array<struct<start:int,end:int>>"


@dataclass
class Phrases:
    """Distinct phrases over a sorted vocabulary of word hashes, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]

    @staticmethod
    def of(items: list[tuple[str | None, str]], length: int) -> Phrases:
        texts = pa.array([text for _, text in items], pa.large_string())
        found: dict[tuple, set[str]] = {}
        for piece in words_of(texts, ALPHANUMERIC, lower=True):
            for i in range(len(piece.offsets) - 1):
                own = piece.hashes[piece.offsets[i] : piece.offsets[i + 1]].tolist()
                for at in range(max(1, len(own) - length + 1)) if own else ():
                    found.setdefault(tuple(own[at : at + length]), set()).add(items[piece.first_row + i][0])
        vocabulary = np.unique(np.array([w for phrase in found for w in phrase], dtype=np.uint64))
        words = np.zeros((len(found), length), dtype=np.int64)
        for row, phrase in zip(words, found):
            row[: len(phrase)] = np.searchsorted(vocabulary, np.array(phrase, dtype=np.uint64)) + 1
        lengths = np.array([len(phrase) for phrase in found], dtype=np.int64)
        return Phrases(vocabulary, words, lengths, [sorted(x - {None}) for x in found.values()])


def mark_overlaps(documents: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Add what each document shares with the items.

    ``documents`` needs ``text``, ``items`` needs ``item_id`` and ``text``.
    Words are runs of digits, letters a-z (A-Z folded) and non-ASCII
    characters. Adds ``n_words``, ``hit_spans`` (byte ranges of the UTF-8 text,
    merged, in order), ``n_hit`` (words inside them) and ``hit_items`` (ids as
    strings, distinct, sorted). Null and empty texts have no words and no hits;
    an item without an id hits words but is not listed; one without words finds
    nothing; repeated items count once. Columns of those names are replaced; all others stay.
    """
    prepare(documents.sparkSession)
    source = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna(subset=["text"])
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_BYTES
    result = without(documents, "n_words", "hit_spans", "n_hit", "hit_items").withColumns(
        {"hit_spans": F.lit(None).cast(SPANS), "hit_items": F.lit(None).cast("array<string>")}
    )
    for block in range(blocks):
        own = source.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        phrases = Phrases.of([tuple(r) for r in own.collect()], phrase_words)
        result = _search_block(result, phrases)
    return result


def remove_overlaps(documents: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """The documents with every shared passage cut out of ``text``.

    A document without hits keeps its text as it is, null included. One that
    consists of hits alone keeps what separates them.
    """
    marked = mark_overlaps(documents, items, phrase_words)

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
            if spans:
                raw, at, kept = texts[i].encode(), 0, []
                for span in spans:
                    kept.append(raw[at : span["start"]])
                    at = span["end"]
                texts[i] = b"".join([*kept, raw[at:]]).decode()
        return [pa.array(texts, pa.string())]

    return append_columns(marked, "text string", cut).select(*marked.columns)


def _search_block(documents: DataFrame, phrases: Phrases) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(phrases)

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        spans, items = batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
        n_words, n_hit = np.zeros(len(spans), dtype=np.int64), np.zeros(len(spans), dtype=np.int64)
        for words in words_of(batch.column("text"), ALPHANUMERIC, lower=True):
            rows = slice(words.first_row, words.first_row + len(words.offsets) - 1)
            n_words[rows] = np.diff(words.offsets)
            hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for start, length, phrase in _occurrences(words, shared.value):
                np.add.at(hit, start, 1)
                np.add.at(hit, start + length, -1)
                row = np.searchsorted(words.offsets, start, side="right") - 1 + words.first_row
                for r, p in set(zip(row.tolist(), phrase.tolist())):
                    items[r] = set(items[r] or ()) | set(shared.value.owners[p])
            covered = np.cumsum(hit)[:-1] > 0
            for r in range(rows.start, rows.stop):
                own = slice(*words.offsets[r - rows.start : r - rows.start + 2])
                for span in spans[r] or ():
                    base = words.starts[own] - _row_start(words, r - rows.start)
                    covered[own] |= (base >= span["start"]) & (base < span["end"])
                if covered[own].any():
                    n_hit[r] = covered[own].sum()
                    spans[r] = _merged(words, r - rows.start, covered[own])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        listed = [sorted(x) if x else [] for x in items]
        return [pa.array(n_words), pa.array([x or [] for x in spans], kind), pa.array(n_hit), pa.array(listed, pa.list_(pa.string()))]

    return append_columns(documents, f"n_words long, hit_spans {SPANS}, n_hit long, hit_items array<string>", search)


def _occurrences(words: Words, phrases: Phrases):
    """Word positions, lengths and numbers of the phrases that occur; nothing if none can."""
    if not len(phrases.vocabulary) or not len(words.hashes):
        return
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
    # Breaks: words of no item, and the ends of documents. Runs between them become the shard.
    known = np.concatenate([[0], (symbols > 0).astype(np.int8), [0]])
    firsts, lasts = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    ends = np.unique(np.concatenate([words.offsets, firsts, lasts]))
    firsts, lasts = ends[:-1], ends[1:]
    use = (symbols[firsts] > 0) & (lasts - firsts >= phrases.lengths.min())
    firsts, sizes = firsts[use], (lasts - firsts)[use]
    if not len(firsts):
        return
    # Each run is followed by one break.
    into = np.repeat(firsts - np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]), sizes + 1)
    origin = np.arange(len(into)) + into
    shard = symbols[np.minimum(origin, len(symbols) - 1)]
    shard[np.cumsum(sizes + 1) - 1] = 0
    index = ShardIndex(shard, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    if len(phrase):
        suffix = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(count) - count), count)
        yield origin[index.locate(suffix)], phrases.lengths[phrase], phrase


def _row_start(words: Words, row: int) -> int:
    return int(words.row_starts[row])


def _merged(words: Words, row: int, covered: np.ndarray) -> list[dict]:
    """Byte ranges of runs of covered words, separators between them included."""
    change = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    base, first = _row_start(words, row), words.offsets[row]
    starts = words.starts[first + np.flatnonzero(change == 1)] - base
    ends = words.ends[first + np.flatnonzero(change == -1) - 1] - base
    return [{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)]
