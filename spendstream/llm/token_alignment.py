"""Align the tokens of two tokenizers over the same text.

Both token sequences cover the same bytes. Where a token of each ends at the
same byte, the text can be cut; between two cuts lies a group of tokens that
stand for each other. Cuts are found by divide and conquer: a shared end near
the middle is looked up by bisection, then both halves are searched, and what
has no shared end stays one group.

No token of either vocabulary goes on past a blank that follows a word. So a
text is first taken apart there, and each distinct piece is encoded and aligned
once, however often it occurs.

How strongly two ids belong together is counted over the whole corpus.
Documents stay in blocks, each with the id pairs it holds; only these pairs are
shuffled, added up, and sent back to the blocks that asked.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, tidy
from spendstream.session import cut_lineage

SPACE = "▁"
BLANK_AFTER_WORD = re.compile(r"(?<=\S) (?=\S)")
# Pieces that the tokenizers get in one call.
PIECES_AT_ONCE = 100

RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``i, j`` with ``a[i] == b[j]``, in order; both arrays rise.

    All open stretches are halved at once: the middle end of each is looked up in
    ``b`` by bisection, and both sides of it are searched further. A stretch
    without a shared end is left as it is.
    """
    found = [np.zeros(0, dtype=np.int64)]
    low, high = np.zeros(1, dtype=np.int64), np.full(1, len(a) if len(b) else 0, dtype=np.int64)
    while len(low := low[(open_ := low < high)]):
        high = high[open_]
        middle = (low + high) // 2
        place = np.minimum(np.searchsorted(b, a[middle]), len(b) - 1)
        found.append(middle[b[place] == a[middle]])
        low, high = np.concatenate([low, middle + 1]), np.concatenate([middle, high])
    cuts = np.sort(np.concatenate(found))
    return cuts, np.searchsorted(b, a[cuts])


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones themselves, then from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [value for value in range(256) if value not in own]
    return {chr(value): value for value in own} | {chr(256 + n): value for n, value in enumerate(others)}


class TokenPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B) that puts a blank before each text."""

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_source = Path(byte_file).read_text(encoding="utf-8")
        self.piece_source = Path(piece_file).read_bytes()

    def __getstate__(self) -> dict:
        return {"byte_source": self.byte_source, "piece_source": self.piece_source}

    def load(self) -> TokenPair:
        """Build both tokenizers, once on each worker."""
        if hasattr(self, "a"):
            return self
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_source)
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        a = tokenizers.Tokenizer.from_str(self.byte_source)
        a.encode_special_tokens = True
        alphabet = byte_alphabet()
        names = a.get_vocab()
        self.a_bytes = [b""] * (1 + max(names.values()))
        for token, i in names.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.cuts = not any(re.search(r"\S ", token.decode(errors="replace")) for token in [*self.a_bytes, *self.b_bytes])
        self.sizes = [np.array(list(map(len, known)), dtype=np.int64) for known in (self.a_bytes, self.b_bytes)]
        self.a = a
        return self

    def pieces(self, text: str) -> list[str]:
        """Parts of a text; a blank belongs before each of them, the first included."""
        return BLANK_AFTER_WORD.split(text) if self.cuts else [text]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order pieces were encoded in, and in that order A's ids, how many each piece has, and the same for B.

        A piece whose bytes a tokenizer changes has none. Pieces between blanks go
        to the tokenizers many at a time, as one text.
        """
        between = [self.cuts and not (p[0].isspace() or p[-1].isspace()) for p in pieces]
        many = list(compress(range(len(pieces)), between))
        calls = [many[start : start + PIECES_AT_ONCE] for start in range(0, len(many), PIECES_AT_ONCE)]
        calls += [[k] for k, joins in enumerate(between) if not joins]
        order, parts = [], [[np.zeros(0, dtype=np.int32)] for _ in range(4)]
        while calls:
            own = calls.pop()
            each = [(" " + pieces[k]).encode() for k in own]
            whole = b"".join(each)
            text = whole.decode()
            ids = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
            if any(b"".join(map(known.__getitem__, i)) != whole for known, i in zip((self.a_bytes, self.b_bytes), ids)):
                if len(own) > 1:
                    calls += [[k] for k in own]
                    continue
                ids = [], []
            order += own
            ends = np.cumsum(list(map(len, each)))
            for part, (side, sizes) in enumerate(zip(ids, self.sizes)):
                side = np.array(side, dtype=np.int32)
                stops = np.searchsorted(np.cumsum(sizes[side]), ends, side="right")
                parts[2 * part].append(side)
                parts[2 * part + 1].append(np.diff(stops, prepend=0).astype(np.int32))
        return np.array(order, dtype=np.int32), list(map(np.concatenate, parts))


class Block:
    """Some texts as numbers of distinct pieces, and the ids of each piece.

    ``texts`` holds the piece numbers of all texts end to end and ``lengths`` how
    many belong to each; ``a`` and ``a_lengths``, ``b`` and ``b_lengths`` hold the
    ids of the pieces likewise.
    """

    PARTS = ("texts", "lengths", "a", "a_lengths", "b", "b_lengths")

    def __init__(self, *parts: np.ndarray):
        self.texts, self.lengths, self.a, self.a_lengths, self.b, self.b_lengths = parts

    @staticmethod
    def of(texts: list[str | None], pair: TokenPair) -> Block:
        numbers: dict[str, int] = {}
        coded = [np.array([numbers.setdefault(p, len(numbers)) for p in pair.pieces(text)] if text else [], dtype=np.int32) for text in texts]
        order, ids = pair.encode(list(numbers))
        place = np.empty_like(order)
        place[order] = np.arange(len(order), dtype=np.int32)
        coded = [place[own] for own in coded]
        changed = ids[1] == 0
        if changed.any():
            coded = [own[:0] if changed[own].any() else own for own in coded]
        return Block(np.concatenate(coded), np.array(list(map(len, coded)), dtype=np.int32), *ids)

    def packed(self) -> list[bytes]:
        """All parts as compressed bytes: they are written once and shuffled once."""
        return [zlib.compress(getattr(self, name).astype("<i4").tobytes(), 1) for name in self.PARTS]

    @staticmethod
    def unpacked(parts: list[bytes]) -> Block:
        return Block(*(np.frombuffer(zlib.decompress(part), dtype="<i4") for part in parts))

    def align(self, pair: TokenPair) -> None:
        """Find the cuts of all pieces: they lie end to end, and both tokenizers end a token where a piece ends."""
        self.a_cuts, self.b_cuts = shared_ends(*(np.cumsum(sizes[ids]) for sizes, ids in zip(pair.sizes, (self.a, self.b))))
        self.links = self.a[self.a_cuts].astype(np.int64) << 32 | self.b[self.b_cuts]
        owner = np.repeat(np.arange(len(self.a_lengths)), self.a_lengths)[self.a_cuts]
        self.n_links = np.bincount(owner, minlength=len(self.a_lengths))

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The linked id pairs of all texts and how often each occurs."""
        times = np.bincount(self.texts, minlength=len(self.n_links))
        pairs, place = np.unique(self.links, return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, place, np.repeat(times, self.n_links))
        return pairs[counts > 0], counts[counts > 0]

    def results(self, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> list[pa.Array]:
        """The result columns after ``doc_id``, given the corpus-wide count of each pair and whether it is its B id's best."""
        score = np.zeros((len(self.links) + 1, 2), dtype=np.int64)
        if len(pairs):
            # A piece that only rejected texts hold may have pairs that nothing counts; no result includes them.
            order = np.argsort(pairs)
            place = order[np.minimum(np.searchsorted(pairs, self.links, sorter=order), len(pairs) - 1)]
            score[1:] = np.column_stack([best[place], counts[place]]).cumsum(axis=0)
        last = np.cumsum(self.n_links)
        good, counted = (score[last] - score[last - self.n_links]).T
        stops = np.cumsum(self.lengths)
        totals = []
        for each in (self.a_lengths, self.b_lengths, self.n_links, self.n_links, good, counted):
            sums = np.concatenate([[0], np.cumsum(each[self.texts], dtype=np.int64)])
            totals.append(pa.array(sums[stops] - sums[stops - self.lengths]))
        written, texts = self._written_groups(), self.texts.tolist()
        groups = [b"".join([written[n] for n in texts[stop - length : stop]])[:-1] for stop, length in zip(stops.tolist(), self.lengths.tolist())]
        return [*totals, pa.array(groups, pa.binary()).cast(pa.string())]

    def _written_groups(self) -> list[bytes]:
        """The groups of each piece as text, each followed by a semicolon."""
        size = 1 + max(self.a.max(initial=0), self.b.max(initial=0))
        signs = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_binary())
        a, b = self.a.astype(np.int64), self.b.astype(np.int64)
        a[self.a_cuts] += size
        b[self.b_cuts] += 2 * size
        # B's ids of a group follow A's: an id moves back by what the other side has written before it.
        a_group = np.searchsorted(self.a_cuts, np.arange(len(a)))
        b_group = np.searchsorted(self.b_cuts, np.arange(len(b)))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], self.b_cuts + 1])[a_group]] = a
        order[np.arange(len(b)) + self.a_cuts[b_group] + 1] = b
        _, offsets, data = signs.take(pa.array(order)).buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], np.cumsum(self.a_lengths + self.b_lengths)])].tolist()
        data = data.to_pybytes() if data else b""
        return [data[start:end] for start, end in zip(ends[:-1], ends[1:])]


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' ids for every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of either side; ``groups``
    as text (``a1,a2|b1;a3|b2,b3``) and their number; ``n_links``, the pairs of
    tokens that end at the same byte; ``n_best``, those links whose id pair is the
    most frequent one of its B id in the corpus, ties included; and ``count_sum``,
    the corpus-wide counts of all links added up.

    Texts that are null or empty, or that a tokenizer can't give back byte by byte
    (such as those with U+2581), have no tokens: zeros and an empty ``groups``.
    Repeated rows count and return as often as they occur. Other columns are left out.
    """
    spark = prepare(documents.sparkSession)
    pair = spark.sparkContext.broadcast(TokenPair(byte_file, piece_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            block = Block.of(batch.column("text").to_pylist(), pair.value.load())
            block.align(pair.value)
            links = pa.StructArray.from_arrays([pa.array(x) for x in block.pair_counts()], names=["pair", "n"])
            one = [[TaskContext.get().partitionId() << 32 | number], *([part] for part in block.packed())]
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (batch.column("doc_id"), links)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, one), *lists], names=["block", *Block.PARTS, "doc_ids", "links"])

    layout = f"block long, {', '.join(f'{part} binary' for part in Block.PARTS)}, doc_ids array<long>, links array<struct<pair long, n long>>"
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = cut_lineage(rows.mapInArrow(tidy(encode), layout))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block.unpacked([batch.column(part)[k].as_py() for part in Block.PARTS])
                block.align(pair.value.load())
                counted = batch.column("counted")[k].values
                known = [x.to_numpy(zero_copy_only=False) for x in counted.flatten()] if counted is not None else [np.zeros(0, dtype=np.int64)] * 3
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[k].values, *block.results(*known)], names=names)

    asked = _count_pairs(blocks.select("block", F.inline("links")))
    return blocks.drop("links").join(asked, "block", "left").mapInArrow(tidy(finish), RESULT)


def _count_pairs(links: DataFrame) -> DataFrame:
    """For each block, its id pairs with their counts over all blocks, and whether no pair of the B id has more."""
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    # One row per id of B: as many as its vocabulary at most.
    most = counts.groupBy(b_id).agg(F.max("count").alias("most"))
    rated = counts.withColumn("b", b_id).join(F.broadcast(most), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    counted = F.struct("pair", "count", "best")
    return links.select("block", "pair").join(rated, "pair").groupBy("block").agg(F.collect_list(counted).alias("counted"))
