"""Encode text to SentencePiece BPE ids and back, exactly as the library does.

A text falls apart into chunks that no merge crosses: a word with the blanks
before it, a run of other characters, or a line feed. Within a chunk the encoder takes the longest piece
that matches and is compatible with the piece before it, and steps back when no
piece fits; places it has stepped back from are remembered as bits, so each is
tried once. Two neighbours are compatible if merging their characters anew
would leave them as two pieces. Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from spendstream.llm.batches import append_columns

SPACE = "▁"
UNKNOWN = " ⁇ ".encode()
# Chunks and neighbour checks a worker remembers; a bound on memory, not on what is encoded.
REMEMBERED = 1 << 17
# Longer chunks are encoded anew each time.
LONGEST_REMEMBERED = 64


class PieceCodec:
    """The vocabulary of a model file, and encoding and decoding with it.

    Holds plain lists, so Spark can ship it; what is built from them is built
    once on each worker.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.end_id, self.unknown_id = model.eos_id(), model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        # Merges with higher scores come first.
        self.turn = [-model.get_score(i) for i in ids]
        self.text = {i: piece for piece, i in self.pieces.items()}
        merges = {i: self._last_merge(piece) for piece, i in self.pieces.items() if len(piece) > 1}
        self.halves = {i: halves for i, halves in merges.items() if halves}
        self.surface = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in special:
            self.surface[i] = UNKNOWN if model.is_unknown(i) else b""
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])

    @staticmethod
    def of(model_file: str | Path) -> PieceCodec:
        return PieceCodec(str(model_file))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def _build(self) -> None:
        if hasattr(self, "_matcher"):
            return
        self._matcher = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if len(piece) == 1 or i in self.halves:
                self._matcher.add_word(piece, (i, len(piece)))
        self._matcher.make_automaton()
        self._chunks = self._chunk_pattern()
        self._fit = lru_cache(maxsize=REMEMBERED)(self._compatible)
        self._remembered = lru_cache(maxsize=REMEMBERED)(self._encode_chunk)

    def _chunk_pattern(self) -> re.Pattern:
        """Where a text may be cut: no piece of the vocabulary reaches across."""
        lone = "" if any("\n" in piece for piece in self.pieces) else "\n"
        numerals = "".join(sorted({c for piece in self.pieces for c in piece if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
        letter = rf"[^\W\d_{numerals}]"
        is_letter = re.compile(letter).match
        if any(len({bool(is_letter(c)) for c in piece.lstrip(SPACE)}) > 1 for piece in self.pieces):
            return re.compile(f" *[^ {lone}]+| +" + (f"|{lone}" if lone else ""))
        return re.compile(rf" *{letter}+| *(?:[^\w {lone}]|[\d_{numerals}])+| +" + (f"|{lone}" if lone else ""))

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers, without an end id."""
        self._build()
        if not text:
            return b""
        chunks = self._chunks.findall(" " + (text.replace(SPACE, " ") if SPACE in text else text))
        if max(map(len, chunks)) <= LONGEST_REMEMBERED:
            return b"".join(map(self._remembered, chunks))
        return b"".join([(self._remembered if len(c) <= LONGEST_REMEMBERED else self._encode_chunk)(c) for c in chunks])

    def _encode_chunk(self, chunk: str) -> bytes:
        chunk = chunk.replace(" ", SPACE)
        matches: list[list[tuple[int, int]] | None] = [None] * len(chunk)
        for last, (piece, length) in self._matcher.iter(chunk):
            start = last + 1 - length
            if matches[start] is None:
                matches[start] = [(last + 1, piece)]
            else:
                matches[start].append((last + 1, piece))
        if None not in matches:
            return array("i", self._encode_known(matches, 0, len(chunk))).tobytes()
        ids: list[int] = []
        start = 0
        for gap in [at for at, found in enumerate(matches) if found is None]:
            if gap > start:
                ids += self._encode_known(matches, start, gap)
            ids += [self.bytes[b] for b in chunk[gap].encode()] if self.bytes else [0]
            start = gap + 1
        if start < len(chunk):
            ids += self._encode_known(matches, start, len(chunk))
        return array("i", ids).tobytes()

    def _encode_known(self, matches: list[list[tuple[int, int]]], start: int, stop: int) -> list[int]:
        """Backtracking over a stretch in which every character is a piece."""
        fit = self._fit
        pieces: list[int] = []
        chosen: list[tuple[int, int]] = []  # where each piece starts, and its place among the matches there
        failed: bytearray | None = None  # one bit for each place stepped back from
        at, choice = start, len(matches[start]) - 1
        while at < stop:
            here = matches[at]
            while choice >= 0:
                end, piece = here[choice]
                tried = failed is not None and failed[(end - start) >> 3] >> ((end - start) & 7) & 1
                if not tried and (not pieces or fit(pieces[-1], piece)):
                    break
                choice -= 1
            if choice >= 0:
                pieces.append(piece)
                chosen.append((at, choice))
                at = end
                choice = len(matches[at]) - 1 if at < stop else 0
            else:
                if failed is None:
                    failed = bytearray((stop - start) // 8 + 1)
                failed[(at - start) >> 3] |= 1 << ((at - start) & 7)
                pieces.pop()
                at, choice = chosen.pop()
                choice -= 1
        return pieces

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes this one, or None if its characters never merge to it."""
        parts = [self.pieces[c] for c in piece]
        while len(parts) > 1:
            ready = [(self.turn[m], i, m) for i in range(len(parts) - 1) if (m := self._merge(parts[i], parts[i + 1])) is not None]
            if not ready:
                return None
            _, i, merged = min(ready)
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[i : i + 2] = [merged]
        return None

    def _merge(self, left: int, right: int) -> int | None:
        return self.pieces.get(self.text[left] + self.text[right])

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges of both pieces, latest first, and look for one across the border that came sooner.

        Of equal merges the leftmost goes first, so a merge across the border
        beats its equal on the right, but not on the left.
        """
        limit, ties = float("inf"), False
        while True:
            across = self._merge(left, right)
            if across is not None and (self.turn[across] < limit or ties and self.turn[across] == limit):
                return False
            inner, outer = self.halves.get(left), self.halves.get(right)
            left_turn = self.turn[left] if inner else -1.0
            right_turn = self.turn[right] if outer else -1.0
            if left_turn < 0 and right_turn < 0:
                return True
            if left_turn > right_turn:
                limit, ties, left = left_turn, False, inner[1]
            else:
                limit, ties, right = right_turn, True, outer[0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a byte that is part of no character becomes U+FFFD."""
        flat = pa.array(self.surface, pa.large_binary()).take(ids.values)
        _, offsets, data = flat.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[ids.offsets.to_numpy()]
        raw = data.to_pybytes() if data is not None else b""
        numbers, firsts = ids.values.to_numpy(), ids.offsets.to_numpy()[:-1].tolist()
        texts = []
        for start, end, first in zip(ends[:-1].tolist(), ends[1:].tolist(), firsts):
            text = raw[start:end]
            # The blank that encoding puts first goes; an unknown token's own blank stays.
            if text.startswith(b" ") and numbers[first] != self.unknown_id:
                text = text[1:]
            try:
                texts.append(text.decode())
            except UnicodeDecodeError:
                texts.append(_each_bad_byte(text))
        return pa.array(texts, pa.string())


def _each_bad_byte(text: bytes) -> str:
    """One U+FFFD for every byte outside a valid character."""
    good = text.decode(errors="surrogateescape")
    return re.sub("[\udc80-\udcff]", "�", good)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` with an end id, and ``decoded``, the text they decode to.

    Null and empty texts get the end id alone and decode to an empty text.
    Columns of those names are replaced; all others stay.
    """
    codec = documents.sparkSession.sparkContext.broadcast(PieceCodec.of(model_file))

    def both(batch: pa.RecordBatch) -> list[pa.Array]:
        own = codec.value
        end = np.int32(own.end_id).tobytes()
        packed = [own.encode(text or "") + end for text in batch.column("text").to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
        return [ids, own.decode(ids)]

    return append_columns(documents, "ids array<int>, decoded string", both)
