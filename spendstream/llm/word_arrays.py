"""Words and word n-grams of many texts at once, as numpy arrays of 64-bit hashes.

Splitting and hashing work on the UTF-8 bytes that Arrow already holds, so no
Python string is made per word. All separators are ASCII, and every byte of a
multi-byte character is a word byte, so splitting bytes equals splitting
characters. Letters A-Z are folded to lower case on request.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes of text worked on at a time; a single longer text is a piece of its own.
PIECE_BYTES = 1 << 21
# Words above this many bytes are hashed one by one.
LONG_WORD = 64

ANY = np.ones(256, dtype=bool)
#: Word bytes when white space separates: all but blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ANY.copy()
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Word bytes when everything but digits, lower-case letters and non-ASCII characters separates.
ALPHANUMERIC = ~ANY
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: By their first two bytes, characters that are words of their own: ASCII marks, other punctuation, and scripts written without blanks.
SINGLE = np.zeros((256, 256), dtype=bool)
SINGLE[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
SINGLE[0xC2, 0x80:] = SINGLE[0xE2, 0x80:0x82] = True  # Latin-1 and general punctuation
SINGLE[0xE0, 0xB8:] = SINGLE[0xE1, 0x80:0x83] = SINGLE[0xE1, 0x9E:0xA0] = True  # Thai, Lao, Tibetan, Burmese, Khmer
SINGLE[0xE3:0xEA] = SINGLE[0xF0] = True  # Chinese and Japanese, emoji
_CHARACTER_BYTES = np.ones(256, dtype=np.int64)
_CHARACTER_BYTES[0xC0:0xE0], _CHARACTER_BYTES[0xE0:0xF0], _CHARACTER_BYTES[0xF0:] = 2, 3, 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_KEEP_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=U64)
_STEP = U64(0x9E3779B97F4A7C15)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


@dataclass
class Words:
    """The words of consecutive rows of a batch.

    Row ``first_row + i`` owns the words ``offsets[i]:offsets[i + 1]``; a word
    covers the bytes ``starts:ends`` of ``data``, the texts as given, in which
    the row's text starts at ``row_starts[i]``.
    """

    first_row: int
    row_starts: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets per row (one more than rows) and the bytes; a null text has none."""
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def words_of(texts: pa.Array, word_bytes: np.ndarray, lower: bool, single: np.ndarray | None = None) -> Iterator[Words]:
    """Split and hash the texts of a batch, a bounded piece of whole rows at a time.

    Characters marked in ``single`` (such as ``SINGLE``) are words of their own.
    """
    if not len(texts):
        return
    at, data = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, side="right")) - 1)
        yield _split(row, at[row : end + 1] - at[row], data[at[row] : at[end]], word_bytes, lower, single)
        row = end


def _split(first_row: int, rows: np.ndarray, data: np.ndarray, word_bytes: np.ndarray, lower: bool, single: np.ndarray | None) -> Words:
    n = len(data)
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = fold_case(data) if lower else data
    inside = word_bytes[padded[:n]]
    edge = np.zeros(n + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if single is not None:
        alone = np.flatnonzero(single[padded[:n], padded[1 : n + 1]])
        edge[alone] = edge[np.minimum(alone + _CHARACTER_BYTES[padded[alone]], n)] = True
    edge[rows] = True  # two texts never share a word
    edges = np.flatnonzero(edge)
    starts = edges[:-1][inside[edges[:-1]]] if n else edges[:0]
    ends = edges[1:][inside[edges[:-1]]] if n else edges[:0]
    return Words(first_row, rows, np.searchsorted(starts, rows), _hash(padded, starts, ends - starts), starts, ends, data)


def _hash(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Eight bytes of every word at a time."""
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    h = mix(lengths.astype(U64) * _STEP)
    left = np.flatnonzero(lengths <= LONG_WORD)
    done = 0
    while len(left):
        value = eight[starts[left] + done] & _KEEP_LOW_BYTES[np.minimum(lengths[left] - done, 8)]
        h[left] = mix(h[left] + _STEP ^ value)
        done += 8
        left = left[lengths[left] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = padded[starts[i] : starts[i] + lengths[i]].tobytes()
        h[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return h


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words, by joining runs of doubling length."""
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    total, covered = np.zeros(n, dtype=U64), 0
    run, size = hashes, 1
    while True:
        if length & size:
            total = mix(total + _STEP) ^ run[covered : covered + n] if covered else run[:n]
            covered += size
        if covered == length:
            return mix(total + U64(length))
        run = mix(run[: len(run) - size] + _STEP) + run[size:]
        size *= 2


def window_rows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Mask over all window starts: those whose window ends in the row it starts in."""
    total = int(offsets[-1])
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    for back in range(1, length):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside
