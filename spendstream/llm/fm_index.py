"""A full-text index of one shard of a corpus, searched for many phrases at once.

The shard is a sequence of small integers (words named by their place in a
vocabulary; 0 stands for a break that no phrase crosses). The index keeps the
Burrows-Wheeler transform in a wavelet matrix, which counts a symbol in any
prefix with one lookup per bit, and every ``SAMPLE``-th suffix position.
All steps work on whole numpy arrays: phrases are searched side by side.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class WaveletMatrix:
    """Rank queries over integers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            before = np.zeros(len(values) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, symbols: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        first = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            position = np.where(one, zeros + before[position], position - before[position])
            first = np.where(one, zeros + before[first], first - before[first])
        return position - first

    def at(self, position: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbols = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            ones = before[position]
            one = before[position + 1] > ones
            symbols |= one.astype(np.int64) << bit
            position = np.where(one, zeros + ones, position - ones)
        return symbols


class ShardIndex:
    """Finds phrases in a shard whose symbols reach up to ``symbols`` and which ends in a break."""

    def __init__(self, shard: np.ndarray, symbols: int):
        order = _suffix_order(shard)
        self.transform = WaveletMatrix(shard[order - 1], max(1, int(symbols).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=symbols + 1))])
        # Positions after a break are sampled too, so no walk back ever crosses one.
        self.sampled = np.where((order % SAMPLE == 0) | (shard[order - 1] == 0), order, -1)

    def _step(self, symbols: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.transform.rank(symbols, position)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search; row ``i`` of ``phrases`` holds ``lengths[i]`` symbols. Gives suffix ranges."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), int(self.smaller[-1]), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((lengths > column) & (low < high))
            symbol = phrases[live, column]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Shard positions of suffixes: walk back to the nearest sampled one, counting the steps."""
        found = self.sampled[suffixes].copy()
        steps, walking = 0, np.flatnonzero(found < 0)
        suffixes = suffixes[walking]
        while len(walking):
            suffixes = self._step(self.transform.at(suffixes), suffixes)
            steps += 1
            there = self.sampled[suffixes]
            found[walking[there >= 0]] = there[there >= 0] + steps
            walking, suffixes = walking[there < 0], suffixes[there < 0]
        return found


def _suffix_order(shard: np.ndarray) -> np.ndarray:
    """The shard's suffixes in order, by doubling the length compared until none tie.

    The closing break sorts before all else, so no two suffixes are equal.
    """
    rank, size = shard.astype(np.int64) + 1, 1
    rank[-1] = 0
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -size)
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank.max() == len(shard) - 1:
            return order
        size *= 2
