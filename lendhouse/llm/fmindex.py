"""An FM-index over runs of integer symbols, with wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Each 0 ends a run and differs from every other 0."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + np.count_nonzero(ends))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))[:n]
        if n == 0 or new[order[-1]] == n - 1:
            return order
        rank, width = new, 2 * width


class WaveletRanks:
    """How often a symbol occurs before a position, by one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))).astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        first = np.zeros_like(before)
        for bit, ones, zeros in self.levels:
            is_one = (symbol >> bit & 1).astype(bool)
            first = np.where(is_one, zeros + ones[first], first - ones[first])
            before = np.where(is_one, zeros + ones[before], before - ones[before])
        return before - first


class FMIndex:
    """Finds phrases in ``symbols``, whose runs end in 0; other symbols are below ``size``."""

    def __init__(self, symbols: np.ndarray, size: int, step: int = 8):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]  # the symbol in front of each suffix
        self.ranks = WaveletRanks(self.before, size)
        self.firsts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))
        # Every step-th position is kept, and every start of a run, which has no symbol of its run in front.
        self.sampled = (order % step == 0) | (self.before == 0)
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` the range of suffixes that start with it, found from its last symbol back."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.firsts[symbol] + self.ranks.rank(symbol, low)
            high = self.firsts[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: each steps back through the text to the next sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[at])):
            symbol = self.before[at[open_]]
            at[open_] = self.firsts[symbol] + self.ranks.rank(symbol, at[open_])
            steps[open_] += 1
        return self.samples[self.sample_no[at]] + steps
