"""Full-text index of one shard: a compressed suffix array searched backwards."""

from __future__ import annotations

import numpy as np


class Ranks:
    """Wavelet tree over small integers: how often a symbol occurs before a position, for many pairs at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))).astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of their suffixes, by doubling; each 0 ends a text and is unique."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()).astype(np.int64)
    step = 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1
        key = rank * (len(rank) + int(symbols.max()) + 2) + ahead
        order = np.argsort(key)
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if new[-1] == len(rank) - 1:
            return order
        rank[order] = new
        step *= 2


class FMIndex:
    """Index of texts over symbols from 1, each text closed by a 0.

    Every ``sampled``-th suffix keeps its position, and so does the first of
    each text; others are found by stepping back through the text.
    """

    def __init__(self, symbols: np.ndarray, sampled: int = 8):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.ranks = Ranks(self.last, int(symbols.max()).bit_length())
        self.kept = (order % sampled == 0) | (self.last == 0)
        self.positions = order[self.kept]
        self.kept_before = np.cumsum(self.kept) - 1

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.before(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that begin with each phrase, as first and end; phrases stand at the right, after zeros."""
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[:, column]
            on = np.flatnonzero((symbol > 0) & (symbol < len(self.smaller) - 1) & (end > first))
            end[(symbol >= len(self.smaller) - 1)] = 0
            first[on], end[on] = self.back(symbol[on], first[on]), self.back(symbol[on], end[on])
        return first, np.maximum(first, end)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        moving = np.flatnonzero(~self.kept[row])
        while len(moving):
            row[moving] = self.back(self.last[row[moving]], row[moving])
            steps[moving] += 1
            moving = moving[~self.kept[row[moving]]]
        return self.positions[self.kept_before[row]] + steps
