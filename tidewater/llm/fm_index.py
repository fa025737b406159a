"""A full-text index over numbered words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length until all differ."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        ahead = np.r_[rank[length:], np.full(min(length, len(rank)), -1)] + 1
        key = rank * (len(rank) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if new[order[-1]] == len(rank) - 1:
            return order
        rank, length = new, 2 * length


class FMIndex:
    """Finds all places of word sequences in ``text``, an array of numbers from 1 up.

    Every ``sample``-th text position is stored with its row; other rows walk
    back through the text until they meet one.
    """

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.r_[text, 0].astype(np.int64)
        order = suffix_order(text)
        last = text[order - 1]
        self.size, self.levels = len(text), max(int(text.max()).bit_length(), 1)
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=1 << self.levels))]
        self.last = last
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = last >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bit)])
            self.zeros.append(int(len(bit) - bit.sum()))
            last = np.r_[last[bit == 0], last[bit == 1]]
        kept = order % sample == 0
        self.known, self.places = np.r_[0, np.cumsum(kept)], order[kept]

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` stands among the first ``row`` words of the transformed text."""
        start = np.zeros_like(row)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = word >> (self.levels - 1 - depth) & 1
            start = np.where(bit == 1, zeros + ones[start], start - ones[start])
            row = np.where(bit == 1, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per phrase (one row of equal length each) the range of rows whose suffixes start with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for word in phrases.T[::-1]:
            known = word < 1 << self.levels
            word = np.where(known, word, 0)
            low, high = self.first[word] + self.rank(word, low), self.first[word] + self.rank(word, high)
            high = np.where(known, high, low)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        rows, steps, open_ = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_):
            now = rows[open_]
            open_ = open_[self.known[now + 1] == self.known[now]]
            word = self.last[rows[open_]]
            rows[open_] = self.first[word] + self.rank(word, rows[open_])
            steps[open_] += 1
        return self.places[self.known[rows]] + steps
