"""A full-text index of word sequences: backward search over a wavelet matrix, with sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; every 0 is a separator that differs from all others."""
    n = len(text)
    apart = text == 0
    rank = np.where(apart, np.cumsum(apart) - 1, text + apart.sum())
    step = 1
    while True:
        key = rank.astype(np.int64) * (n + int(text.max(initial=0)) + 2)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[False], key[order][1:] != key[order][:-1]]).cumsum()
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Finds where given word sequences occur in ``text``, runs of word numbers from 1 each ended by a 0."""

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        before = text[order - 1]
        self.sample = np.where((order % SAMPLE == 0) | (before == 0), order, -1)
        self.bits = int(text.max(initial=0)).bit_length()
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        self.zeros = []
        column = before
        for level in reversed(range(self.bits)):
            bit = (column >> level) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - bit)]))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        self.begin = np.searchsorted(*self._bottom(column))

    def _bottom(self, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the last level by bit-reversed value, in which order they lie there."""
        reverse = np.zeros(1 << self.bits, np.int64)
        for level in range(self.bits):
            reverse |= ((np.arange(1 << self.bits) >> level) & 1) << (self.bits - 1 - level)
        return reverse[column], reverse

    def _follow(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with ``word`` and go on with a suffix above ``row`` end in the order."""
        at = row
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):
            left = zeros[at]
            at = np.where((word >> level) & 1, zeros[-1] + at - left, left)
        return self.smaller[word] + at - self.begin[word]

    def _word_before(self, row: np.ndarray) -> np.ndarray:
        word, at = np.zeros(len(row), np.int64), row
        for zeros in self.zeros:
            left = zeros[at]
            bit = zeros[at + 1] == left
            word = word * 2 + bit
            at = np.where(bit, zeros[-1] + at - left, left)
        return word

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the rows of ``phrases``, all of one length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sample))
        alive = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            word = word[alive]
            known = word < len(self.begin)
            alive, word = alive[known], word[known]
            low, high = self._follow(word, low[known]), self._follow(word, high[known])
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        count = high - low
        phrase = np.repeat(alive, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        position, steps = self.sample[row], 0
        pending = np.flatnonzero(position < 0)
        while len(pending):
            steps += 1
            row[pending] = self._follow(self._word_before(row[pending]), row[pending])
            position[pending] = np.where(self.sample[row[pending]] < 0, -1, self.sample[row[pending]] + steps)
            pending = pending[position[pending] < 0]
        return phrase, position
