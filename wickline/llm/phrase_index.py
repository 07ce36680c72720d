"""A full-text index over words: Burrows-Wheeler transform, wavelet-tree ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np

#: Every how many words of a run the index keeps a suffix's position.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling.

    Zeros end a run of words. They sort first, by place, so that two suffixes
    differ at the end of a run at the latest.
    """
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + int(symbols.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class WaveletTree:
    """Counts of a symbol before any place of a sequence, one bit of the symbols on each level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self._levels.append((bit, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros_like(places)
        for bit, ones, zeros in self._levels:
            one = ((symbols >> bit) & 1).astype(bool)
            a, b = ones[start], ones[places]
            start = np.where(one, zeros + a, start - a)
            places = np.where(one, zeros + b, places - b)
        return places - start


class PhraseIndex:
    """Finds phrases in a text of positive word numbers whose runs each end with a zero."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        self._before = text[order - 1]  # the transform: the word before each suffix
        self._tree = WaveletTree(self._before)
        self._below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        starts = np.maximum.accumulate(np.where(np.concatenate([[0], text[:-1]]) == 0, np.arange(len(text)), 0))
        sampled = (order - starts[order]) % SAMPLE == 0
        self._position = np.where(sampled, order, -1)

    def _step(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._below[words] + self._tree.rank(words, places)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases (one in each row) the number of the phrase and the start of every occurrence."""
        number = np.flatnonzero((phrases < len(self._below) - 1).all(axis=1))
        last = phrases[number, -1]
        low, high = self._below[last], self._below[last + 1]
        for column in reversed(range(phrases.shape[1] - 1)):
            found = low < high
            number, low, high = number[found], low[found], high[found]
            words = phrases[number, column]
            low, high = self._step(words, low), self._step(words, high)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(number, counts)
        rows = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return phrase, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk back from each suffix to one whose position is kept."""
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(self._position[rows] < 0)
        rows = rows.copy()
        while len(walking):
            rows[walking] = self._step(self._before[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[self._position[rows[walking]] < 0]
        return self._position[rows] + steps
