"""A compressed full-text index over sequences of word numbers.

The Burrows-Wheeler transform of the text is kept as a wavelet tree (in its
matrix form: one bit vector per bit of the word numbers), so a pattern is
found by one backward step per word, for many patterns at a time.
"""

from __future__ import annotations

import numpy as np

from farebox.llm import textarrays as ta


class BitVector:
    """Bits packed 64 to a word, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:], dtype=np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones_before(self, i: np.ndarray) -> np.ndarray:
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) != 0


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order; every 0 is a separator, smaller the earlier it stands."""
    separators = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    length, top = 1, int(rank.max()) + 1
    while True:
        key = rank * top
        key[:-length] += rank[length:]
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(key), np.int64)
        new[1:] = key[1:] != key[:-1]
        top = int(new.sum())
        if top == len(key):
            return order
        rank[order] = np.cumsum(new) - 1
        length *= 2


class FMIndex:
    """Index of a text of word numbers from 1 on, in which 0 ends each passage.

    The text must end with 0.  Patterns never hold 0, so no match crosses from
    one passage into the next.  Patterns may hold words below ``n_symbols``
    that the text lacks.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int = 0, order: np.ndarray | None = None,
                 sample: int = 16) -> None:
        self.size = len(symbols)
        order = suffix_order(symbols) if order is None else order
        n_symbols = max(n_symbols, int(symbols.max()) + 1)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=n_symbols)))[:-1]
        # Every sample-th place is kept, and those after a separator: the walk back ends there.
        kept = np.arange(self.size) % sample == 0
        kept[1:] |= symbols[:-1] == 0
        self.sampled = BitVector(kept[order])
        self.places = order[kept[order]].astype(np.int32)
        self._build_tree(symbols[order - 1], n_symbols)

    def _build_tree(self, text: np.ndarray, n_symbols: int) -> None:
        self.levels: list[tuple[int, BitVector]] = []
        self.first = np.zeros(n_symbols, np.int64)
        alphabet = np.arange(n_symbols)
        for shift in range(max(1, (n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (text >> shift) & 1 != 0
            level = BitVector(bits)
            self.levels.append((shift, level))
            text = np.concatenate([text[~bits], text[bits]])
            ones = level.ones_before(self.first)
            self.first = np.where((alphabet >> shift) & 1 != 0, level.zeros + ones, self.first - ones)

    def extend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Backward step: where a bound of a pattern's rows goes when ``symbols`` precede the pattern."""
        for shift, level in self.levels:
            ones = level.ones_before(rows)
            rows = np.where((symbols >> shift) & 1 != 0, level.zeros + ones, rows - ones)
        return self.smaller[symbols] + rows - self.first[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of the suffixes that begin with each pattern (one per line)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        for symbols in patterns.T[::-1]:
            low, high = self.extend(symbols, low), self.extend(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the text of the suffix at each row: walk back to the nearest kept place."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled.get(rows))
        while len(walking):
            rows[walking] = self._back(rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled.get(rows[walking])]
        return self.places[self.sampled.ones_before(rows)] + steps

    def _back(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(rows), np.int64)
        for shift, level in self.levels:
            ones, bit = level.ones_before(rows), level.get(rows)
            symbols |= bit.astype(np.int64) << shift
            rows = np.where(bit, level.zeros + ones, rows - ones)
        return self.smaller[symbols] + rows - self.first[symbols]


def earliest_places(symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``size`` words, the first place in the text that holds the same words.

    ``starts`` are the places where the passages of ``symbols`` begin.  All
    passages are streamed backwards through the index of the whole text, one
    word per step; the rows that share ``size`` words with the row reached are
    that window's matches.  Returns the windows' places and those first places.
    """
    order = suffix_order(symbols)
    index = FMIndex(symbols, order=order)
    ends = np.flatnonzero(symbols == 0)
    place = np.arange(len(symbols))
    to_end = ends[np.searchsorted(ends, place)] - place
    # Neighbouring rows match if both hold a whole window and its words are the same.
    window = ta.window_hashes(symbols.astype(np.uint64), size)
    window = np.append(window, np.zeros(len(symbols) - len(window), np.uint64))[order]
    whole = to_end[order] >= size
    new = np.ones(len(order), bool)
    new[1:] = (window[1:] != window[:-1]) | ~whole[1:] | ~whole[:-1]
    match = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    # The suffix at the i-th separator is in row i: every walk starts there, the longest ones first.
    rows = np.argsort(starts - ends)
    at, length = ends[rows], (ends - starts)[rows]
    places, firsts = [], []
    for step in range(1, int(length[0]) + 1):
        going = int(np.searchsorted(-length, -step, side="right"))
        at = at[:going] - 1
        rows = index.extend(symbols[at], rows[:going])
        if step >= size:
            places.append(at)
            firsts.append(first[match[rows]])
    return np.concatenate(places), np.concatenate(firsts)
