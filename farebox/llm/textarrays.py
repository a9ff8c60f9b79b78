"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

The operators that compare word sequences (windows, shingles, phrases) all
start here: a batch of texts is one byte array, words are ranges of it, and
every word gets a 64-bit hash from prefix sums, so no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the size of every temporary array.
BLOCK_BYTES = 250_000

_SPACES = [9, 10, 11, 12, 13, 32]
_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def not_space() -> np.ndarray:
    """Byte table of words that end only at white space."""
    table = np.ones(256, bool)
    table[_SPACES] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Byte table of words of ASCII letters and digits and all non-ASCII characters."""
    table = np.zeros(256, bool)
    table[ord("0"):ord("9") + 1] = True
    table[ord("a"):ord("z") + 1] = True
    table[128:] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; other characters stay as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


class Texts(NamedTuple):
    """Texts end to end: text i is ``data[offsets[i]:offsets[i + 1]]``; ``first`` is its row."""

    data: np.ndarray
    offsets: np.ndarray
    first: int


class Words(NamedTuple):
    """Words in text order: byte range, hash and number of the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, ends, chars = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(chars, np.uint8) if chars is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(2 * n, BLOCK_BYTES + BLOCK_BYTES // 4), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes have equal hashes wherever they stand."""
    return sequence_hashes(_BYTE_VALUES.take(data), start, end)


def sequence_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of an array of 64-bit values."""
    n = len(values)
    powers = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=sums[1:])
    # Scale each range as if it began at n, then back to 0: only powers from 0 on are known.
    hashes = (sums[end] - sums[start]) * powers[n - start]
    return mixed(hashes * _inverse_power(n) + (end - start).astype(np.uint64))


def _inverse_power(n: int) -> np.uint64:
    """The inverse of base**n modulo 2**64: makes hashes comparable between blocks."""
    return np.uint64(pow(int(_BASE), -n, 2**64))


def find_words(texts: Texts, table: np.ndarray) -> Words:
    """All words: longest byte runs that ``table`` allows, within one text."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = table.take(texts.data)
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & (~inside[1:] | edge[1:])
    end = np.flatnonzero(ends)
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(start, end, text, range_hashes(texts.data, start, end))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive word hashes at each place; empty if there are fewer."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        total = total * np.uint64(0xF1357AEA2E62A9C5) + words[k:k + n]
    return mixed(total)


def word_counts(words: Words, n_texts: int) -> np.ndarray:
    """Number of words of each text."""
    return np.bincount(words.text, minlength=n_texts)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of one occurrence of each distinct value, and for every value the number of its class."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    classes = np.empty(len(values), np.int64)
    classes[order] = np.cumsum(new) - 1
    return order[new], classes


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start[i] .. start[i] + length[i] - 1``, end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)
