"""Token ids of whole texts, encoding each distinct word of a batch once.

Byte-level BPE never merges across the point where white space begins, so a
text can be cut there and its pieces encoded on their own.  Words repeat so
often that this leaves a small share of the text to encode.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farebox.llm import textarrays as ta

#: Pieces kept between batches; beyond it the memory is emptied and filled anew.
REMEMBERED = 400_000
#: New pieces encoded as one string.
JOINED = 200
#: Marks that end a word: a letter and the mark after it never merge.
WORD_ENDS = ".,;:!?"


class Encoded(NamedTuple):
    """Ids of consecutive rows: row ``first + i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    first: int


def _byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_LETTERS = _byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SPACES = _byte_table("\t\n\v\f\r ")


def piece_starts(texts: ta.Texts, word_ends: np.ndarray) -> np.ndarray:
    """Where white space begins, a mark of ``word_ends`` follows a letter, or a text begins.

    White space after non-ASCII white space (U+0085, U+00A0 and characters whose
    first byte is E1, E2 or E3 may be such) belongs to the piece before it.
    """
    data = texts.data
    space = _SPACES.take(data)
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
    begins[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    begins[1:] |= word_ends.take(data[1:]) & _LETTERS.take(data[:-1])
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encodes text columns with a byte-level BPE tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[int, bytes] = {}
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        marked = "".join(added.values())
        if any(c.isspace() for c in marked):
            raise ValueError("a tokenizer whose added tokens contain white space can't be used here")
        self.word_ends = _byte_table("".join(c for c in WORD_ENDS if c not in marked))
        # In a byte-level vocabulary every character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(added[i].encode()) if i in added else len(token)

    def encode(self, column: pa.Array) -> Iterator[Encoded]:
        """Ids of every text of the column, without special tokens; null is empty."""
        for texts in ta.blocks(column):
            yield self._block(texts)

    def _block(self, texts: ta.Texts) -> Encoded:
        if not len(texts.data):
            return Encoded(np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64), texts.first)
        start = piece_starts(texts, self.word_ends)
        end = np.append(start[1:], len(texts.data))
        hashes = ta.range_hashes(texts.data, start, end)
        places, classes = ta.distinct(hashes)
        coded = self._coded(texts.data, hashes[places].tolist(), start[places], end[places])
        pool = np.frombuffer(b"".join(coded), np.uint32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        lengths = sizes[classes]
        ids = pool[ta.ranges((np.cumsum(sizes) - sizes)[classes], lengths)]
        ends = np.append(0, np.cumsum(lengths))
        return Encoded(ids, ends[np.searchsorted(start, texts.offsets)], texts.first)

    def _coded(self, data: np.ndarray, hashes: list[int], start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The ids, as bytes, of the pieces with these hashes; encodes those not yet known."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        coded = list(map(self.known.get, hashes))
        new = np.array([i for i, ids in enumerate(coded) if ids is None], np.int64)
        if len(new):
            last = data[end[new] - 1]
            joins = _SPACES.take(data[start[new]]) & (last > 32) & (last < 127)
            for some, joined in ((new[joins], JOINED), (new[~joins], 1)):
                for i, ids in zip(some.tolist(), self._encoded(data, start[some], end[some], joined)):
                    coded[i] = self.known[hashes[i]] = ids
        return coded

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, joined: int) -> Iterator[bytes]:
        """Encode pieces, ``joined`` to a string, and cut the ids where the pieces end."""
        if not len(start):
            return
        raw = data[ta.ranges(start, end - start)].tobytes()
        ends = np.cumsum(end - start)
        cuts = [0, *ends[joined - 1:-1:joined].tolist(), len(raw)]
        strings = [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
        stops = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)
        flat, begin = ids.tobytes(), 0
        for stop in stops.tolist():
            yield flat[begin:stop]
            begin = stop


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, with the pieces that earlier tasks have encoded."""
    return WordEncoder(tokenizer_json)
