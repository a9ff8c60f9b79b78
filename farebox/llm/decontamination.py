"""Find benchmark passages in training documents with a full-text index per shard."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import textarrays as ta
from farebox.llm.fm_index import FMIndex

#: Words of one shard's index at most, but for a single longer document.
SHARD_WORDS = 1_000_000
#: Benchmark text that may be sent to every task.
MAX_BENCHMARK_BYTES = 256 * 2**20

RESULT = ("doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
          "contaminated boolean, items array<string>, spans array<struct<start: bigint, stop: bigint>>")


class Phrases(NamedTuple):
    """Benchmark windows as numbers of the words in ``vocabulary`` (from 1 on), by their length."""

    vocabulary: np.ndarray
    windows: dict[int, np.ndarray]
    #: Per length: window number and item number of each use.
    uses: dict[int, tuple[np.ndarray, np.ndarray]]
    names: list[str]


def benchmark_phrases(names: list[str], texts: list[str | None], size: int) -> Phrases:
    """Distinct windows of ``size`` words; an item with fewer words is one window."""
    hashes: list[np.ndarray] = []
    for block in ta.blocks(pa.array(texts, pa.large_string())):
        words = ta.find_words(block._replace(data=ta.lower_ascii(block.data)), ta.letters_and_digits())
        hashes += np.split(words.hash, np.searchsorted(words.text, np.arange(1, len(block.offsets) - 1)))
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    windows, uses = {}, {}
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, words in enumerate(hashes):
        if len(words):
            numbers = np.searchsorted(vocabulary, words) + 1
            found = np.lib.stride_tricks.sliding_window_view(numbers, min(size, len(numbers)))
            by_length.setdefault(found.shape[1], []).append((found, item))
    for length, parts in by_length.items():
        every = np.concatenate([found for found, _ in parts])
        windows[length], number = np.unique(every, axis=0, return_inverse=True)
        uses[length] = (number.ravel(), np.repeat([item for _, item in parts], [len(found) for found, _ in parts]))
    return Phrases(vocabulary, windows, uses, names)


class _Shard:
    """Stretches of benchmark words from consecutive documents, to be indexed together."""

    def __init__(self, phrases: Phrases) -> None:
        self.phrases = phrases
        self.shortest = min(phrases.windows, default=0)
        self.doc_ids: list[int | None] = []
        self.n_words: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc_ids: list[int | None], block: ta.Texts) -> None:
        words = ta.find_words(block._replace(data=ta.lower_ascii(block.data)), ta.letters_and_digits())
        counts = ta.word_counts(words, len(doc_ids))
        if self.shortest:
            self._add_stretches(words, np.cumsum(counts) - counts)
        self.doc_ids += doc_ids
        self.n_words.append(counts)

    def _add_stretches(self, words: ta.Words, first_word: np.ndarray) -> None:
        """Keep stretches of known words that could hold a whole window, each ended by 0."""
        vocabulary = self.phrases.vocabulary
        number = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
        known = vocabulary[number] == words.hash
        begins = known.copy()
        begins[1:] &= ~known[:-1] | (words.text[1:] != words.text[:-1])
        start = np.flatnonzero(begins)
        ends = known.copy()
        ends[:-1] &= ~known[1:] | (words.text[1:] != words.text[:-1])
        length = np.flatnonzero(ends) + 1 - start
        start, length = start[length >= self.shortest], length[length >= self.shortest]
        place = ta.ranges(start, length + 1)
        symbols = np.append(number, 0)[place] + 1
        symbols[np.cumsum(length + 1) - 1] = 0
        text = np.repeat(words.text[start], length + 1)
        self.parts.append((symbols, text + len(self.doc_ids), place - first_word[text]))
        self.size += len(symbols)

    def results(self) -> Iterator[dict]:
        """One row per document of the shard."""
        n = len(self.doc_ids)
        n_words = np.concatenate(self.n_words) if self.n_words else np.zeros(0, np.int64)
        n_hit, items, spans = np.zeros(n, np.int64), {}, {}
        if self.size:
            symbols, document, word = (np.concatenate(x) for x in zip(*self.parts))
            n_hit, items, spans = self._search(
                FMIndex(symbols, len(self.phrases.vocabulary) + 1), document, word, n)
        names = self.phrases.names
        for i, doc_id in enumerate(self.doc_ids):
            found = sorted({names[item] for item in items.get(i, ())})
            hit, total = int(n_hit[i]), int(n_words[i])
            yield {"doc_id": doc_id, "n_words": total, "n_hit": hit, "n_items": len(found),
                   "items_sha256": hashlib.sha256(",".join(found).encode()).hexdigest(),
                   "contaminated": hit > 0 and 20 * hit >= total, "items": found, "spans": spans.get(i, [])}

    def _search(self, index: FMIndex, document: np.ndarray, word: np.ndarray, n: int) -> tuple:
        change = np.zeros(len(document) + 1, np.int64)
        items: dict[int, set[int]] = {}
        for length, windows in self.phrases.windows.items():
            low, high = index.search(windows)
            place = index.locate(ta.ranges(low, high - low))
            change += np.bincount(place, minlength=len(change))
            change -= np.bincount(place + length, minlength=len(change))
            # Each window counts once per document before its items are looked up.
            pairs = np.unique(np.repeat(np.arange(len(windows)), high - low) * n + document[place])
            number, item = self.phrases.uses[length]
            order = np.argsort(number, kind="stable")
            first = np.searchsorted(number[order], pairs // n)
            count = np.searchsorted(number[order], pairs // n, side="right") - first
            for i, found in zip(np.repeat(pairs % n, count).tolist(), item[order][ta.ranges(first, count)].tolist()):
                items.setdefault(i, set()).add(found)
        hit = np.cumsum(change)[:-1] > 0
        edges = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
        spans: dict[int, list[dict]] = {}
        for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
            spans.setdefault(int(document[a]), []).append({"start": int(word[a]), "stop": int(word[b - 1]) + 1})
        return np.bincount(document[hit], minlength=n), items, spans


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       shard_words: int = SHARD_WORDS) -> DataFrame:
    """Mark the words of each document that lie in a benchmark passage.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case.  A passage is ``window`` consecutive words of one
    benchmark item, or all of a shorter one.  Per row of ``docs`` (doc_id,
    text): ``n_words``, ``n_hit`` (words in any passage), the ``items`` that
    occur with their number and digest, the merged ``spans`` of hit words
    (from, to before), and ``contaminated``: a twentieth of the words or more
    are hit.

    Each task cuts its documents into shards, builds an index of the stretches
    that consist of benchmark words, and searches it for all windows at once;
    nothing is shuffled.  The benchmark goes to every task, so its size is
    checked first.

    Null texts have no words; a benchmark item without an id counts under the
    empty name, and items with equal ids count as one; repeated rows are each
    reported; other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                             F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("name"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search {MAX_BENCHMARK_BYTES} at a time")
    rows = items.collect()
    phrases = docs.sparkSession.sparkContext.broadcast(
        benchmark_phrases([r.name for r in rows], [r.text for r in rows], window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(phrases.value)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block in ta.blocks(batch.column(1)):
                shard.add(doc_ids[block.first:block.first + len(block.offsets) - 1], block)
                if shard.size >= shard_words:
                    yield _rows(shard)
                    shard = _Shard(phrases.value)
        if shard.doc_ids:
            yield _rows(shard)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(search, RESULT)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                    ("items_sha256", pa.string()), ("contaminated", pa.bool_()), ("items", pa.list_(pa.string())),
                    ("spans", _SPANS)])


def _rows(shard: _Shard) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(shard.results()), schema=_ARROW)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of 13 words from the benchmark, and from which items."""
    return find_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
