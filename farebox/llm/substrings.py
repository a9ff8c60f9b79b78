"""Find and remove passages that already stand earlier in the corpus.

A passage is a window of consecutive words.  Windows with equal words have
the same anchor (the smallest hash of a few consecutive words in them), so the
corpus is cut by anchor into shards that can be searched on their own:
1. list the anchors of every document and keep those that occur again;
2. send the stretches of text around these to their anchor's shard;
3. there, build a compressed full-text index of the stretches, stream each
   through it, and report windows whose words also start earlier.
Anchors and stretches that repeat within a batch are decided where they are
read, so a passage that millions of documents share reaches its shard once per
batch at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm import textarrays as ta
from farebox.llm.fm_index import earliest_places

#: Words hashed together to choose an anchor, and windows of one stretch at most.
ANCHOR_WORDS, MOST_WINDOWS = 5, 64
#: Text of one index, unless one anchor has more.
SHARD_BYTES = 8_000_000

_RUN = pa.schema([("key", pa.int64()), ("known", pa.bool_()), ("doc_id", pa.int64()), ("start", pa.int32()),
                  ("n", pa.int32())])
_STRETCH = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                      ("words", pa.binary())])
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _anchors(words: ta.Words, size: int) -> np.ndarray:
    """Anchor of the window that begins at each word."""
    few = min(ANCHOR_WORDS, size)
    least = ta.window_hashes(words.hash, few)
    reach, span = 1, size - few + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:max(0, len(least) - step)], least[step:])
        reach += step
    return least


def _anchored_runs(words: ta.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and anchor of each run of windows with one anchor, and whether the
    anchor stands in the run more than once: only then can the run's own windows be equal."""
    least = _anchors(words, size)
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    text = words.text[:len(least)]
    whole = text == words.text[size - 1:]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    begins = np.flatnonzero(new)
    since = np.arange(len(least)) - np.repeat(begins, np.diff(np.append(begins, len(least))))
    start = np.flatnonzero(since % MOST_WINDOWS == 0)
    count = np.diff(np.append(start, len(least)))
    start, count = start[whole[start]], count[whole[start]]
    if not len(start):
        return start, count, start, np.zeros(0, bool)
    few = min(ANCHOR_WORDS, size)
    places = count + size - few
    found = ta.window_hashes(words.hash, few)[ta.ranges(start, places)] == np.repeat(least[start], places)
    return start, count, least[start].view(np.int64), np.add.reduceat(found, np.cumsum(places) - places, dtype=np.int64) > 1


def _repeated_in(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value stands earlier in the array, and whether it occurs more than once."""
    order = np.argsort(values, kind="stable")
    same = np.append(False, values[order][1:] == values[order][:-1])
    earlier, several = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order], several[order] = same, same | np.append(same[1:], False)
    return earlier, several


def _spread(doc_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that deal decided rows evenly over all tasks."""
    return ta.mixed(doc_ids.astype(np.uint64) * np.uint64(2**20) + start.astype(np.uint64)).view(np.int64)


def _list_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, parts = batch.column(0).to_numpy(), []
        for block in ta.blocks(batch.column(1)):
            words = ta.find_words(block, ta.not_space())
            begins = np.searchsorted(words.text, np.arange(len(block.offsets) - 1))
            start, count, anchor, within = _anchored_runs(words, size)
            text = words.text[start]
            parts.append((anchor, doc_ids[block.first + text], start - begins[text], count, within))
        if parts:
            anchor, doc_id, start, count, within = (np.concatenate(x) for x in zip(*parts))
            earlier, several = _repeated_in(anchor)
            key = np.where(earlier, _spread(doc_id, start), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip((key, several | within, doc_id, start.astype(np.int32),
                                                      count.astype(np.int32)), _RUN)], schema=_RUN)


def _cut_stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The text of each listed run; null for one whose words stand earlier in the batch."""
    for batch in batches:
        doc_ids, parts, pieces = batch.column(0).fill_null(0).to_numpy(), [], []
        lists = batch.column(2)
        ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        listed = lists.flatten()
        run_start, run_count = (listed.field(i).to_numpy() for i in (0, 1))
        for block in ta.blocks(batch.column(1)):
            words = ta.find_words(block, ta.not_space())
            begins = np.searchsorted(words.text, np.arange(len(block.offsets) - 1))
            low, high = ends[block.first], ends[block.first + len(block.offsets) - 1]
            text = np.searchsorted(ends, np.arange(low, high), side="right") - 1 - block.first
            first = begins[text] + run_start[low:high]
            last = first + run_count[low:high] + size - 1
            parts.append((_anchors(words, size)[first].view(np.int64), doc_ids[block.first + text], run_start[low:high],
                          run_count[low:high], ta.sequence_hashes(words.hash, first, last)))
            raw = block.data.tobytes()
            pieces += [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[last - 1].tolist())]
        if not parts:
            continue
        anchor, doc_id, start, count, content = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc_id, content))
        new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(order), bool)
        later[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
        key = np.where(later, _spread(doc_id, start), anchor)
        words_of = [None if gone else piece for gone, piece in zip(later.tolist(), pieces)]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(
            (key, doc_id, start, count, words_of), _STRETCH)], schema=_STRETCH)


def _search_shards(batches: Iterator[pa.RecordBatch], size: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows; rows come sorted by key, document and start."""
    held: list[pa.RecordBatch] = []
    n_bytes = 0
    for batch in batches:
        decided = batch.filter(batch.column(4).is_null())
        start = decided.column(2).to_numpy()
        yield pa.RecordBatch.from_arrays(
            [decided.column(1), decided.column(2), pa.array(start + decided.column(3).to_numpy() + size - 1, pa.int32())],
            schema=_SPAN)
        open_rows = batch.filter(batch.column(4).is_valid())
        if not len(open_rows):
            continue
        keys = open_rows.column(0).to_numpy()
        if n_bytes > shard_bytes:
            # All rows of a key belong together: close the shard where the next key begins.
            cut = int(np.searchsorted(keys, held[-1].column(0)[-1].as_py(), side="right"))
            if cut < len(keys):
                yield from _search([*held, open_rows.slice(0, cut)], size)
                held, n_bytes, open_rows = [], 0, open_rows.slice(cut)
        held.append(open_rows)
        n_bytes += open_rows.nbytes
    if held:
        yield from _search(held, size)


def _search(held: list[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held).combine_chunks()
    doc_id, first, hashes, lengths = rows["doc_id"].to_numpy(), rows["start"].to_numpy(), [], []
    for block in ta.blocks(rows["words"]):
        words = ta.find_words(block, ta.not_space())
        hashes.append(words.hash)
        lengths.append(ta.word_counts(words, len(block.offsets) - 1))
    hashes, lengths = np.concatenate(hashes), np.concatenate(lengths)
    symbols = np.zeros(len(hashes) + len(lengths), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    symbols[ta.ranges(starts, lengths)] = ta.distinct(hashes)[1] + 1
    place, earliest = earliest_places(symbols, starts, size)
    own, other = (np.searchsorted(starts, x, side="right") - 1 for x in (place, earliest))
    word, other_word = first[own] + place - starts[own], first[other] + earliest - starts[other]
    gone = (doc_id[other] != doc_id[own]) | (other_word < word)
    gone &= earliest < place
    own, word = own[gone], word[gone]
    order = np.lexsort((word, own))
    own, word = own[order], word[order]
    new = np.append(True, (own[1:] != own[:-1]) | (word[1:] != word[:-1] + 1))[:len(own)]
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(own)) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(x, f.type) for x, f in zip((doc_id[own[begins]], word[begins], word[last] + size), _SPAN)]
        if len(own) else [pa.array([], f.type) for f in _SPAN], schema=_SPAN)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def repeated_spans(docs: DataFrame, size: int = 20, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Spans of words (from ``start`` to before ``stop``) covered by windows that also start earlier.

    ``docs`` has doc_id and text; words end at ASCII white space.  A window
    starts earlier in a smaller doc_id, or in the same document before.  One row
    per document with such windows: doc_id and its ``spans``, which may overlap.
    Rows without an id or text have none; rows that share an id count as one
    document, in which equal places are not earlier than each other; other
    columns are ignored.  An index holds about ``shard_bytes`` of text.
    """
    texts = _texts(docs)
    runs = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(lambda batches: _list_runs(batches, size),
                            "key bigint, known boolean, doc_id bigint, start int, n int")
    again = (runs.withColumn("places", F.count("*").over(Window.partitionBy("key")))
             .where("known OR places > 1")
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("runs")))
    # A left join like that of remove_spans, so that Spark shuffles the texts once for both.
    stretches = texts.join(again, "doc_id", "left").mapInArrow(
        lambda batches: _cut_stretches(batches, size), "key bigint, doc_id bigint, start int, n int, words binary")
    spans = (stretches.repartition("key").sortWithinPartitions("key", "doc_id", "start")
             .mapInArrow(lambda batches: _search_shards(batches, size, shard_bytes), "doc_id bigint, start int, stop int"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_spans(docs: DataFrame, spans: DataFrame, with_text: bool = True) -> DataFrame:
    """Documents without the words in their spans.

    Per row of ``docs``: doc_id, ``n_words``, ``n_removed``, ``kept_sha256`` and,
    unless ``with_text`` is false, ``kept_text``: the words left, joined by one
    space.  A null text has no words.
    """
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"][:4 + with_text]
    schema = pa.schema([(n, pa.string() if n.startswith("kept") else pa.int64()) for n in names])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, lists = batch.column(0).to_pylist(), batch.column(2)
            n_spans = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            start, stop = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            for block in ta.blocks(batch.column(1)):
                words = ta.find_words(block, ta.not_space())
                n = len(block.offsets) - 1
                n_words = ta.word_counts(words, n)
                begins = np.cumsum(n_words) - n_words
                low, high = n_spans[block.first], n_spans[block.first + n]
                text = np.searchsorted(n_spans, np.arange(low, high), side="right") - 1 - block.first
                change = np.bincount(begins[text] + start[low:high], minlength=len(words.text) + 1)
                change -= np.bincount(begins[text] + stop[low:high], minlength=len(words.text) + 1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] <= 0)
                n_kept = np.bincount(words.text[kept], minlength=n)
                # Copy each kept word with the byte after it, then make that a space.
                size = words.end[kept] - words.start[kept] + 1
                joined = np.append(block.data, np.uint8(32))[ta.ranges(words.start[kept], size)]
                ends = np.append(0, np.cumsum(size))
                joined[ends[1:] - 1] = 32
                cuts, raw = ends[np.append(0, np.cumsum(n_kept))].tolist(), joined.tobytes()
                texts = [raw[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
                columns = [doc_ids[block.first:block.first + n], n_words, n_words - n_kept,
                           [hashlib.sha256(t).hexdigest() for t in texts], [t.decode() for t in texts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    types = {"kept_sha256": "string", "kept_text": "string"}
    return (_texts(docs).join(spans, "doc_id", "left")
            .mapInArrow(remove, ", ".join(f"{n} {types.get(n, 'bigint')}" for n in names)))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after removing passages of 20 words or more that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_spans(docs, repeated_spans(docs), with_text=False)
