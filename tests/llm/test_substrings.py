"""Repeated passages: the same words go as in a plain search over all windows."""

import hashlib
import random
import re

import pytest

from farebox.llm import substrings
from tests.conftest import data_dir


def plain(docs, size):
    first, result = {}, {}
    for doc_id, text in sorted(docs):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for a in range(len(words) - size + 1):
            window = tuple(words[a:a + size])
            if first.setdefault(window, (doc_id, a)) < (doc_id, a):
                gone.update(range(a, a + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return result


@pytest.mark.parametrize("size,shard_bytes", [(20, 8_000_000), (6, 2_000), (3, 0)])
def test_matches_plain_search(spark, size, shard_bytes):
    draw = random.Random(size)
    base = [draw.choice(["a", "é", "Cc", "d,", "\x00e", "f", "g", "h"]) for _ in range(900)]
    docs = []
    for i in range(90):
        starts = [draw.randrange(860) for _ in range(draw.randrange(4))]
        words = [w for a in starts for w in base[a:a + draw.randrange(60)]]
        docs.append((i, draw.choice([" ", "\n", "  \t"]).join(words)))
    docs += [(200, None), (201, ""), (202, "x " * 700), (203, docs[5][1]), (204, docs[5][1]), (205, " ".join(base))]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, spans string, start int")
    found = substrings.remove_spans(frame, substrings.repeated_spans(frame.repartition(3), size, shard_bytes)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(docs, size)


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "a b c d")],
                                 "doc_id long, text string")
    assert substrings.remove_spans(docs.limit(0), substrings.repeated_spans(docs.limit(0), 2)).count() == 0
    assert {r.n_removed for r in substrings.remove_spans(docs, substrings.repeated_spans(docs, 2)).collect()} == {0}


def test_short_texts_that_repeat_themselves(spark):
    docs = []
    for period in (1, 2, 5, 7, 19, 20, 21, 33):
        for n_words in (21, 30, 39, 41, 64, 90, 200):
            # Every text has words of its own, so that nothing repeats but within it.
            words = [f"w{period}_{n_words}_{i % period}" for i in range(n_words)]
            docs.append((len(docs), " ".join(["start", *words, "end"])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = substrings.remove_spans(frame, substrings.repeated_spans(frame)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(docs, 20)


def test_real_tables_match_a_plain_search(spark):
    frame = spark.read.parquet(f"{data_dir()}/documents.parquet")
    found = substrings.remove_spans(frame, substrings.repeated_spans(frame)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain([(r.doc_id, r.text) for r in frame.collect()], 20)
