"""Benchmark passages: the index finds exactly what a plain comparison of windows finds."""

import hashlib
import random
import re

import numpy as np

from farebox.llm import decontamination, fm_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, size):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(size, len(w))
        for a in range(len(w) - n + 1) if w else ():
            for b in range(len(found) - n + 1):
                if found[b:b + n] == w[a:a + n]:
                    hit.update(range(b, b + n))
                    names.add(name)
    return len(found), len(hit), sorted(names)


def test_matches_plain_windows(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "é", "d1", "e"]) for _ in range(n))
    items = [(str(i), text(draw.choice([2, 5, 9]))) for i in range(30)] + [("30", None), ("33", "zz only here zz zz"), ("31", "?"), ("3", "b b b b b b")]
    docs = [(i, text(draw.randrange(60))) for i in range(80)] + [(90, None), (91, ""), (92, "zz a, b."), (93, "x " * 3000)]
    found = decontamination.find_contamination(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").coalesce(2),
        spark.createDataFrame(items, "item_id string, text string"), window=5, shard_words=500).collect()
    assert len(found) == len(docs)
    for row in found:
        n_words, n_hit, names = plain(dict(docs)[row.doc_id], items, 5)
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, n_hit, names)
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        assert sum(s.stop - s.start for s in row.spans) == n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_contamination(docs, items).collect()] == [0]
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0


def test_index_finds_and_locates_every_place():
    draw = np.random.default_rng(1)
    text = draw.integers(0, 5, 3000)
    text[-1] = 0
    index = fm_index.FMIndex(text, 8)
    patterns = draw.integers(1, 8, (90, 3))
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        places = [i for i in range(len(text) - 2) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places
