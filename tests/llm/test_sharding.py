"""Shards: equal counts, gapless slots, and equal texts together."""

import zlib
from collections import Counter

from farebox.llm.sharding import shard_documents


def test_quotas_slots_and_groups(spark):
    texts = ["hot"] * 100 + [f"pair {i // 3}" for i in range(120)] + [f"é own {i}" for i in range(83)] + [None, None, ""]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int, link string").repartition(5)
    rows = shard_documents(docs, 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(6)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in counts:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
    shards = {}
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(shards["hot"]) <= 3
    assert sum(len(s) > 1 for t, s in shards.items() if t and t != "hot") <= 6


def test_no_documents_and_few(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert shard_documents(docs.limit(0)).count() == 0
    assert sorted(r.slot for r in shard_documents(docs).collect()) == [0, 0, 0]
