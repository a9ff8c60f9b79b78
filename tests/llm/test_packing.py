"""Packing: every token in exactly one place, sequences gapless and nearly full."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from farebox.llm.packing import pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_rebuild_every_document(spark):
    texts = ["a tiny text", None, "", "é à  b　  c.Next!\n\n", "word " * 5000, "<|endoftext|> a.b", "a tiny text"]
    texts += [f"document {i} " * (i % 400) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, length int").repartition(3)
    rows = pack_documents(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) > 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        found = sorted(pieces[i], key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for r in found for x in r.ids] == ids
        assert [r.start for r in found] == [sum(len(p.ids) for p in found[:k]) for k in range(len(found))]
        assert {r.doc_tokens for r in found} == {len(ids)}
    short = 0
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in found]).tolist()
        assert [r.offset for r in found] == [0, *ends[:-1]]
        assert ends[-1] <= 2048
        short += ends[-1] < 2048
    assert short <= 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, PATH).count() == 0
