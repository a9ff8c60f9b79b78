"""Filter interactions: every order applied one filter after another, as brute force."""

from itertools import permutations

import numpy as np

from farebox.llm.filter_audit import audit_filters, text_filter_results


def _one_after_another(rows, filters):
    """Figures per (part, order, step) from rows of (part, failed filters, good, toxic)."""
    found, by_filter = {}, {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in mine) - len(gone),
                    sum(r[1] == {name} for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone)]
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_against_brute_force(spark):
    draw = np.random.default_rng(8)
    rows = [(["", "x", "y"][draw.integers(0, 3)], {f for f in "ABCD" if draw.random() < 0.3},
             bool(draw.random() < 0.4), bool(draw.random() < 0.1)) for _ in range(400)]
    frame = spark.createDataFrame(
        [(part or None, *[True if f in fails else None if good else False for f in "ABCD"], good, toxic, 1)
         for part, fails, good, toxic in rows],
        "part string, A boolean, B boolean, C boolean, D boolean, good boolean, toxic boolean, removed int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(frame, "ABCD").collect()}
    assert found == _one_after_another(rows, "ABCD")
    assert audit_filters(frame.limit(0), "ABCD").count() == 0


def test_text_filters(spark):
    varied = " ".join(f"w{i}" for i in range(50))
    texts = [
        (5, varied, "s", ""), (2, varied, "t", ""), (9, varied, None, ""), (9, varied, None, ""),
        (10, " ".join(["a b"] * 40), "s", ""), (11, varied.upper(), "s", ""), (12, varied + " 5 %", "s", ""),
        (13, None, "s", ""), (14, "", "s", ""), (15, "\u00a0".join(["x"] * 60), "s", ""), (16, "\t" + varied + "\n", "s", "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    rows = text_filter_results(docs, labels).collect()
    fails = sorted((r.part or "-", "".join(f for f in "ABCDE" if r[f]), bool(r.good), bool(r.toxic)) for r in rows)
    assert fails == sorted([
        ("s", "E", True, True), ("t", "", False, False), ("-", "E", False, False), ("-", "E", False, False),
        ("s", "B", False, False), ("s", "C", False, False), ("s", "D", False, False), ("s", "A", False, False),
        ("s", "AE", False, False), ("s", "A", False, False), ("s", "", False, False)])
