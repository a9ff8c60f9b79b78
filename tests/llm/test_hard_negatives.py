"""Hard negatives: exact packed products, and the mined rows against brute force."""

import math

import numpy as np
import pytest

from farebox.llm import hard_negatives
from farebox.llm.hard_negatives import exact_products, mine_hard_negatives


@pytest.mark.parametrize("largest", [0, 1, 300, 10**6, 10**8])
def test_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    anchors, rows = (draw.integers(-largest, largest + 1, (n, 33)) for n in (7, 101))
    assert (exact_products(anchors.astype(float), rows.astype(float)) == anchors @ rows.T).all()


def test_scores_beyond_64_bits_are_the_largest_number():
    found = exact_products(np.array([[1e200, 0.0]]), np.array([[1e200, 1.0], [-1e200, 0.0], [0.0, 5.0]]))
    assert found.tolist() == [[2**63 - 1, 1 - 2**63, 0]]


def _brute_force(rows, is_anchor):
    """(anchor, positive, rank, negative, scores) from all pairs, with Python's integers."""
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in filter(is_anchor, usable):
        vector, label = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind == label)
                        for i, (v, kind) in usable.items() if i != anchor and len(v) == len(vector))
        for best, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 30 * -best <= 100 * -s[0] <= 90 * -best][:10]
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fitting, 1)]
    return sorted(found)


def test_mined_rows_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 130)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=6) / 3).tolist(), int(draw.integers(0, 4))) for i in range(400)]
    rows[200:260] = [(i, rows[20][1], i % 3) for i in range(200, 260)]
    rows += [(500, None, 1), (520, rows[0][1], None), (540, [None] * 6, 1), (560, [math.nan] * 6, 1), (580, [1.0, 2.0], 1),
             (None, rows[0][1], 1), (600, [], 1), (601, [], 2), (602, [], 1), rows[20], (620, [0.0] * 6, 2)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    # Without this setting all blocks of such a small table would be handled by one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = mine_hard_negatives(frame.where("vec_id % 20 = 0"), frame).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(r) for r in found) == _brute_force(rows, lambda i: i % 20 == 0)
    assert mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0
