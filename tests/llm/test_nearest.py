"""Nearest vectors: exact distances and order, and recall against brute force."""

from statistics import NormalDist

import numpy as np

from farebox.llm.nearest import N_TABLES, missed_by, nearest_vectors, reach


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 48)) + 0.9 * draw.normal(size=(40, 48))[draw.integers(0, 40, 3000)]
    vectors[2000:2600] = vectors[7]
    frame = spark.createDataFrame([(i, v.tolist(), 0.5) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, score double")
    rows = nearest_vectors(frame.where("vec_id % 20 = 0"), frame).collect()
    hits = 0
    for query in range(0, 3000, 20):
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert [r.score for r in found] == [distance[r.vec_id] for r in found]
        assert [(r.score, r.vec_id) for r in found] == sorted((r.score, r.vec_id) for r in found)
        distance[query] = np.inf
        hits += len({r.vec_id for r in found} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 1500


def test_odd_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [-1.0, 0.5]), (None, [1.0, 0.0]), (8, []), (9, [1.0]), (7, [-1.0, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, frame).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == sorted(
        [(0, 1, 7), (0, 2, 1), (1, 1, 7), (1, 2, 0), (7, 1, 1), (7, 2, 0)])
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_far_rows_change_nothing(spark):
    """However many rows lie far away, a query finds the same neighbours."""
    vectors = np.random.default_rng(5).normal(size=(10000, 64))
    vectors[1500:] *= 10
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = frame.where("vec_id < 1500 AND vec_id % 10 = 0")
    alone = sorted(nearest_vectors(queries, frame.where("vec_id < 1500"), 5).collect())
    assert len(alone) == 750
    assert sorted(nearest_vectors(queries, frame, 5).collect()) == alone


def test_queries_look_into_less_of_larger_tables():
    """Share of the buckets that a query looks into, all tables together, where rows lie in random directions."""
    queries = np.random.default_rng(6).normal(size=(40, 64))
    queries /= np.sqrt((queries ** 2).sum(axis=1))[:, None]
    sizes = (2e5, 4e5, 1e6, 1e9)
    probed = []
    for rows in sizes:
        tenth = np.sqrt(2 - 2 * NormalDist().inv_cdf(1 - 10 / rows) / 8)  # distance of the tenth nearest of so many rows
        limits = reach(np.full(40, tenth), queries)
        probed.append(sum(np.mean([(m <= most).mean() for m, most in zip(missed_by(queries, table), limits)])
                          for table in range(N_TABLES)))
    assert probed[0] < 0.1 and probed == sorted(probed, reverse=True)
    assert 4 * probed[1] / probed[0] < 3.5  # work for twice the rows and queries
