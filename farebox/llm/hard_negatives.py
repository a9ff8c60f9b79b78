"""Hard negatives for training: rows of other labels that score close to an anchor's own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import saved

#: Anchors and rows compared in one task.
BLOCK_ANCHORS, BLOCK_ROWS = 20_000, 20_000
#: Anchors whose scores are held at once.
SCORED_ANCHORS = 64
#: Bits of a whole number that a double holds exactly.
DOUBLE_BITS = 53
#: Scores packed into one integer where doubles are too narrow and Python's own integers are used.
WIDE_FIELDS = 8

_LARGEST = 2**63 - 1


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products [anchor, row] of whole-number vectors, several rows to a multiplication.

    Each component is raised by the largest magnitude, so none is negative.  The same
    component of several rows goes into separate fields of one wide integer, wide enough
    for a whole score: so one product per anchor component adds to all their scores, and no
    field runs over into the next.  The wide integers are doubles as long as these are exact.
    """
    length = anchors.shape[1]
    raise_anchor, raise_row = (int(np.abs(x).max(initial=0)) for x in (anchors, rows))
    width = (4 * length * raise_anchor * raise_row).bit_length() + 1
    in_doubles = width <= DOUBLE_BITS
    fields = DOUBLE_BITS // width if in_doubles else WIDE_FIELDS
    if not in_doubles:
        anchors, rows = (np.array([[int(c) for c in v] for v in x], object).reshape(x.shape) for x in (anchors, rows))
    raised_anchors, raised_rows = anchors + raise_anchor, rows + raise_row
    filled = np.concatenate([raised_rows, np.zeros((-len(rows) % fields, length), rows.dtype)])
    packed = sum(filled[k::fields] * 2**(k * width) for k in range(fields))
    products = raised_anchors @ packed.T
    anchor_sums, row_sums = raised_anchors.sum(axis=1), raised_rows.sum(axis=1)
    if in_doubles:
        products, anchor_sums, row_sums = (x.astype(np.int64) for x in (products, anchor_sums, row_sums))
    unpacked = np.stack([products >> k * width & (1 << width) - 1 for k in range(fields)], axis=2)
    scores = unpacked.reshape(len(anchors), -1)[:, :len(rows)]
    scores = scores - raise_row * anchor_sums[:, None] - raise_anchor * row_sums + length * raise_anchor * raise_row
    return np.clip(scores, -_LARGEST, _LARGEST).astype(np.int64)


def _whole(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _scored(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: its place, the other rows' ids and scores, best first, and whether labels are equal."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _whole(rows["vector"], scale)
    anchor_ids, anchor_labels, anchor_vectors = (
        anchors["id"].to_numpy(), anchors["label"].to_numpy(), _whole(anchors["vector"], scale))
    for first in range(0, len(anchors), SCORED_ANCHORS):
        for i, scores in enumerate(exact_products(anchor_vectors[first:first + SCORED_ANCHORS], vectors), first):
            order = np.argsort(-scores, kind="stable")
            order = order[ids[order] != anchor_ids[i]]
            yield i, ids[order], scores[order], labels[order] == anchor_labels[i]


def _positives(anchors: pa.Table, rows: pa.Table, scale: int, count: int) -> pa.Table:
    found = [(anchors["id"][i].as_py(), row, score) for i, ids, scores, same in _scored(anchors, rows, scale)
             for row, score in zip(ids[same][:count].tolist(), scores[same][:count].tolist())]
    return _table(found, ("anchor_id", "positive_id", "positive_score"))


def _negatives(anchors: pa.Table, rows: pa.Table, scale: int, count: int, share: tuple[int, int]) -> pa.Table:
    found = []
    for i, ids, scores, same in _scored(anchors, rows, scale):
        ids, scores = ids[~same], scores[~same]
        for positive in anchors["positives"][i].as_py():
            score = positive["positive_score"]
            # Whole scores with share[0] * score <= 100 * negative <= share[1] * score.
            lowest, highest = -(-share[0] * score // 100), share[1] * score // 100
            first = int(np.searchsorted(-scores, -highest))
            for row, negative in zip(ids[first:first + count].tolist(), scores[first:first + count].tolist()):
                if negative >= lowest:
                    found.append((anchors["id"][i].as_py(), positive["positive_id"], row, score, negative))
    return _table(found, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))


def _table(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels.

    Both frames have vec_id, embedding and label.  A component x counts as
    ``floor(scale * x)`` and a score is the whole-number inner product with the anchor;
    equal scores go by vec_id.  A negative's score lies between ``share`` percent of the
    positive's: closer ones may be mislabelled.  Columns: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those whose vector holds a
    null or non-finite number (also after scaling); vectors are compared only with those of
    equal length; repeated rows count once; a score beyond 64 bits is the largest number of
    that size; other columns are ignored.

    Every anchor is compared with every row, block by block, so the work grows with both; no
    more than the wanted number of rows per anchor leaves a block.
    """
    usable = (f"id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND "
              f"forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs({scale} * double(x)) < double('infinity'))")

    def prepared(frame: DataFrame, name: str) -> DataFrame:
        return saved(frame.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint"),
                                  F.col("embedding").alias("vector")).where(usable).distinct(), name)

    def blocks(of: DataFrame, size: int) -> int:
        return max(1, -(-of.count() // size))

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side.

        Both block numbers are int, as cogrouped keys must have equal types to meet in one task.
        """
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn("length", F.size("vector"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    asked, rows = prepared(anchors, "anchors"), prepared(vectors, "vectors")
    n_asked, n_rows = blocks(asked, BLOCK_ANCHORS), blocks(rows, BLOCK_ROWS)
    keys = ["length", "asked", "searched"]
    searched = dealt(rows, "searched", n_rows, "asked", n_asked).groupBy(*keys)

    def compared(some: DataFrame, compare, columns: str) -> DataFrame:
        return dealt(some, "asked", n_asked, "searched", n_rows).groupBy(*keys).cogroup(searched).applyInArrow(compare, columns)

    def best(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = best(compared(asked, lambda a, b: _positives(a, b, scale, positives),
                         "anchor_id bigint, positive_id bigint, positive_score bigint"),
                ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = compared(saved(asked.join(near, "id"), "positives"), lambda a, b: _negatives(a, b, scale, negatives, share),
                     "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
