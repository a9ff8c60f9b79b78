"""Nearest vectors by cross-polytope hashing.

A vector is rotated at random twice and hashed to the pair of signed axes it
lies nearest to, so close vectors often share a bucket.  Each query also looks
into the next nearest pairs, in several tables with other rotations, and what it
finds there is ranked by exact distance.  How far it looks depends on the
distance of the rows that a first short look finds, not on the number of rows:
the closer they lie, the fewer pairs can hold a closer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm import textarrays as ta
from farebox.llm.tables import saved
from farebox.operators.relational import broadcast_if_small

N_TABLES = 16
#: Tables and pairs of axes of the first look; queries that find too few near rows take the second number of pairs.
FIRST_TABLES, FIRST_PAIRS, MORE_PAIRS = 4, 32, 256
#: A pair is looked into if the query misses it by at most REACH * distance ** 4 (squared; in lengths of the query).
#: The fourth power keeps the recall level between 500 and 50,000 rows.
REACH = 0.021
#: Vectors of one bucket compared in one task at most; larger buckets are dealt to several.
SLICE_ROWS = 20_000


def pseudo_rotation(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform, on vectors padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(table)).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned = turned * flips
        step = 1
        while step < size:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), size)
            step *= 2
    return turned


def axis_lengths(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How far each rotated vector reaches along every signed axis."""
    turned = pseudo_rotation(vectors, rotation)
    return np.concatenate([-turned, turned], axis=1)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, by length."""
    lengths = batch.column(1).value_lengths().to_numpy()
    begins, flat = np.cumsum(lengths) - lengths, batch.column(1).flatten().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[begins[rows][:, None] + np.arange(length)]


def _stored(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Each row once per table: its first axis is the bucket, its second the place there."""
    for batch in batches:
        for rows, vectors in _matrices(batch):
            for table in range(tables):
                first, second = axis_lengths(vectors, 2 * table), axis_lengths(vectors, 2 * table + 1)
                bucket = (vectors.shape[1] * N_TABLES + table) * first.shape[1] + first.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows)) for c in batch.columns), pa.array(bucket), pa.array(second.argmax(axis=1))],
                    names=["id", "vector", "bucket", "place"])


def missed_by(vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
    """For each vector, how far every pair of axes is from being its nearest: squared, in lengths of the vector."""
    first, second = axis_lengths(vectors, 2 * table), axis_lengths(vectors, 2 * table + 1)
    for a, b in zip(first, second):
        yield (((a.max() - a) ** 2)[:, None] + ((b.max() - b) ** 2)[None, :]) / ((a ** 2).sum() / 2)


def reach(distance: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The most by which a pair may be missed, if it is to hold rows within this distance of the vector."""
    return REACH * (distance / np.sqrt((vectors ** 2).sum(axis=1))) ** 4


def _probed(batches: Iterator[pa.RecordBatch], tables: int, count: int | None = None) -> Iterator[pa.RecordBatch]:
    """Each query once per table and first axis that it looks into, with the second axes there.

    It looks into the ``count`` nearest pairs or, without a count, into those within reach of its ``distance``.
    """
    for batch in batches:
        for rows, vectors in _matrices(batch):
            limits = reach(batch.column(2).to_numpy(zero_copy_only=False)[rows], vectors) if count is None else rows
            for table in range(tables):
                again, buckets, places = [], [], []
                for row, limit, missed in zip(rows.tolist(), limits, missed_by(vectors, table)):
                    n_axes = len(missed)
                    if count is None:
                        pairs = np.flatnonzero(missed <= limit)
                    else:
                        most = min(count, missed.size)
                        pairs = np.sort(np.argpartition(missed.ravel(), most - 1)[:most])
                    axes, begins = np.unique(pairs // n_axes, return_index=True)
                    again += [row] * len(axes)
                    buckets.append((vectors.shape[1] * N_TABLES + table) * n_axes + axes)
                    places += np.split(pairs % n_axes, begins[1:])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(again)) for c in (0, 1)), pa.array(np.concatenate(buckets)),
                     pa.array(places, pa.list_(pa.int64()))], names=["id", "vector", "bucket", "places"])


def _rank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one bucket for each query, among those at the places it asks for, by exact distance."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        ids, place = rows["id"].to_numpy(), rows["place"].to_numpy()
        order = np.lexsort((ids, place))
        ids, place = ids[order], place[order]
        vectors = np.array(rows["vector"].combine_chunks().flatten()).reshape(len(rows), -1)[order]
        wanted = np.array(queries["vector"].combine_chunks().flatten()).reshape(len(queries), -1)
        for query_id, vector, places in zip(queries["id"].to_numpy(), wanted, queries["places"]):
            places = np.array(places.values)
            begins = np.searchsorted(place, places)
            at = ta.ranges(begins, np.searchsorted(place, places, side="right") - begins)
            at = at[ids[at] != query_id]
            distance = np.sqrt(((vectors[at] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], distance))[:k]
            found.append((np.full(len(best), query_id), ids[at][best], distance[best]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each query, its own id left out.

    Both frames have vec_id and embedding.  Columns: ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the Euclidean distance in double precision;
    equal distances go by vec_id.

    Rows whose vector is null, empty, zero or holds a null or non-finite number
    take no part, nor do rows without an id; vectors are compared only with
    those of equal length.  Of equal vectors only the k + 1 with the smallest
    ids can be an answer, so the others leave first; that bounds what copies add
    to a bucket.  A query is compared with every row if its first look doesn't find
    k rows closer than vectors at a right angle to it: directions don't tell its
    neighbours then.  Other columns are ignored.
    """
    usable = ("id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0) AND "
              "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")

    def prepared(frame: DataFrame) -> DataFrame:
        return frame.select(F.col("vec_id").cast("bigint").alias("id"),
                            F.col("embedding").cast("array<double>").alias("vector")).where(usable).distinct()

    def search(some: DataFrame, stored: DataFrame) -> DataFrame:
        """The nearest rows of each bucket and query; a bucket has as many slices as its own size needs."""
        sizes = saved(stored.groupBy("bucket").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices")), "buckets")
        sizes = broadcast_if_small(sizes)
        every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice")
        asking = some.join(sizes, "bucket").select("id", "vector", "bucket", "places", every_slice)
        dealt = stored.join(sizes, "bucket").select(
            "id", "vector", "bucket", "place", F.pmod(F.xxhash64("id"), F.col("slices")).alias("slice"))
        return asking.groupBy("bucket", "slice").cogroup(dealt.groupBy("bucket", "slice")).applyInArrow(
            lambda a, b: _rank(a, b, k), "query_id bigint, vec_id bigint, score double")

    copies = Window.partitionBy("vector").orderBy("id")
    rows = saved(prepared(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"),
                 "vectors")
    asked = saved(prepared(queries), "queries")
    columns = "id bigint, vector array<double>, bucket bigint"
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def look(some: DataFrame, tables: int, count: int | None = None) -> DataFrame:
        return search(some.mapInArrow(lambda b: _probed(b, tables, count), f"{columns}, places array<bigint>"),
                      rows.mapInArrow(lambda b: _stored(b, tables), f"{columns}, place bigint"))

    def ranked(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    def with_distance(some: DataFrame, found: DataFrame) -> DataFrame:
        """Queries whose k-th row found lies closer than vectors at a right angle, with its distance."""
        last = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("distance"))
        return some.join(last, "id").select("id", "vector", "distance").where(
            "distance * distance < 2 * aggregate(vector, 0D, (sum, x) -> sum + x * x)")

    first = saved(ranked(look(asked, FIRST_TABLES, FIRST_PAIRS)), "found")
    near = saved(with_distance(asked, first), "near")
    far = asked.join(near, "id", "left_anti")
    if not far.isEmpty():
        more = saved(ranked(look(far, FIRST_TABLES, MORE_PAIRS)), "found")
        first, near = first.union(more), saved(near.union(with_distance(far, more)), "near")
        far = asked.join(near, "id", "left_anti")
    found = look(near, N_TABLES)
    length = F.size("vector").cast("bigint").alias("bucket")
    place = F.lit(0).cast("bigint")
    rest = search(far.select("id", "vector", length, F.array(place).alias("places")),
                  rows.select("id", "vector", length, place.alias("place")))
    return ranked(first.drop("rank").union(found).union(rest)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
