"""Group documents whose sets of word shingles are nearly the same.

1. Every document gets the MinHash signature of its shingles.  Documents with
   equal sets form one class, which one of them stands for from here on.
2. An LSH forest finds candidates: each tree sorts the signatures by another
   order of their values, so similar ones stand side by side, and compares each
   with its neighbours, which share the longest prefixes with it.  How deep a
   prefix they share adapts to how crowded the region is.  In a large region
   each row is compared with the most typical one, too.
3. Pairs with similar signatures are confirmed on the full sets.
4. Confirmed links are joined to groups.

A few trees first compare rows with typical ones only, which joins most of a
large group by one link a row.  The whole forest then compares only rows that
are not in one group yet, so large groups don't multiply candidates.  Where more
rows are similar than a row has neighbours, new forests with the values in other
orders follow until one finds no more links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import textarrays as ta
from farebox.llm.tables import components, saved

#: Values of a signature, one byte each, and trees of the forest.
N_VALUES, N_TREES = 128, 16
#: Trees in which rows are first compared with typical ones.
FIRST_TREES = 4
#: Leading values that rows of one region share, and neighbours each row is compared with.
REGION_DEPTH, NEIGHBOURS = 4, 6
#: How many standard deviations below the threshold the share of equal values may lie.
DEVIATIONS = 4.5

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FLIPS = _RANDOM.integers(0, 2**63, N_VALUES, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, N_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                        ("signature", pa.binary())])


def shingle_sets(texts: ta.Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle."""
    words = ta.find_words(texts._replace(data=ta.lower_ascii(texts.data)), ta.not_space())
    ends = np.cumsum(ta.word_counts(words, len(texts.offsets) - 1)).tolist()
    windows = ta.window_hashes(words.hash, size)
    begin = 0
    for end in ends:
        if end - begin >= size:
            found = np.sort(windows[begin:end - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif end > begin:
            yield ta.sequence_hashes(words.hash[begin:end], np.array([0]), np.array([end - begin]))
        else:
            yield np.zeros(0, np.uint64)
        begin = end


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch.column(1)):
            sets = list(shingle_sets(block, size))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            every, begins = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
            values = np.zeros((len(sets), N_VALUES), np.uint8)
            keys = np.zeros(len(sets), np.uint64)
            if len(full):
                keys[full] = np.add.reduceat(ta.mixed(every), begins)
                for k in range(N_VALUES):
                    least = np.minimum.reduceat((every ^ _FLIPS[k]) * _FACTORS[k], begins)
                    values[full, k] = ta.mixed(least) >> np.uint64(56)
            raw = values.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(sets)), pa.array(sizes), pa.array(keys.view(np.int64)),
                 pa.array([raw[i:i + N_VALUES] for i in range(0, len(raw), N_VALUES)], pa.binary())], schema=_SIGNATURE)


def _near_pairs(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted rows with its next neighbours on either side, past those of its own group."""
    rows = np.arange(len(groups))
    begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[:len(groups)])
    lengths = np.diff(np.append(begins, len(groups)))
    begin, end = np.repeat(begins, lengths), np.repeat(begins + lengths, lengths)
    later = rows[rows > begin]  # The first row of a run is met from the other side.
    first = np.concatenate([np.tile(rows, NEIGHBOURS), np.tile(later, NEIGHBOURS)])
    second = np.concatenate([end + step for step in range(NEIGHBOURS)] + [begin[later] - step for step in range(1, NEIGHBOURS + 1)])
    valid = (second >= 0) & (second < len(groups))
    return first[valid], second[valid]


def _typical_pairs(trees: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row of a large region with the row whose values most others have."""
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    new = (trees[1:] != trees[:-1]) | (values[1:, :REGION_DEPTH] != values[:-1, :REGION_DEPTH]).any(axis=1)
    begins = np.append(0, np.flatnonzero(new) + 1)
    ends = np.append(begins[1:], len(values))
    large = ends - begins > NEIGHBOURS + 1
    for a, b in zip(begins[large].tolist(), ends[large].tolist()):
        agreeing = sum(np.bincount(column, minlength=256)[column] for column in values[a:b].T)
        first.append(np.arange(a, b))
        second.append(np.full(b - a, a + int(agreeing.argmax())))
    return np.concatenate(first), np.concatenate(second)


def _candidates(batches: Iterator[pa.RecordBatch], least: float, near: bool) -> Iterator[pa.RecordBatch]:
    """Similar pairs of different groups in a run of sorted rows (tree, values, id, group)."""
    trees, values = np.zeros(0, np.int32), np.zeros((0, N_VALUES), np.uint8)
    ids, groups = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        trees = np.concatenate([trees, batch.column(0).to_numpy()])
        values = np.concatenate([values, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, N_VALUES)])
        ids = np.concatenate([ids, batch.column(2).to_numpy()])
        groups = np.concatenate([groups, batch.column(3).to_numpy()])
        pairs = [_typical_pairs(trees, values)] + ([_near_pairs(groups)] if near else [])
        a, b = (np.concatenate(side) for side in zip(*pairs))
        apart = (groups[a] != groups[b]) & (trees[a] == trees[b])
        a, b = a[apart], b[apart]
        similar = (values[a] == values[b]).mean(axis=1) >= least
        a, b = ids[a[similar]], ids[b[similar]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        trees, values, ids, groups = (rows[-NEIGHBOURS:] for rows in (trees, values, ids, groups))


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = ([s for block in ta.blocks(batch.column(i)) for s in shingle_sets(block, size)] for i in (2, 3))
        linked = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * common >= percent * (len(both) - common))
        yield batch.filter(pa.array(linked, pa.bool_())).select([0, 1])


def _crowded(classes: DataFrame, order: np.ndarray) -> DataFrame:
    """Rows with more similar rows of other groups than they have neighbours, with signatures in another order."""
    regions = classes.select("id", "group", F.posexplode(F.array(*[
        F.substring("signature", begin + 1, REGION_DEPTH) for begin in range(0, N_VALUES, N_VALUES // N_TREES)
    ])).alias("tree", "region"))
    crowds = (regions.groupBy("tree", "region").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
              .where((F.col("n") > 2 * NEIGHBOURS) & (F.col("low") < F.col("high"))).select("tree", "region"))
    rows = regions.join(crowds, ["tree", "region"], "left_semi").select("id").distinct()

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, N_VALUES)[:, order].tobytes()
            signatures = [raw[i:i + N_VALUES] for i in range(0, len(raw), N_VALUES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signatures, pa.binary())],
                                             names=["id", "group", "signature"])

    return classes.join(rows, "id", "left_semi").select("id", "group", "signature").mapInArrow(
        reorder, "id bigint, group bigint, signature binary")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union, and join links to groups.

    ``docs`` has doc_id and text.  Words end at ASCII white space, with A-Z in
    lower case; a shingle is ``size`` consecutive words, or all words of a
    shorter text.  Per row: doc_id, ``n_shingles``, ``component_id`` (smallest
    doc_id of its group) and ``kept`` (true for that document).

    Null and empty texts have no shingles and are linked with nothing; rows that
    share an id and a set are reported alike; a null id is a group of its own
    with a null component_id and is kept; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = saved(texts.mapInArrow(lambda batches: _sign(batches, size),
                                    "doc_id bigint, n_shingles bigint, set_key bigint, signature binary"), "signatures")
    classes = saved(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "classes")
    single = classes.withColumn("group", F.col("id"))
    first = saved(_confirmed_links(texts, single, size, percent, FIRST_TREES, near=False), "first-links")

    def grouped(joined: DataFrame) -> DataFrame:
        return classes.join(joined.withColumnRenamed("component", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))

    links = saved(first.union(_confirmed_links(texts, grouped(components(first)), size, percent, N_TREES, near=True)), "links-found")
    joined, orders = components(links), np.random.Generator(np.random.PCG64(11))
    while True:
        crowded = saved(_crowded(grouped(joined), orders.permutation(N_VALUES)), "crowded")
        more = None if crowded.isEmpty() else saved(
            _confirmed_links(texts, crowded, size, percent, N_TREES, near=True), "more-links")
        if more is None or more.isEmpty():
            break
        links = links.union(more)
        joined = components(links)
    of_class = classes.join(joined, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _confirmed_links(texts: DataFrame, classes: DataFrame, size: int, percent: int, n_trees: int,
                     near: bool) -> DataFrame:
    """Links between rows of different groups: with typical rows and, if ``near``, with neighbours."""
    # Each tree reads the signature from another place on, around its end.
    begins = range(0, N_VALUES, N_VALUES // N_TREES)[:n_trees]
    trees = classes.select("id", "group", F.posexplode(F.array(*[
        F.concat(F.substring("signature", begin + 1, N_VALUES), F.substring("signature", 1, begin)) for begin in begins
    ])).alias("tree", "values"))
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / N_VALUES) ** 0.5
    likely = saved(trees.repartitionByRange("tree", "values").sortWithinPartitions("tree", "values")
                   .select("tree", "values", "id", "group")
                   .mapInArrow(lambda batches: _candidates(batches, least, near), "a bigint, b bigint").distinct(),
                   "candidates")
    of_a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return likely.join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _confirm(batches, size, percent), "a bigint, b bigint")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
