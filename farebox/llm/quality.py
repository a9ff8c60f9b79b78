"""Reject junk and toxic documents: evidence from the text, weighed with what its site usually holds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import textarrays as ta
from farebox.llm.tables import saved
from farebox.operators.relational import broadcast_if_small

#: Labelled documents that the text model is fitted on, and words it may know as toxic.
MOST_LABELLED, MOST_TOXIC_WORDS = 20_000, 20_000
#: Share of the toxic documents that a toxic word occurs in, at least: of all, or of those in one language.
TOXIC_SHARE, TOXIC_SHARE_OF_LANGUAGE = 0.03, 0.15
#: Documents' worth of trust in the parent when a site's share of good documents is estimated.
PRIOR_DOCUMENTS = 20.0
N_FEATURES = 9


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return count / np.maximum(total, 1)


def _distinct_per_text(words: ta.Words, n: int) -> np.ndarray:
    order = np.lexsort((words.hash, words.text))
    text, value = words.text[order], words.hash[order]
    new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(order)]
    return np.bincount(text[new], minlength=n)


def text_features(texts: ta.Texts, words: ta.Words) -> np.ndarray:
    """Shape of each text: length, variety, repetition, capitals, marks, digits and word length."""
    n = len(texts.offsets) - 1
    n_words, n_bytes = ta.word_counts(words, n), np.diff(texts.offsets)
    data = texts.data

    def bytes_in(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[texts.offsets])

    capital = (data >= 65) & (data <= 90)
    small = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    mark = (data > 32) & (data < 127) & ~capital & ~small & ~digit
    again = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    variety = _shares(_distinct_per_text(words, n), n_words)
    length = np.log1p(n_words)
    return np.column_stack([
        np.ones(n), length / 5, variety, variety * length / 5,
        _shares(np.bincount(words.text[1:][again], minlength=n), n_words), _shares(bytes_in(capital), n_bytes),
        _shares(bytes_in(mark), n_bytes), _shares(bytes_in(digit), n_bytes), _shares(n_bytes, n_words).clip(0, 30) / 10])


def _folded_words(texts: ta.Texts) -> ta.Words:
    return ta.find_words(texts._replace(data=ta.lower_ascii(texts.data)), ta.letters_and_digits())


def _in_language(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Hashes of words as words of one language."""
    return ta.mixed(words ^ ta.mixed(languages))


class TextModel:
    """Log-odds that a text is good by its shape, and that it is toxic by its words.

    A word is known as toxic in every language, or else in the text's own.
    """

    def __init__(self, weights: np.ndarray, toxic_words: np.ndarray, toxic_evidence: np.ndarray,
                 toxic_start: float) -> None:
        self.weights, self.toxic_start = weights, toxic_start
        order = np.argsort(toxic_words)
        self.toxic_words, self.toxic_evidence = toxic_words[order], toxic_evidence[order]

    def _evidence(self, words: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.toxic_words, words), len(self.toxic_words) - 1)
        return np.where(self.toxic_words[place] == words, self.toxic_evidence[place], 0.0)

    def score(self, column: pa.Array, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        good, toxic = [np.zeros(0)], [np.zeros(0)]
        for texts in ta.blocks(column):
            good.append(text_features(texts, ta.find_words(texts, ta.not_space())) @ self.weights)
            evidence = np.full(len(texts.offsets) - 1, self.toxic_start)
            if len(self.toxic_words):
                words = _folded_words(texts)
                found = self._evidence(words.hash)
                own = self._evidence(_in_language(words.hash, languages[texts.first + words.text]))
                evidence += np.bincount(words.text, np.where(found > 0, found, own), len(evidence))
            toxic.append(evidence)
        return np.concatenate(good), np.concatenate(toxic)


def _logistic_weights(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights, ridge = np.zeros(features.shape[1]), 0.05 * np.eye(features.shape[1])
    for _ in range(25 if len(good) else 0):
        chance = 1 / (1 + np.exp(-(features @ weights).clip(-30, 30)))
        slope = features.T @ (good - chance) - ridge @ weights
        weights += np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + ridge, slope)
    return weights


def _language(docs: DataFrame) -> F.Column:
    """A number for each document's language; documents without one have a language of their own."""
    return F.xxhash64(F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string"))


def fit_text_model(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> TextModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id, quality and toxic (1 or 0; a row with a null takes no part).
    Toxic words are those that many toxic documents of all languages hold, or
    many of one language (``lang``), so that rarer languages have theirs, too.
    """
    chosen = (labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double"), F.col("toxic").cast("double"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), _language(docs).alias("language"))
            .join(F.broadcast(chosen), "doc_id").select("text", "quality", "toxic", "language"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch.column(0)):
                n = len(texts.offsets) - 1
                features = text_features(texts, ta.find_words(texts, ta.not_space()))
                words = _folded_words(texts)
                parts = np.split(words.hash.view(np.int64), np.cumsum(ta.word_counts(words, n))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features), pa.list_(pa.float64())), pa.array([np.unique(p) for p in parts], pa.list_(pa.int64())),
                     batch.column(1).slice(texts.first, n), batch.column(2).slice(texts.first, n),
                     batch.column(3).slice(texts.first, n)], names=["features", "words", "quality", "toxic", "language"])

    # Bounded by ``most`` documents, so it is kept in memory, not written.
    measured = rows.mapInArrow(
        measure, "features array<double>, words array<bigint>, quality double, toxic double, language bigint").persist()
    shapes = measured.select("features", "quality", "toxic").toPandas()
    n_toxic, n_clean = float((shapes.toxic > 0).sum()), float((shapes.toxic == 0).sum())
    features = np.array(shapes.features.tolist()).reshape(-1, N_FEATURES)
    # Rolled up, a null language stands for all of them.
    counts = [F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")]
    totals = measured.rollup("language").agg(*counts).select(
        F.col("language").alias("of"), F.col("in_toxic").alias("n_toxic"), F.col("in_clean").alias("n_clean"))
    share = F.when(F.col("of").isNull(), TOXIC_SHARE).otherwise(TOXIC_SHARE_OF_LANGUAGE)
    rate = (F.col("in_toxic") + 0.1) / (F.col("n_toxic") + 1) / ((F.col("in_clean") + 0.1) / (F.col("n_clean") + 1))
    # Copies of one text have equal features and count once; a word of a few toxic texts proves nothing.
    toxic_words = (measured.dropDuplicates(["features"]).select(F.explode("words").alias("word"), "toxic", "language")
                   .rollup("word", "language").agg(*counts).where("word IS NOT NULL AND in_toxic >= 3")
                   .join(F.broadcast(totals), F.col("language").eqNullSafe(F.col("of")))
                   .withColumn("weight", F.col("in_toxic") / (share * F.col("n_toxic"))).where("weight >= 1")
                   .withColumn("evidence", F.log(rate)).where("evidence > 3")
                   .orderBy(F.desc("weight"), "word", "language").limit(MOST_TOXIC_WORDS)
                   .select("word", F.coalesce("language", F.lit(0)).alias("language"), F.col("language").isNull().alias("any"),
                           "evidence").toPandas())
    measured.unpersist()
    start = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    words, languages = (toxic_words[c].to_numpy(np.int64).view(np.uint64) for c in ("word", "language"))
    return TextModel(_logistic_weights(features, shapes.quality.to_numpy(float)),
                     np.where(toxic_words["any"].to_numpy(bool), words, _in_language(words, languages)),
                     toxic_words.evidence.to_numpy(float), start)


def _log_odds(share: F.Column) -> F.Column:
    return F.log(share / (1 - share))


def judge_documents(docs: DataFrame, model: TextModel, levels: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``docs`` with ``good_chance``, ``toxic_chance`` and ``kept`` (likely good and likely not toxic).

    ``levels`` are the columns that name a document's site and its parts, the
    widest first.  The share of good documents is estimated for all documents,
    then for each site and each part; every estimate counts its parent as
    ``PRIOR_DOCUMENTS`` documents, so a site with few documents stays near the
    share of all.  By Bayes' rule a document's own log-odds move by as much as
    its part's share differs from that of all.

    All columns of ``docs`` stay (those with the three names are replaced).
    Null level values are a site of their own; a null or empty text is judged
    like any other, by its length; repeated rows are judged alike.
    """
    sharing = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<good: double, toxic: double>")
    def score(texts: pa.Array, languages: pa.Array) -> pa.Array:
        good, toxic = sharing.value.score(texts, languages.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.StructArray.from_arrays([pa.array(good), pa.array(toxic)], names=["good", "toxic"])

    # Else a filter on the result would score every text a second time, in further Python workers.
    score = score.asNondeterministic()
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), 1 / (1 + F.exp(-F.col("score.good")))))
    keys = [f"level_{i}_" for i in range(len(levels))]
    parts = docs.select(*[F.col(f"`{c}`").cast("string").alias(k) for c, k in zip(levels, keys)],
                        score(F.col("text").cast("string"), _language(docs)).alias("score"))
    parts = saved(parts.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "sites")
    overall = parts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    shares = parts.select(*keys, F.lit(overall).alias("share"))
    for depth in range(1, len(keys) + 1):
        level = parts.groupBy(*keys[:depth]).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys[:depth]]
        shares = shares.alias("s").join(level.alias("l"), same).select(
            *[f"s.{k}" for k in keys],
            ((F.col("good") + PRIOR_DOCUMENTS * F.col("share")) / (F.col("n") + PRIOR_DOCUMENTS)).alias("share"))
    # Few sites go to the documents, so that no text is shuffled; many are joined by a shuffle.
    shift = broadcast_if_small(shares.select(*keys, (_log_odds(F.col("share")) - float(np.log(overall / (1 - overall)))).alias("shift_")))
    own = docs.drop("good_chance", "toxic_chance", "kept")
    scored = own.withColumn("score_", score(F.col("text").cast("string"), _language(docs)))
    same = [F.col(f"`{c}`").cast("string").eqNullSafe(F.col(k)) for c, k in zip(levels, keys)]
    return (scored.join(shift, same, "left")
            .withColumn("good_chance", 1 / (1 + F.exp(-F.col("score_.good") - F.coalesce("shift_", F.lit(0.0)))))
            .withColumn("toxic_chance", 1 / (1 + F.exp(-F.col("score_.toxic"))))
            .withColumn("kept", (F.col("good_chance") >= 0.5) & (F.col("toxic_chance") < 0.5))
            .select(*[f"`{c}`" for c in own.columns], "good_chance", "toxic_chance", "kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance to be good and to be toxic, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_text_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge_documents(docs, model).drop("text")
