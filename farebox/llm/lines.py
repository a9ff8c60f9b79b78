"""Drop lines that recur across documents, with their variable fields ignored.

Lines are parsed like log messages, by a tree of fixed depth: first by their
number of words, then by their leading words, then by what follows.  Words
that hold digits, @ or a slash (numbers, dates, ids, addresses) stand for any
such word everywhere in the tree; below the leading words, one more stretch of
about a quarter of the line may hold anything (a name), unless the line is so
short that the rest could be anyone's own words.  A node of the tree that lines
of many documents reach is a recurring template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import saved

#: Documents that make a template a recurring one.
MANY_DOCUMENTS = 10
#: Words that lead into the tree, stretches below them, and words of a line that may have a free stretch.
LEADING, STRETCHES, LONG_LINE = 2, 4, 7
_VARIABLE = r"(?<!\S)[^\s\d@/]*+[\d@/]\S*+"


def _stretches(words: Column) -> Column:
    """Number of words of a line (0: blank), then hashes of its leading words and the stretches below."""
    n = F.size(words)
    reach = F.greatest(F.ceil((n - LEADING) / STRETCHES), F.lit(1)).cast("int")
    below = [F.xxhash64(F.slice(words, LEADING + 1 + i * reach, reach)) for i in range(STRETCHES)]
    blank = (n == 1) & (F.element_at(words, 1) == "")
    return F.array(F.when(blank, 0).otherwise(n).cast("bigint"), F.xxhash64(F.slice(words, 1, LEADING)), *below)


def _nodes(hashes: Column) -> Column:
    """The tree's nodes that a line reaches: its whole template, and those with one free stretch."""
    part = [F.get(hashes, F.lit(i)) for i in range(2 + STRETCHES)]
    free = [F.xxhash64(*part[:2 + i], F.lit("*"), *part[3 + i:]) for i in range(STRETCHES)]
    return (F.when(part[0] == 0, F.array().cast("array<bigint>"))
            .when(part[0] >= LONG_LINE, F.array(F.xxhash64(*part), *free)).otherwise(F.array(F.xxhash64(*part))))


def drop_recurring_lines(docs: DataFrame, many: int = MANY_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` less its recurring lines, plus ``n_lines`` and ``n_dropped``.

    A line goes if its template occurs in ``many`` documents or more and an
    earlier one (smaller doc_id) has it too: the first document keeps its lines,
    so nothing vanishes from the corpus, and groups of fewer copies are left as
    they are.  Lines end at a newline; blank ones never recur.

    All columns of ``docs`` stay (``n_lines`` and ``n_dropped`` are replaced).  A
    null text stays null with 0 lines; rows without a doc_id stay as they are;
    rows that share one count as one document and lose the same lines.
    """
    spaced = F.regexp_replace(F.translate("text", "\t\r", "  "), "  +", " ")
    parsed = saved(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"),
        F.transform(F.transform(F.transform(F.split(F.regexp_replace(spaced, _VARIABLE, "<*>"), "\n", -1),
                                            lambda line: F.split(F.trim(line), " ")), _stretches), _nodes).alias("lines")),
                   "lines")
    recurring = (parsed.select("doc_id", F.explode(F.array_distinct(F.flatten("lines"))).alias("node"))
                 .groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= many))
    reached = (parsed.select("doc_id", F.posexplode("lines").alias("line", "nodes"))
               .select("doc_id", "line", F.explode("nodes").alias("node")))
    dropped = (reached.join(recurring, "node").where(F.col("doc_id") > F.col("first"))
               .groupBy(F.col("doc_id").alias("dropped_from_")).agg(F.collect_set("line").alias("dropped_")))
    own = docs.drop("n_lines", "n_dropped")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_"))
    # The array of one array makes Spark split the text once, not once for each line.
    text = F.array_join(F.element_at(F.transform(
        F.array(lines), lambda every: F.transform(kept, lambda i: F.get(every, i))), 1), "\n")
    columns = [F.when(F.col("dropped_").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text"
               else F.col(f"`{c}`") for c in own.columns]
    return own.join(dropped, own.doc_id == F.col("dropped_from_"), "left").select(
        *columns, F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped_"), F.lit(0)).cast("bigint").alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines whose template recurs in ten documents or more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs)
