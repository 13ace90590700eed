"""Removal of repeated runs of lines with a suffix array over line numbers.

Every repeated line gets an integer, in sorted order, and a document becomes a sequence of them. Prefix
doubling ranks all suffixes of all sequences by their first 1, 2, 4, ... lines: the rank for twice the length is that of a
pair of ranks. Suffixes that share their first n lines form an interval of the suffix array, and two
ranks of overlapping halves tell it for any n. The first suffix of an interval, in document order, keeps
its lines; in the others they are later copies and go.

A run counts from ``min_words`` words. Within a repeated run, the shortest runs that count cover every line,
so ranks are needed only up to that many lines, however long the repetition is. Lines that occur once
end all runs and drop out at the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeep.llm.tables import store


def _ranked(groups: DataFrame, by: list[str], name: str) -> DataFrame:
    """The values of ``by`` that occur more than once in ``groups``, with their rank in sorted order."""
    repeated = groups.groupBy(*by).count().where("count > 1").select(*by)
    return store(repeated.orderBy(*by).withColumn(name, F.monotonically_increasing_id()), "ranks")


def _at(column: str, offset: int) -> Column:
    """``column`` of the line that stands ``offset`` lines further on in the document, or null."""
    there = Window.partitionBy("row").orderBy("line").rangeBetween(offset, offset)
    return F.max(column).over(there)


def _suffixes(lines: DataFrame, longest: int) -> DataFrame:
    """Repeated lines with the ranks ``r0``, ``r1``, ... of their suffixes by 1, 2, 4, ... up to ``longest`` lines."""
    ranked = store(lines.join(_ranked(lines, ["h1", "h2"], "r0"), ["h1", "h2"]).drop("h1", "h2"), "suffixes")
    for k in range(longest.bit_length() - 1):
        pairs = ranked.withColumn("next", _at(f"r{k}", 1 << k))
        names = _ranked(pairs.where(f"r{k} is not null and next is not null"), [f"r{k}", "next"], f"r{k + 1}")
        ranked = store(pairs.join(names, [f"r{k}", "next"], "left").drop("next"), "suffixes")
    return ranked


def _runs(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Repeated runs of ``min_words`` words that have fewer without their first or without their last line.

    Returns where they start, their length ``n`` and the ranks of their first and last halves.
    """
    ahead = Window.partitionBy("row").orderBy("line")
    runs = []
    for n in range(1, min_words + 1):
        k = n.bit_length() - 1
        words = F.sum("words").over(ahead.rangeBetween(0, n - 1))
        rest = words - F.greatest("words", _at("words", n - 1))
        runs.append(F.when((words >= min_words) & (rest < min_words), F.struct(
            F.lit(n).alias("n"), F.col(f"r{k}").alias("head"), _at(f"r{k}", n - (1 << k)).alias("tail"))))
    return (suffixes.select("key", "row", "line", F.array(*runs).alias("runs"))
            .select("key", "row", "line", F.explode(F.array_compact("runs")).alias("run"))
            .select("key", "row", "line", "run.*").dropna(subset=["head", "tail"]))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """``docs`` reduced to ``key``, the ``text`` without later copies of repeated lines, ``n_lines`` and ``n_removed``.

    A line goes if it is part of a run of whole lines with ``min_words`` words or more, a line without
    words counting as one, that also starts earlier: in a document with a smaller key (null keys first), or
    further up in the same one. Rows that repeat a key count in the order in which they are read. A null text
    stays null and has no lines; a text of which nothing stays becomes empty; other columns are ignored; an empty table gives no rows.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                             F.col(text).alias("text")), "texts")
    lines = rows.select("row", "key", F.posexplode(F.split("text", "\n", -1)).alias("line", "content")).select(
        "row", "key", "line", F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
        F.greatest(F.lit(1), F.regexp_count("content", F.lit(r"\S+"))).alias("words"))
    runs = store(_runs(_suffixes(lines, min_words), min_words), "runs")
    same = ["n", "head", "tail"]
    first = store(runs.groupBy(*same).agg(F.min(F.struct("key", "row", "line")).alias("first"), F.count(F.lit(1)).alias("times"))
                  .where("times > 1").select(*same, F.col("first.row").alias("first_row"), F.col("first.line").alias("first_line")), "first")
    later = runs.join(first, same).where("row != first_row or line != first_line")
    removed = later.select("row", F.explode(F.sequence("line", F.col("line") + F.col("n") - 1)).alias("line"))
    removed = removed.groupBy("row").agg(F.collect_set("line").alias("removed"))

    parts = F.split("text", "\n", -1)
    gone = F.array_sort(F.col("removed"))
    # Pieces between removed lines are cut out whole, so long texts take linear time.
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(parts)))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: F.slice(
        parts, F.element_at(edges, i) + 2, F.element_at(edges, i + 1) - F.element_at(edges, i) - 1)))
    return rows.join(removed, "row", "left").select(
        F.col("key").alias(key), F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
