"""Repeated runs of lines, found with a suffix array over line numbers.

Each distinct repeated line gets a rank, and ranks of runs of 1, 2, 4, ...
lines come from sorting pairs of ranks (prefix doubling).  A run counts once it
holds enough words, so doubling stops there.  Suffixes that agree on such a run
form a longest-common-prefix interval; the first of them stays, and the lines
that the later ones start are deleted.  The shortest such runs that begin at
each line and those that end at each line are compared.  Together they cover
every line of a longer copied passage, so it goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import saved, stored, stored_rows
from skein.session import read_table

MIN_WORDS = 40


def line_table(docs: DataFrame) -> DataFrame:
    """(_row, doc_id, ord, pos, h1, h2, words) of all lines that aren't blank, numbered with and without blank ones."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("pos"), F.trim(x).alias("line")))
    full = F.filter(lines, lambda x: x["line"] != "")
    found = docs.select("_row", "doc_id", F.posexplode(full).alias("ord", "x"))
    line = F.col("x.line")
    return found.select(
        "_row", "doc_id", "ord", "x.pos", F.xxhash64(line).alias("h1"), F.hash(line).alias("h2"), F.size(F.split(line, " ")).alias("words")
    )


def ranked(keys: DataFrame, *by: str) -> DataFrame:
    """The keys that occur more than once, with ``next``, a number that grows in their sorted order."""
    return saved(keys.groupBy(*by).count().where("count > 1").drop("count").orderBy(*by).withColumn("next", F.monotonically_increasing_id()))


def candidate_suffixes(lines: DataFrame, min_words: int) -> DataFrame:
    """Suffixes that begin with ``min_words`` words of repeated lines.

    Adds ``rank`` of the line and ``run``, the number of lines that hold these
    words; 0 where the stretch of repeated lines ends before.  Runs of more
    lines, up to ``most``, are the shortest that hold the words and end where
    they do.
    """
    repeated = lines.join(ranked(lines, "h1", "h2"), ["h1", "h2"]).drop("h1", "h2").withColumnRenamed("next", "rank")
    in_text = W.partitionBy("_row").orderBy("ord")
    stretch = W.partitionBy("_row", "part")
    repeated = repeated.withColumn("part", F.col("ord") - F.row_number().over(in_text))
    repeated = repeated.withColumn("to_end", F.sum("words").over(stretch.orderBy(F.desc("ord"))))
    repeated = repeated.withColumn("all", F.sum("words").over(stretch)).where(F.col("all") >= min_words)
    repeated = repeated.withColumn("start", F.col("all") - F.col("to_end"))
    more = F.count("*").over(stretch.orderBy("start").rangeBetween(1, min_words - 1))
    run = F.when(F.col("to_end") >= min_words, more + 1).otherwise(0).cast("int")
    repeated = repeated.withColumn("end", F.col("start") + F.col("words"))
    short = F.count("*").over(stretch.orderBy("end").rangeBetween(1, min_words - 1))
    most = F.when(F.col("to_end") >= min_words, F.greatest(more, short) + 1).otherwise(0).cast("int")
    return repeated.select("_row", "doc_id", "ord", "pos", "rank", run.alias("run"), most.alias("most"))


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """(_row, start, stop) line positions of every run of ``min_words`` words that began earlier in the corpus.

    Earlier means a smaller doc_id (null ids last), then an earlier row, then
    an earlier line.
    """
    suffixes = saved(candidate_suffixes(lines, min_words))
    longest = suffixes.agg(F.max("most")).first()[0] or 0
    ends = lines.select("_row", F.col("ord").alias("last"), F.col("pos").alias("last_pos"))
    found, size = [], 1
    while size <= longest:
        tail = suffixes.select("_row", F.col("ord").alias("tail"), F.col("rank").alias("tail_rank"))
        low, high = F.greatest("run", F.lit(size)), F.least("most", F.lit(2 * size - 1))
        due = suffixes.where((F.col("run") > 0) & (low <= high)).withColumn("run", F.explode(F.sequence(low, high))).drop("most")
        due = due.withColumn("tail", F.col("ord") + F.col("run") - size)
        found.append(due.join(tail, ["_row", "tail"]).drop("tail"))
        if 2 * size > longest:
            break
        pairs = suffixes.withColumn("tail", F.col("ord") + size).join(tail, ["_row", "tail"]).drop("tail")
        pairs = saved(pairs)
        suffixes = saved(pairs.join(ranked(pairs, "rank", "tail_rank"), ["rank", "tail_rank"]).drop("rank", "tail_rank").withColumnRenamed("next", "rank"))
        size *= 2
    if not found:
        return lines.select("_row", F.col("pos").alias("start"), F.col("pos").alias("stop")).limit(0)
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    runs = saved(runs)
    where = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "ord")
    interval = ["run", "rank", "tail_rank"]
    first = saved(runs.groupBy(*interval).agg(F.min(where).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = runs.join(first, interval).where((F.col("first._row") != F.col("_row")) | (F.col("first.ord") != F.col("ord")))
    later = later.select("_row", F.col("pos").alias("start"), (F.col("ord") + F.col("run") - 1).alias("last"))
    return saved(later.join(ends, ["_row", "last"]).select("_row", "start", (F.col("last_pos") + 1).alias("stop")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``lines_removed``.

    A run is whole lines (compared without surrounding spaces) that together
    hold at least ``min_words`` pieces between spaces; blank lines inside a
    deleted run go with it.  One row per input row; null texts stay null, texts
    of which nothing is left are empty.  ``n_chars``, if there, is brought up
    to date.
    """
    rows = stored_rows(docs.drop("lines_removed"))
    cuts = later_copies(stored(line_table(rows.select("_row", "doc.doc_id", "doc.text")), "lines"), min_words)
    before = W.partitionBy("_row").orderBy("start", "stop").rowsBetween(W.unboundedPreceding, -1)
    cuts = cuts.withColumn("free", F.coalesce(F.max("stop").over(before), F.lit(0)))
    gap = F.when(F.col("start") > F.col("free"), F.struct("free", "start"))
    kept = cuts.groupBy("_row").agg(F.array_sort(F.collect_list(gap)).alias("gaps"), F.max("stop").alias("rest"))
    kept = stored(kept, "kept-lines")
    lines = F.split("doc.text", "\n")
    parts = F.transform("gaps", lambda g: F.slice(lines, g["free"] + 1, g["start"] - g["free"]))
    left = F.concat(F.flatten(parts), F.slice(lines, F.col("rest") + 1, F.greatest(F.size(lines) - F.col("rest"), F.lit(0))))
    cut = F.col("rest").isNotNull()
    out = rows.join(kept, "_row", "left").withColumn("left", F.when(cut, left))
    removed = F.when(cut, F.size(lines) - F.size("left")).otherwise(0)
    doc = F.col("doc").withField("text", F.when(cut, F.array_join("left", "\n")).otherwise(F.col("doc.text")))
    out = out.select("doc", doc.alias("new"), removed.alias("lines_removed"))
    if "n_chars" in docs.columns:
        count = F.when(F.col("lines_removed") > 0, F.length("new.text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("new", F.col("new").withField("n_chars", count.otherwise(F.col("doc.n_chars"))))
    return out.select("new.*", "lines_removed")


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))
