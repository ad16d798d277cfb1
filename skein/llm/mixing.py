"""Mix sources to target weights.

Every document gets a random key, a hash of its id and text, that orders the
documents of its source.  Keys are dealt to ranges; the words of each range are
summed, and running totals over the ranges find the one in which a source's
budget ends.  That range is sorted by key and summed document by document, which
gives the key at which the source is cut.  A source whose budget exceeds its size
is repeated whole as often as it fits before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import free_name, joined, saved
from skein.session import read_table

MOST = 3.0
RANGE_BITS = 16
KEY_BITS = 63
WORD = "[^ \\t-\\r]+"


def words_in(text: str) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - KEY_BITS)


def in_turn(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources in code point order, null last."""
    order = F.col("source").isNull(), F.col("source")
    part = F.spark_partition_id()
    at = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    rows = saved(sources.select("source").distinct().orderBy(*order).select("source", part.alias("part"), at.alias("at")))
    # One row per partition of the sorted sources.
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    turn = (F.col("before") + F.col("at")) % len(weights) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    return saved(rows.join(F.broadcast(before), "part").select("source", weight.alias("weight")))


def with_targets(sources: DataFrame, most: float = MOST) -> DataFrame:
    """``sources`` (with source_size and weight) with ``target``, their shares of the sum of all sizes by weight.

    No target exceeds ``most`` times (at least 1) its source's size; what is cut off is
    shared out again by weight until none does.
    """
    limit, stopped = most * F.col("source_size"), None
    total, weight = sources.agg(F.sum(F.col("source_size").cast("double")), F.sum("weight")).first()
    level = (total or 0) / (weight or 1)
    while True:
        over = F.col("weight") * level > limit
        now, held, weight = sources.agg(
            F.count(F.when(over, 1)), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if now == stopped or not weight:
            break
        stopped, level = now, (total - (held or 0)) / weight
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def source_cuts(rows: DataFrame, weights: DataFrame, most: float = MOST) -> DataFrame:
    """Where the mix cuts each source of ``rows`` (source, size, key).

    Columns: source, source_size, target, rounds (how often the whole source is
    taken), cut (documents with a smaller key are taken once more) and part (the
    share taken of the documents at the cut; more than one only if they repeat
    an id and text).
    """
    span = F.shiftright("key", KEY_BITS - RANGE_BITS)
    ranges = saved(rows.groupBy("source", span.alias("range")).agg(F.sum("size").alias("words")))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    sizes = saved(sizes.alias("a").join(weights.alias("b"), F.expr("a.source <=> b.source")).select("a.source", "source_size", "weight"))
    budget = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    sources = with_targets(sizes, most).withColumn("rounds", whole)
    sources = saved(sources.withColumn("left", budget - F.col("rounds") * F.col("source_size")).drop("weight"))

    def reached(parts: DataFrame, by: str) -> DataFrame:
        """The part of each source in which ``left`` more words are reached, and those still left there."""
        total = F.sum("words").over(W.partitionBy("source").orderBy(by))
        parts = parts.withColumn("before", total - F.col("words"))
        here = (F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left"))
        return parts.where(here).withColumn("left", F.col("left") - F.col("before")).drop("before")

    ends = saved(reached(joined(ranges, sources.select("source", "left"), "source"), "range").drop("words"))
    near = joined(rows.withColumn("range", span), ends, "source", "range")
    keys = near.groupBy("source", "key", "left").agg(F.sum("size").alias("words"))
    cuts = reached(keys, "key").select("source", F.col("key").alias("cut"), (F.col("left") / F.col("words")).alias("part"))
    out = sources.drop("left").alias("a").join(cuts.alias("b"), F.expr("a.source <=> b.source"), "left")
    return saved(out.select("a.*", "cut", "part"))


def extra_words() -> Column:
    """Words of a document taken in the last, partial round."""
    at_cut = F.round(F.col("size") * F.col("part")).cast("long")
    return F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), at_cut).otherwise(0)


def mixture(docs: DataFrame, weights: DataFrame | None = None, most: float = MOST, seed: int = 0) -> DataFrame:
    """How much the mix takes of each row of ``docs`` (doc_id, text, source): one row per row.

    Columns: doc_id, source, size, source_size, target, taken, all in words.
    ``weights`` (source, weight) names each source once, null included; the
    default deals 1, 2, 3 in turn.  The words taken of a source add up to its
    target, rounded down.  Null and empty texts have size 0 and are not taken.
    Repeated rows are separate documents, treated alike.
    """
    rows = saved(docs.select("doc_id", "source", words_in("text").alias("size"), random_key(seed).alias("key")))
    cuts = source_cuts(rows.select("source", "size", "key"), in_turn(rows) if weights is None else weights, most)
    taken = F.col("rounds") * F.col("size") + extra_words()
    return joined(rows, cuts, "source").select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, most: float = MOST, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` once per round in which they are taken, with the column ``round`` (from 1).

    The document at which a source is cut keeps only its first words in the
    last round.  Other columns stay as they are, but an input column ``round``
    is replaced.  Rows without words don't appear.
    """
    doc = free_name(["source", "size", "key"], "doc")
    rows = docs.select(F.struct("*").alias(doc), "source", words_in("text").alias("size"), random_key(seed).alias("key"))
    cuts = source_cuts(rows.select("source", "size", "key"), in_turn(docs) if weights is None else weights, most)
    rows = joined(rows, cuts, "source").withColumn("extra", extra_words())
    last = F.col("rounds") + F.when(F.col("extra") > 0, 1).otherwise(0)
    rows = rows.where((F.col("size") > 0) & (last > 0)).withColumn("round", F.explode(F.sequence(F.lit(1).cast("long"), last)))
    # Pieces of white space and the word after it, so that joining the first ones gives the text's beginning.
    pieces = F.split(F.col(f"{doc}.text"), "(?<=[^ \\t-\\r])(?=[ \\t-\\r])")
    cut = (F.col("round") > F.col("rounds")) & (F.col("extra") < F.col("size"))
    text = F.when(cut, F.array_join(F.slice(pieces, F.lit(1), F.col("extra").cast("int")), "")).otherwise(F.col(f"{doc}.text"))
    kept = [F.col(f"{doc}.`{c}`") if c != "text" else text.alias(c) for c in docs.columns if c.lower() != "round"]
    return rows.select(*kept, "round")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 1, 2 and 3 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixture(docs).drop("source")
