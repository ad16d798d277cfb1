"""How the sources of each language differ in the terms they use.

Every source gives each term a smoothed share, and two sources differ by the sum
of the differences of these shares over all terms.  Most terms don't occur in most
sources, so the sum starts from the shares of absent terms and is corrected
where terms occur.  Corrections for two sources that share a term come from a
frequent-pattern tree: a term's row, its nonzero shares in the order of sources,
is a path; rows that begin alike share nodes, and each node is compared with each
of its ancestors once, for all its rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import joined, saved, utf8
from skein.session import read_table

MIN_TEXTS = 30
SCALE = 1_000_000_000
SMOOTHING = 5
TOP_TERMS = 50
HELD = 300_000
NODES = 200_000
# Letters and all bytes of characters beyond ASCII make up terms; capitals are lowered.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, texts): occurrences of each term and the texts that hold it, of part of the rows each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))

        def out() -> pa.RecordBatch:
            cells = [(*group, t, k, texts[t]) for group, (n, texts) in counts.items() for t, k in n.items()]
            lang, source, term, n, texts = zip(*cells) if cells else [()] * 5
            arrays = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
            counts.clear()
            return pa.RecordBatch.from_arrays([*arrays, pa.array(n, pa.int64()), pa.array(texts, pa.int64())], names=["lang", "source", "term", "n", "texts"])

        held = 0
        for b in batches:
            for lang, source, text in zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), utf8(b.column("text"))):
                n, texts = counts[lang, source]
                held -= len(n)
                one = Counter(bytes(text).translate(TERM_BYTES).split())
                n.update(one)
                texts.update(one.keys())
                held += len(n)
                if held > HELD:
                    yield out()
                    held = 0
        yield out()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, texts long")


def share(n: str, words: str, terms: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``words``, in whole billionths from 1."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({n} + {SMOOTHING})) div ({words} + {SMOOTHING} * {terms})")


def tree_corrections(rows: DataFrame) -> DataFrame:
    """(lang, source, other, fix): corrections for terms that occur in both sources, of part of the rows each.

    rows: (lang, row), a row being the sorted (source, share, absent share) of
    one term.  A task holds ``NODES`` tree nodes at most, then starts a new tree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, int] = {}
        parent, times, group, names = [], [], [], {}
        values: list[tuple[int, int]] = []

        def out() -> pa.RecordBatch:
            up, m, g = np.array(parent, np.int64), np.array(times, np.int64), np.array(group, np.int64)
            here, absent = np.array(values, np.int64).reshape(-1, 2).T
            node = np.flatnonzero(up >= 0)
            above, total = up[node], defaultdict(int)
            while len(node):
                fix = np.abs(here[above] - here[node]) - np.abs(here[above] - absent[node])
                fix += np.abs(absent[above] - absent[node]) - np.abs(absent[above] - here[node])
                pairs, at = np.unique(g[above] * len(names) + g[node], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, at, fix * m[node])
                for pair, s in zip(pairs.tolist(), sums.tolist()):
                    total[pair] += s
                more = up[above] >= 0
                node, above = node[more], up[above[more]]
            listed = [*names]
            cells = [(*listed[p // len(names)], listed[p % len(names)][1], s) for p, s in total.items()]
            for x in (known, parent, times, group, names, values):
                x.clear()
            columns = zip(*cells) if cells else [()] * 4
            kinds = pa.string(), pa.string(), pa.string(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "other", "fix"])

        for b in batches:
            for lang, row in zip(b.column("lang").to_pylist(), b.column("row").to_pylist()):
                at = -1
                for cell in row:
                    source, here = cell["source"], cell["share"]
                    key = lang, at, source, here
                    node = known.get(key)
                    if node is None:
                        node = known[key] = len(parent)
                        parent.append(at)
                        times.append(0)
                        group.append(names.setdefault((lang, source), len(names)))
                        values.append((here, cell["absent"]))
                    times[node] += 1
                    at = node
                if len(parent) > NODES:
                    yield out()
        yield out()

    near = rows.repartitionByRange("lang", "row")
    return near.mapInArrow(run, "lang string, source string, other string, fix long")


def divergence(docs: DataFrame, min_texts: int = MIN_TEXTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from the others, and the terms it uses more than the language.

    Columns: lang, source, part, item, value, rank.  In part ``pair`` the item is
    another source of the language and the value the sum of the differences of
    their term shares.  In part ``term`` the item is a term, the value what its
    share in the source exceeds that in the language by; only the first ``top``
    ranks.  Terms of fewer than ``min_texts`` texts of the language are left out.
    Ranks go by falling value, then item.  Null texts, languages and sources
    count as empty; sources without terms are compared too.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(empty("lang"), empty("source"), empty("text"))
    counts = saved(term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    terms = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
    terms = saved(terms.where(F.col("texts") >= min_texts).select("lang", "term", "lang_n", "uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    uses = terms.select("lang", "term", "lang_n", F.explode("uses").alias("use")).select("lang", "term", "lang_n", "use.*")
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0, ["words", "terms", "lang_words"]).withColumn("absent", F.when(F.col("terms") > 0, share("0", "words", "terms")).otherwise(0)))
    uses = joined(uses, groups, "lang", "source").withColumn("share", share("n", "words", "terms"))
    uses = saved(uses.select("lang", "source", "term", "share", "absent", share("lang_n", "lang_words", "terms").alias("usual")))

    rows = uses.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "absent"))).alias("row"))
    both = tree_corrections(saved(rows.select("lang", "row"))).groupBy("lang", "source", "other").agg(F.sum("fix").alias("fix"))

    # Terms of one source against the other's absent share: sums of the shares below and above it.
    a, b = groups.alias("a"), groups.alias("b")
    pairs = a.join(b, F.expr("a.lang = b.lang and a.source != b.source"))
    pairs = saved(pairs.select("a.lang", "a.source", F.col("b.source").alias("other"), "a.terms", F.col("a.absent").alias("own"), F.col("b.absent").alias("at")))
    steps = uses.groupBy("lang", "source", F.col("share").alias("at")).agg(F.count("*").alias("m"))
    asked = pairs.withColumn("m", F.lit(0).cast("long"))
    line = asked.unionByName(steps, allowMissingColumns=True)
    inside = W.partitionBy("lang", "source")
    below = inside.orderBy("at")
    m, s = F.col("m"), F.col("m") * F.col("at")
    far = F.sum(s).over(inside) - 2 * F.sum(s).over(below) + F.col("at") * (2 * F.sum(m).over(below) - F.sum(m).over(inside))
    alone = far - F.sum(m).over(inside) * F.abs(F.col("own") - F.col("at"))
    single = line.withColumn("fix", alone).where("other is not null").select("lang", "source", "other", "fix")

    swapped = lambda df: df.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "fix")
    base = pairs.select("lang", "source", "other", (F.col("terms") * F.abs(F.col("own") - F.col("at"))).alias("fix"))
    parts = base.unionByName(single).unionByName(swapped(single)).unionByName(both).unionByName(swapped(both))
    value = parts.groupBy("lang", "source", "other").agg(F.sum("fix").alias("value"))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    value = value.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value").withColumn("rank", F.row_number().over(order))
    more = uses.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return value.unionByName(more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return divergence(read_table(spark, tables_dir, "documents"))
