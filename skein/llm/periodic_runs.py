"""Runs of words that repeat with a fixed period, found in one pass over each text.

Each word looks back at its earlier occurrences.  The distance to one is a lag, a
diagonal of the text compared with itself.  A diagonal's match grows as long as
every further word equals the one a lag before it.  When it breaks and was long
enough, it is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import utf8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: list[bytes], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``times`` periods (3 or more) and ``least`` words, in order.

    A run is as long as its smallest period allows.  Diagonals of a lag between
    2^k and 2^(k+1) are taken up at every 2^k-th word and traced back to their
    beginning from there: a run matches over more than two periods, so it can't
    fall between two such words.  This keeps the work near n log n, even
    where all words are equal.
    """
    longest = len(words) // times
    active: dict[int, int] = {}
    last: dict[bytes, int] = {}
    earlier: list[int] = []
    found: dict[tuple[int, int], int] = {}

    def end(lag: int, stop: int) -> None:
        start = active.pop(lag) - lag
        if stop - start >= max(least, times * lag):
            found[start, stop] = min(lag, found.get((start, stop), lag))

    for i, word in enumerate(words):
        if active:
            for lag in [q for q in active if words[i - q] != word]:
                end(lag, i)
        j = last.get(word, -1)
        earlier.append(j)
        last[word] = i
        first = max(1, i - min(longest, 2 * (i & -i) - 1))
        while first <= j < i:
            lag = i - j
            if words[i - 1] == words[j - 1] and lag not in active:
                # A multiple of a period that already spans this lag leads to the same run.
                if not any(lag % q == 0 and begin - q <= j for q, begin in active.items()):
                    begin = i - 1
                    while begin > lag and words[begin - 1] == words[begin - 1 - lag]:
                        begin -= 1
                    active[lag] = begin
            j = earlier[j]
    for lag in list(active):
        end(lag, len(words))
    return sorted((start, stop - start, lag) for (start, stop), lag in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, stop)
    return kept + words[at:]


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with ``runs``, a list of (start, length, period) in words, and each run in ``text`` cut to one period.

    Words are what ASCII white space separates; those left are joined by single
    spaces.  One row per input row with all its columns; a column ``runs`` is
    replaced.  Null texts stay null, without runs; empty ones stay empty.
    """
    names = [c for c in docs.columns if c.lower() != "runs"]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, ends, cells = [], [0], []
            for text in utf8(b.column("text")):
                words = bytes(text).split()
                runs = find_runs(words, times, least)
                texts.append(b" ".join(without_repeats(words, runs)))
                cells += runs
                ends.append(len(cells))
            new = pa.array(texts, pa.binary()).cast(pa.string())
            parts = zip(*cells) if cells else ([], [], [])
            runs = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], fields=list(RUN))
            valid = b.column("text").is_valid()
            columns = [b.column(c) if c != "text" else pc.if_else(valid, new, None) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)], names=[*names, "runs"])

    none = F.lit(None).cast("array<struct<start:long,length:long,period:long>>")
    return docs.mapInArrow(run, docs.withColumn("runs", none).schema)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document in figures.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (length in
    thousandths of a period) of the longest run, null without runs; runs_sha256
    of all runs written one a line; collapsed_sha256 of the text with runs cut.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), digest(written).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(1000 * best.length) div (-best.period)").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
