"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A 64-bit fingerprint is a ring of four segments.  If two fingerprints differ in
at most ``d`` bits, then from some segment on, every chain of 1, 2, 3 and 4
consecutive segments holds at most 1/4, 2/4, 3/4 and 4/4 of ``d`` differences.
Two-segment chains are the join keys, the chain conditions prune what meets
there, and the full distance decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.common import saved, stored, stored_rows, utf8, with_columns
from skein.llm.components import connected_components
from skein.session import read_table

SEED = 42
LOWER = bytes(i + 32 if 65 <= i <= 90 else 32 if 9 <= i <= 13 else i for i in range(256))
SLICE = 1 << 16
# Halves of a fingerprint shared by more fingerprints than this, and by more than one in so many of all, are crowded.
CROWD, CROWDED = 1000, 20_000


def fingerprint(text: memoryview, shingle: int) -> int:
    """SimHash of the hashes of all word shingles: a bit is set if more than half of them have it."""
    words = bytes(text).translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = (np.concatenate([[0], ends])[:n]).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        h = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at : at + SLICE], stops[at : at + SLICE])], ">u8")
        set_bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` without its text and with ``_print``, the fingerprint as a signed 64-bit number."""
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in utf8(b.column("text"))], np.uint64).view(np.int64)
            yield with_columns(b, "text", _print=pa.array(prints))

    return docs.select(*rest, "text").mapInArrow(run, docs.select(*rest).schema.add("_print", "long"))


def near(x: np.uint64, others: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``others`` are within ``bits`` of x: first the chain conditions, then the full distance."""
    differ = x ^ others
    parts = np.stack([np.bitwise_count(differ >> np.uint64(s) & np.uint64(0xFFFF)) for s in (48, 32, 16, 0)]).astype(np.int16)
    chain, fits = np.zeros_like(parts), np.ones(parts.shape, bool)
    for length in (1, 2, 3):
        chain = chain + np.roll(parts, 1 - length, axis=0)
        fits &= 4 * chain <= length * bits
    left = fits.any(0)
    left[left] = np.bitwise_count(differ[left]) <= bits
    return left


def group_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever a chain of near neighbours joins: fewer links than fingerprints."""
    left = np.unique(prints)
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            hit = near(x, left, bits)
            if hit.any():
                yield np.full(hit.sum(), x), left[hit]
                todo.extend(left[hit])
                left = left[~hit]


def crowded_keys(halves: DataFrame) -> DataFrame:
    """The keys that a crowded half is spread to, at most ``33 * 2 * CROWDED`` of them.

    ``halves`` has a row per fingerprint and half: keys, its own and those of
    its one-bit neighbours.
    """
    total = halves.count()
    own = halves.groupBy(F.col("keys")[0].alias("own")).agg(F.count("*").alias("n"), F.first("keys").alias("keys"))
    return saved(own.where(F.col("n") > max(CROWD, total // (2 * CROWDED))).select(F.explode("keys").alias("key")).distinct())


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """(a, b) links between distinct fingerprints (column ``_print``) that join all pairs within ``bits`` (0 to 5).

    One half of the ring holds at most ``bits // 2`` (at most 2) of the
    differences.  Each half is spread under itself and its one-bit
    neighbours, so two halves up to two bits apart share a key.  What shares a
    key lies together after one shuffle and sort.

    Under a crowded key, the other half is cut into ``bits + 1`` sections, of
    which two near fingerprints share at least one, and each section makes a
    key of its own.  So a crowd is dealt to many tasks and compared in parts.
    """
    if not 0 <= bits <= 5:
        raise ValueError("a distance of 0 to 5 bits is supported")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32 if bits > 1 else 0)])
    halves = F.shiftrightunsigned("_print", 32), F.col("_print").bitwiseAND(0xFFFFFFFF)
    first = F.transform(flips, lambda f: halves[0].bitwiseXOR(f))
    second = F.transform(flips, lambda f: halves[1].bitwiseXOR(f) + F.lit(1 << 32))
    both = F.array(F.struct(first.alias("keys"), halves[1].alias("rest")), F.struct(second.alias("keys"), halves[0].alias("rest")))
    spread = prints.select("_print", F.explode(both).alias("x")).select("_print", "x.*")
    crowded = F.broadcast(crowded_keys(spread).withColumn("crowded", F.lit(True)))
    spread = spread.select("_print", "rest", F.explode("keys").alias("key")).join(crowded, "key", "left")
    edges = [32 * i // (bits + 1) for i in range(bits + 2)]
    part = lambda i: F.shiftrightunsigned("rest", edges[i]).bitwiseAND((1 << edges[i + 1] - edges[i]) - 1)
    parts = F.array(*[F.xxhash64("key", F.lit(i), part(i)) for i in range(bits + 1)])
    spread = spread.select(F.explode(F.when(F.col("crowded"), parts).otherwise(F.array("key"))).alias("key"), "_print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for b in itertools.chain(batches, [None]):
            if b is not None:
                rest_key = np.concatenate([rest_key, b.column(0).to_numpy()])
                rest = np.concatenate([rest, b.column(1).to_numpy().view(np.uint64)])
            cuts = np.flatnonzero(np.diff(rest_key)) + 1
            done = len(rest_key) if b is None else (cuts[-1] if len(cuts) else 0)
            starts = np.concatenate([[0], cuts])
            stops = np.concatenate([cuts, [len(rest_key)]])
            many = (stops - starts > 1) & (stops <= done)
            found = [x for s, e in zip(starts[many], stops[many]) for x in group_links(rest[s:e], bits)]
            rest_key, rest = rest_key[done:], rest[done:]
            if found:
                a, c = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(c)], names=["a", "b"])

    return spread.repartition("key").sortWithinPartitions("key", "_print").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int, bits: int, *keep: str) -> DataFrame:
    """(doc_id, _print, group, component) of each row: ``component`` is the smallest doc_id reachable over near links.

    Columns named in ``keep`` are carried along.

    Fingerprints up to ``bits`` apart are linked; equal ones always are.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Null ids count as larger than all others.
    """
    rows = saved(with_fingerprint(docs.select("doc_id", *keep, "text"), shingle))
    distinct = saved(rows.groupBy("_print").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_links(distinct.select("_print"), bits), "a", "b")
    label = distinct.join(groups.withColumnRenamed("node", "_print"), "_print", "left")
    label = saved(label.select("_print", "first", F.coalesce("component", "_print").alias("group")))
    first = label.groupBy("group").agg(F.min("first").alias("component"))
    return rows.join(saved(label.join(first, "group").select("_print", "group", "component")), "_print")


def near_duplicate_report(spark: SparkSession, tables_dir: str, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and the smallest doc_id of its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, shingle, bits)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest doc_id (null ids last), of repeated ids the first row."""
    rows = stored_rows(docs)
    found = near_duplicates(rows.select("_row", "doc.doc_id", "doc.text"), shingle, bits, "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = saved(found.groupBy("group").agg(F.min(order).alias("x")).select("x._row"))
    dropped = stored(found.select("_row").join(kept, "_row", "left_anti"), "near-duplicates")
    return rows.join(dropped, "_row", "left_anti").select("doc.*")
