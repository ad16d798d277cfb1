"""Fixed-length training sequences by cutting-stock column generation.

Documents become token ids; full-length pieces are sequences of their own.  The
histogram of what is left of each document is packed by a linear program whose
columns are patterns (how many pieces of each length class share a sequence).
Knapsack dynamic programming prices new patterns until none helps.  Patterns are
rounded down, the rest is filled greedily, and the documents of each class take
their places by rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import saved, utf8, with_row_key
from skein.llm.tokens import shared_encoder
from skein.session import read_table

LENGTH = 4096
CLASSES = 256
END = 2
GROUP_BYTES = 2 << 20


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """(_row, doc_id, start, length, ids_crc32, doc_tokens[, ids]): each document's ids and an end mark, cut every ``length``.

    ``tokenizer`` is a file that every executor can read.  Null texts are
    empty: a piece with the end mark alone.
    """
    names = ["_row", "doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for b in batches:
            texts = [*utf8(b.column("text"))]
            ends = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for first, stop in zip(cuts, cuts[1:]):
                rows = []
                for i, ids in enumerate(encoder.encode(texts[first:stop]), first):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    for at in range(0, len(ids), length):
                        part = ids[at : at + length]
                        rows.append((i, at, len(part), zlib.crc32(part.tobytes()), len(ids), part))
                if rows:
                    at, *columns, parts = zip(*rows)
                    arrays = [b.column(n).take(pa.array(at)) for n in names[:2]] + [pa.array(c, pa.int64()) for c in columns]
                    if with_ids:
                        arrays.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(arrays, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"_row long, doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("_row", "doc_id", "text").mapInArrow(run, schema)


def best_pattern(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity (unbounded knapsack): value and counts."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        value[room] = value[room - 1]
        if fits.any():
            gain = np.where(fits, value[room - np.minimum(sizes, room)] + worth, -1)
            k = int(gain.argmax())
            if gain[k] > value[room]:
                value[room], pick[room] = gain[k], k
    counts, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            counts[pick[room]] += 1
            room -= sizes[pick[room]]
    return value[capacity], counts


def cutting_patterns(demand: np.ndarray, capacity: int = CLASSES, max_rounds: int = 3000) -> list[tuple[np.ndarray, int]]:
    """(counts by size, repeats) that together hold ``demand[s - 1]`` pieces of each size s with few bins.

    ``max_rounds`` bounds the pivots of the linear program; stopping early costs
    some padding, never a piece.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    want = demand[sizes - 1].astype(float)
    basis = np.diag(capacity // sizes).astype(float)
    level = np.linalg.solve(basis, want)
    for _ in range(max_rounds):
        value, column = best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, level / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        basis[:, leaves] = column
        level = np.maximum(np.linalg.solve(basis, want), 0)
    left, out = demand[sizes - 1].astype(int), []
    for k in np.argsort(-level):
        column = basis[:, k].round().astype(int)
        used = column > 0
        repeats = min(int(level[k] + 1e-6), int((left[used] // column[used]).min()))
        if repeats > 0:
            out.append((column, repeats))
            left = left - repeats * column
    while left.any():
        room, column = capacity, np.zeros(len(sizes), int)
        for k in np.argsort(-sizes):
            column[k] = min(left[k], room // sizes[k])
            room -= column[k] * sizes[k]
        used = column > 0
        repeats = int((left[used] // column[used]).min())
        out.append((column, repeats))
        left = left - repeats * column
    wide = []
    for column, repeats in out:
        full = np.zeros(capacity, int)
        full[sizes - 1] = column
        wide.append((full, repeats))
    return wide


def pack(pieces: DataFrame, length: int = LENGTH, ranks: int = 64) -> DataFrame:
    """``pieces`` (with _row, start, length) with ``sequence_id`` and ``offset``, at most ``length`` tokens a sequence.

    Lengths are rounded up to 1/256 of a sequence for planning only; pieces
    follow each other without gaps.  Only the histogram of 256 classes reaches
    the driver.  Ranks within a class are counted in ``ranks`` groups.
    """
    spark = pieces.sparkSession
    unit = length // CLASSES
    pieces = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int")).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(ranks)))
    open_ = pieces.where(F.col("length") < length)
    counts = saved(open_.groupBy("_class", "_group").agg(F.count("*").alias("n")))
    demand = np.zeros(CLASSES, np.int64)
    for r in counts.groupBy("_class").agg(F.sum("n").alias("n")).collect():
        demand[r["_class"] - 1] = r["n"]
    places, taken, sequence = [], np.zeros(CLASSES, np.int64), 0
    for column, repeats in cutting_patterns(demand):
        for k in np.flatnonzero(column):
            n = int(column[k])
            places.append((int(k) + 1, int(taken[k]), int(taken[k]) + n * repeats, n, sequence))
            taken[k] += n * repeats
        sequence += repeats
    table = spark.createDataFrame(places, "_class int, _from long, _to long, _each long, _first long")
    before = F.sum("n").over(W.partitionBy("_class").orderBy("_group")) - F.col("n")
    starts = counts.select("_class", "_group", before.alias("_before"))
    place = F.row_number().over(W.partitionBy("_class", "_group").orderBy("length", "_row", "start")) - 1
    ranked = open_.withColumn("_place", place).join(F.broadcast(starts), ["_class", "_group"]).withColumn("_rank", F.col("_before") + F.col("_place"))
    ranked = ranked.withColumnRenamed("_class", "_size")
    here = (F.col("_size") == F.col("_class")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    packed = ranked.join(F.broadcast(table), here).withColumn(
        "sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    )
    inside = W.partitionBy("sequence_id").orderBy(F.desc("length"), "_row", "start")
    packed = packed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    full = pieces.where(F.col("length") == length)
    full = full.withColumn("sequence_id", F.lit(sequence) + F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    names = [c for c in pieces.columns if c not in ("_row", "_class", "_group")] + ["sequence_id", "offset"]
    return packed.select(*names).union(full.select(*names))


def packed_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenize and pack all rows of ``docs``; one row per piece (see :func:`token_pieces` and :func:`pack`)."""
    return pack(saved(token_pieces(with_row_key(docs.select("doc_id", "text")), tokenizer, length)), length)


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    return packed_documents(docs, tokenizer or default_tokenizer()).select(*columns)
