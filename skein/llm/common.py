"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import fresh_dir, work_dir


def saved(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table in the shared work folder, so that lost executors don't recompute it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a wide table as compressed Parquet in the shared work folder and continue from the files."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


BROADCAST_ROWS = 100_000
SALTS = 64


def free_name(names: list[str], stem: str) -> str:
    """``stem``, with underscores added until it differs from all ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    while stem.lower() in taken:
        stem += "_"
    return stem


def joined(rows: DataFrame, small: DataFrame, *on: str) -> DataFrame:
    """``rows`` with the columns of ``small``, which has one row per value of ``on``; null values match.

    A small table of up to ``BROADCAST_ROWS`` rows is broadcast.  A larger one is
    copied to ``SALTS`` places, over which the rows of each value are spread.
    """
    same = " and ".join(f"a.`{c}` <=> b.`{c}`" for c in on)
    few = small.count() <= BROADCAST_ROWS
    if few:
        small = F.broadcast(small)
    else:
        rows = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
        small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        same += " and a._salt = b._salt"
    new = [F.col(f"b.`{c}`") for c in small.columns if c not in (*on, "_salt")]
    return rows.alias("a").join(small.alias("b"), F.expr(same)).select("a.*", *new).drop("_salt")


def with_row_key(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Number the rows, so that repeated or missing ``doc_id`` values stay apart.

    The numbers hold for one pass over the rows: another pass may split the
    input elsewhere, as the size of splits depends on the cores at that moment.
    Use :func:`stored_rows` where rows are read again or joined by number.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


def stored_rows(table: DataFrame) -> DataFrame:
    """(_row, doc): number the rows and store them with their numbers, which are then the same in every pass.

    ``doc`` is the whole row, so no column name of the table clashes with one of an operator's own.
    """
    return stored(table.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("doc")), "numbered-rows")


def crc_remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: the fold a row belongs to (null ids: fold of the empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learnable: Column, per_class: int, max_chars: int
) -> tuple[pd.DataFrame, float]:
    """A bounded training sample and the share of label 1 among all rows that may be learnt from.

    Takes up to ``per_class`` documents of each label in an order fixed by a
    hash of the id, leaving out texts over ``max_chars``.  A document labelled
    more than once counts as 1 if any of its labels is 1.  At most
    ``2 * per_class`` rows of at most ``max_chars`` characters reach the driver.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learnable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    chosen = [
        known.where(F.col("_label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)
    ]
    ids = chosen[0].union(chosen[1])
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(ids), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(2 * per_class)
        .select("text", "_label")
        .toPandas()
    )
    return rows, counts.get(1, 0) / max(1, sum(counts.values()))


def prior_shift(sample: np.ndarray, share: float) -> float:
    """Log-odds to add to a model fitted on ``sample`` labels when label 1 has ``share`` of all rows."""
    ones = sample.mean() if len(sample) else 0.5
    odds = lambda p: np.log(np.clip(p, 1e-4, 1 - 1e-4)) - np.log1p(-np.clip(p, 1e-4, 1 - 1e-4))
    return float(odds(share) - odds(ones))


def utf8(column: pa.Array) -> Iterator[memoryview]:
    """Each text of an Arrow string column as UTF-8 bytes without copies; nulls are empty."""
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].tolist() if len(column) else [0]
    view = memoryview(data) if data is not None else memoryview(b"")
    for a, b in zip(at, at[1:]):
        yield view[a:b]


def with_columns(batch: pa.RecordBatch, drop: str, **columns) -> pa.RecordBatch:
    """The batch without column ``drop`` and with new columns after the rest."""
    keep = [n for n in batch.schema.names if n != drop]
    arrays = [batch.column(n) for n in keep] + [a if isinstance(a, pa.Array) else pa.array(a) for a in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=keep + list(columns))
