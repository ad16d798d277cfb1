"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a row's hash bits to shards.  It starts with one
shard of all rows; a shard over the byte limit is split on one more bit, all
others stay as they are, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import free_name, saved, stored_rows, with_row_key
from skein.session import read_table

LIMIT = 64 << 20
AT_ONCE = 8


def shard_directory(docs: DataFrame, max_bytes: int = LIMIT) -> DataFrame:
    """(_row, doc_id, shard, depth, shard_bytes, shard_rows) for every row of ``docs`` (with _row, doc_id, text).

    ``shard`` is the prefix of hash bits, ``depth`` long.  The first 32 bits
    come from the doc_id, the rest from the row number, so rows that repeat an
    id (or lack one) still split.  Sizes are UTF-8 bytes of the text, null
    counts 0.  A single text over the limit has a shard of its own.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    high, low = F.shiftrightunsigned(F.xxhash64("doc_id"), 32), F.shiftrightunsigned(F.xxhash64("_row"), 33)
    rows = saved(docs.select("_row", "doc_id", (F.shiftleft(high, 31) + low).alias("bits"), size.alias("bytes")))
    total = 63
    parts, depth, left = [], 0, rows
    while True:
        step = min(AT_ONCE, total - depth)
        cell = F.shiftrightunsigned("bits", total - depth - step)
        cells = left.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
        fit = F.lit(None)
        for k in range(step, -1, -1):
            inside = W.partitionBy(F.shiftrightunsigned("cell", step), F.shiftrightunsigned("cell", step - k))
            b, n = F.sum("b").over(inside), F.sum("n").over(inside)
            here = F.struct(F.lit(depth + k).alias("depth"), b.alias("shard_bytes"), n.alias("shard_rows"))
            fit = F.when((b <= max_bytes) | (n == 1) | F.lit(depth + k == total), here).otherwise(fit)
        cells = saved(cells.select("cell", fit.alias("fit")))
        placed = left.withColumn("cell", cell).join(cells, "cell").drop("cell")
        parts.append(placed.where("fit is not null"))
        depth += step
        if not cells.where("fit is null").take(1):
            break
        left = saved(placed.where("fit is null").drop("fit"))
    out = parts[0]
    for more in parts[1:]:
        out = out.union(more)
    prefix = F.substring(F.lpad(F.bin("bits"), total, "0"), F.lit(1), F.col("fit.depth"))
    return out.select("_row", "doc_id", prefix.alias("shard"), "fit.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int = LIMIT) -> DataFrame:
    """Write ``docs`` under a new folder, one sub-folder ``shard=...`` per shard; return the directory.

    If the table has a column ``shard``, underscores are added to the name of the sub-folders.
    """
    rows, name = stored_rows(docs), free_name(docs.columns, "shard")
    places = saved(shard_directory(rows.select("_row", "doc.doc_id", "doc.text"), max_bytes))
    out = rows.join(places.select("_row", "shard"), "_row").select("doc.*", F.concat(F.lit("b"), "shard").alias(name))
    out.repartition(name).write.partitionBy(name).parquet(path)
    return places.select("shard", "depth", "shard_bytes", "shard_rows").distinct()


def shard_report(spark: SparkSession, tables_dir: str, max_bytes: int = LIMIT) -> DataFrame:
    """The shard of every document."""
    docs = with_row_key(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return shard_directory(docs, max_bytes).drop("_row")
