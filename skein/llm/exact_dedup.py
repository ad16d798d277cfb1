"""Exact duplicates by deterministic block naming.

A text, white space removed, is cut into blocks of fixed size.  Equal blocks are
sorted into the same integer name; then neighbouring names are paired and each
distinct pair gets an integer name again, until one name is left of each text.
Texts of as many blocks with the same last name are equal, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skein.llm.common import saved, stored, with_row_key
from skein.session import read_table

BLOCK_BYTES = 2048
# A block is common if it is more than one in so many of all blocks, so there are fewer common ones than that.
COMMON = 10_000
BUCKET_BITS = 20


def without_space(text: str) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null: empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` by ``name``, an integer that equal blocks share and no others.

    Blocks are dealt to buckets by hash and ranked in sorted order there.  The
    few blocks that make up a large share of all are named apart, from a table
    of less than ``COMMON`` hashes, and don't crowd one bucket.
    """
    hashed = blocks.withColumn("h", F.xxhash64("block"))
    counts = hashed.groupBy("h").agg(F.count("*").alias("n"))
    total = blocks.count()
    common = saved(counts.where(F.col("n") > max(1, total // COMMON)).select("h"))
    listed = hashed.join(F.broadcast(common), "h", "left_semi").select("h", "block").distinct()
    listed = saved(listed.withColumn("name", -F.row_number().over(W.partitionBy(F.lit(0)).orderBy("block")).cast("long")))
    named = hashed.join(F.broadcast(listed), ["h", "block"]).drop("h", "block")
    bucket = F.shiftrightunsigned("h", 64 - BUCKET_BITS)
    rank = F.dense_rank().over(W.partitionBy("bucket").orderBy("block")).cast("long")
    rest = hashed.join(F.broadcast(common), "h", "left_anti").withColumn("bucket", bucket)
    rest = rest.withColumn("name", F.shiftleft("bucket", 62 - BUCKET_BITS) + rank).drop("h", "block", "bucket")
    return named.unionByName(rest)


def identities(blocks: DataFrame) -> DataFrame:
    """(_row, size, name) of each row of ``blocks`` (_row, at, block): equal (size, name) means equal texts."""
    names = saved(name_blocks(blocks))
    done = []
    sizes = names.groupBy("_row").agg(F.count("*").alias("size"))
    names = saved(names.join(sizes, "_row"))
    left = names.agg(F.max("size")).first()[0] or 1
    width = left
    while True:
        single = F.ceil(F.col("size") / F.lit(1 << len(done))) <= 1
        done.append(names.where(single).select("_row", "size", "name"))
        if width <= 1:
            break
        side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
        pairs = names.where(~single).groupBy("_row", "size", F.floor(F.col("at") / 2).alias("at"))
        pairs = saved(pairs.agg(side(0).alias("a"), F.coalesce(side(1), F.lit(0)).alias("b")))
        known = saved(pairs.select("a", "b").distinct().withColumn("name", F.monotonically_increasing_id() + 1))
        names = saved(pairs.join(known, ["a", "b"]).select("_row", "size", "at", "name"))
        width = -(-width // 2)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row with its group of texts that are equal without white space.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space).  The row with the longest original text, then the smallest
    doc_id, is kept; null ids come last, of fully equal rows the first one read
    stays.  Null texts are empty, and empty texts equal each other.
    """
    bare = without_space("text")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("bare") / F.lit(BLOCK_BYTES))).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.substring(F.col("bare").cast("binary"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)),
    )
    rows = with_row_key(docs.select("doc_id", "text"))
    rows = rows.select("_row", "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), bare.alias("bare"))
    rows = stored(rows.select("_row", "doc_id", "chars", F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"), cut.alias("blocks")), "text-blocks")
    found = identities(rows.select("_row", F.posexplode("blocks").alias("at", "block")))
    known = saved(rows.drop("blocks").join(found, "_row"))
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "_row"))
    groups = known.groupBy("size", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = saved(groups.select("size", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best._row").alias("keep_row")))
    return known.join(groups, ["size", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, one row per document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
