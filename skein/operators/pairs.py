"""How often items occur together in sets, such as the tags of a post or of a user.

A set with thousands of items has millions of pairs.  Its sorted items are cut
into blocks of ``BLOCK_ITEMS``, and each pair of blocks is a row of its own, so
the pairs of one large set are spread over many tasks.  Equal rows are counted
before they are expanded, which saves most of the work where few sets are common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 200


def block_pairs(items: str, block: int = BLOCK_ITEMS) -> Column:
    """Array of (low, high): each block of a sorted array of different items with itself and every later one."""
    count = F.ceil(F.size(items) / F.lit(block)).cast("int")
    part = lambda i: F.slice(items, i * block + 1, block)
    steps = lambda first: F.when(first < count, F.sequence(first, count - 1)).otherwise(F.array().cast("array<int>"))
    # Each low block once, with the numbers of the high ones.
    return F.flatten(
        F.transform(
            steps(F.lit(0)),
            lambda i: F.transform(steps(i), lambda j: F.struct(part(i).alias("low"), part(j).alias("high"), (i == j).alias("same"))),
        )
    )


def counted_blocks(sets: DataFrame, items: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """low, high, same, times: the pairs of blocks of all sets and how many sets have each."""
    distinct = sets.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("_items"))
    pairs = distinct.where(F.size("_items") > 0).select(F.explode(block_pairs("_items", block)).alias("_p"))
    return pairs.groupBy("_p.low", "_p.high", "_p.same").agg(F.count(F.lit(1)).alias("times"))


def item_counts(blocks: DataFrame) -> DataFrame:
    """item, n: in how many sets each item is."""
    return blocks.where("same").select(F.explode("low").alias("item"), "times").groupBy("item").agg(F.sum("times").alias("n"))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """a, b, n_both: in how many sets both items are, for every pair that shares one; a sorts before b."""
    rows = blocks.where(~F.col("same") | (F.size("low") > 1)).select(F.explode("low").alias("a"), "high", "times")
    rows = rows.select("a", F.explode("high").alias("b"), "times").where("a < b")
    return rows.groupBy("a", "b").agg(F.sum("times").alias("n_both"))


def together(sets: DataFrame, items: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """a, b, n_both, n_a, n_b of every pair of items that are in one set together.

    ``items`` is an array column; repeats within a set count once, nulls never.
    """
    blocks = counted_blocks(sets, items, block)
    single = item_counts(blocks)
    return (
        pair_counts(blocks)
        .join(single.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
        .join(single.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b")
        .select("a", "b", "n_both", "n_a", "n_b")
    )
