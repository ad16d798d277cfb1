"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import saved


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node it sees, until nothing moves.  The number of rounds grows
    with the logarithm of the size of a component; no node's neighbours are
    ever gathered in one place.
    """
    links = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("v"), F.col("u")))
        least = saved(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large)
        least = saved(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select("v").distinct().select("v", F.col("v").alias("component")))
