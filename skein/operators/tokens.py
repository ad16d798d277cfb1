"""Token statistics and line-level reductions of the tweet feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token_document_counts(docs: DataFrame, group: list[str]) -> DataFrame:
    """Per (group..., token): occurrences n and documents n_docs.

    Each document adds its tokens once for ``n`` and its distinct tokens once
    for ``n_docs``, so one aggregation, combined on the map side, gives both.
    """
    def marked(tokens: Column, use: int, docs: int) -> Column:
        return F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(use).alias("use"), F.lit(docs).alias("doc")))

    both = F.concat(marked(F.col("tokens"), 1, 0), marked(F.array_distinct("tokens"), 0, 1))
    return docs.select(*group, F.inline(both)).groupBy(*group, "token").agg(F.sum("use").alias("n"), F.sum("doc").alias("n_docs"))


def key_duplicates(records: DataFrame) -> DataFrame:
    """Keys found on two or more lines of a collection, with their distinct texts."""
    per_text = records.groupBy("collection", "key", "text").agg(
        F.count(F.lit(1)).alias("c"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi")
    )
    return (
        per_text.groupBy("collection", "key")
        .agg(
            F.sum("c").alias("n_lines"),
            F.count(F.lit(1)).alias("n_texts"),
            F.min("lo").alias("first_line_id"),
            F.max("hi").alias("last_line_id"),
        )
        .where(F.col("n_lines") >= 2)
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct (collection, value): the copy with the smallest line_id."""
    return lines.groupBy("collection", "value").agg(
        F.min(F.struct("line_id", "arrived_at")).alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        F.col("_first.line_id").alias("line_id"),
        "collection",
        F.col("_first.arrived_at").alias("arrived_at"),
        "value",
        "copies",
    )

