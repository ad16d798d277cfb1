"""Hashtag and user aggregates over parsed posts or tweets.

Tags are exploded before any grouping, so shuffles carry single tags (and
partial counts) rather than whole texts, and a very active user or a very
common tag is pre-aggregated on the map side before it meets one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import text as T


def tag_rows(df: DataFrame, keys: list[str], tags_col: str = "tags") -> DataFrame:
    """One row per tag occurrence: keys..., hashtag."""
    return df.select(*keys, F.explode(tags_col).alias("hashtag"))


def tag_counts(df: DataFrame, keys: list[str], tags_col: str = "tags") -> DataFrame:
    """Occurrences per (keys..., hashtag)."""
    return tag_rows(df, keys, tags_col).groupBy(*keys, "hashtag").agg(F.count(F.lit(1)).alias("n"))


def ordered_counts(counts: DataFrame) -> DataFrame:
    """Highest count first, ties by hashtag in code-point order."""
    return counts.orderBy(F.desc("n"), F.asc("hashtag"))


def user_bags(posts: DataFrame) -> DataFrame:
    """user, tags (all tags of all lines, repeats kept, sorted), n_lines, n_tags.

    Users whose lines carry no tag get an empty list.  Each user's bag is
    one row, so its size follows that user's number of tags.
    """
    return (
        posts.groupBy("user")
        .agg(
            F.sort_array(F.flatten(F.collect_list("tags"))).alias("tags"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .withColumn("n_tags", F.size("tags").cast("long"))
    )


def folded_counts(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Counts of case- and punctuation-folded tags with their number of spellings."""
    rows = tag_rows(df, [], tags_col).select(T.fold_hashtag("hashtag").alias("folded"), "hashtag")
    per_form = rows.where(F.col("folded") != "#").groupBy("folded", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return per_form.groupBy(F.col("folded").alias("hashtag")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_forms")
    )


def user_reach(posts: DataFrame) -> DataFrame:
    """Per tag: distinct users, occurrences, and the user posting it most.

    Ties for the top user go to the smallest user name.
    """
    per_user = tag_counts(posts, ["user"])
    return per_user.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").alias("n"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("user"))).alias("_top"),
    ).select(
        "hashtag",
        "n_users",
        "n",
        F.col("_top.user").alias("top_user"),
        (-F.col("_top.neg_n")).alias("top_user_n"),
    )


def top_per_group(counts: DataFrame, group: list[str], item: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The k largest ``n`` per group, ties by ``item`` ascending, ranks 1..k without gaps.

    A filtered row_number lets Spark keep only k rows per group on the map
    side before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("n"), F.asc(item))
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def user_activity(posts: DataFrame, total_lines: int) -> DataFrame:
    return posts.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("tags")).cast("long").alias("n_tags"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    ).select(
        "user",
        "n_lines",
        "n_tags",
        (F.col("n_lines") / F.lit(float(max(total_lines, 1)))).alias("share"),
        "first_seen",
        "last_seen",
    )
