"""Hashtags that go together: in the same posts, and among the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.operators.pairs import together
from skein.plans import sql_parts as Q
from skein.plans.hashtag_reports import posts


def hashtag_pairs_in_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tag_a, tag_b, n_posts, jaccard of every pair of tags that some post holds together.

    ``jaccard`` is the share of posts with both tags among those with at least
    one of them.  Repeats of a tag within a post count once.
    """
    pairs = together(posts(spark, tables_dir), "tags")
    either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return pairs.select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), F.col("n_both").alias("n_posts"), (F.col("n_both") / either).alias("jaccard"))


def suggestions(tags: DataFrame, n: int = 5) -> DataFrame:
    """user, rank, hashtag, score: tags that a user lacks but that go with the user's own among other users.

    ``tags`` has one row per user and tag.  Two tags are as close as the number
    of users with both, divided by the root of the product of their users; a
    tag's score is its summed closeness to the user's tags.  Users with the same
    tags get the same suggestions, so these are found once per set of tags.
    """
    users = tags.groupBy("user").agg(F.array_sort(F.collect_set("hashtag")).alias("own"))
    pairs = together(users, "own").select("a", "b", (F.col("n_both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("close"))
    close = pairs.select("a", "b", "close").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "close"))
    sets = users.select("own").distinct()
    near = sets.select("own", F.explode("own").alias("a")).join(close, "a").where(~F.array_contains("own", F.col("b")))
    score = near.groupBy("own", F.col("b").alias("hashtag")).agg(F.sum("close").alias("score"))
    order = Window.partitionBy("own").orderBy(F.desc(F.round("score", 9)), "hashtag")
    best = score.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= n) & (F.round("score", 9) > 0))
    return users.join(best, "own").select("user", "rank", "hashtag", "score")


def suggest_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five tags for each user, with spelling variants of a tag taken as one."""
    tags = posts(spark, tables_dir).select("user", F.explode("tags").alias("tag"))
    folded = tags.select("user", "tag").distinct().select("user", T.fold_hashtag("tag").alias("hashtag"))
    return suggestions(folded.where("hashtag != '#'").distinct())


# Reference SQL (DuckDB) of what the jobs above return, used by the tests.

HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT line_id, unnest(tags) AS tag FROM {Q.post_records()}),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts FROM t a JOIN t b ON a.line_id = b.line_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_posts, n_posts / (x.n + y.n - n_posts) AS jaccard
FROM p JOIN n x ON x.tag = tag_a JOIN n y ON y.tag = tag_b
"""

HASHTAG_SUGGESTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT "user", '#' || lower(regexp_replace(tag, '[^\\p{{L}}\\p{{Nd}}_]', '', 'g')) AS tag
           FROM (SELECT "user", unnest(tags) AS tag FROM {Q.post_records()})),
k AS (SELECT * FROM t WHERE tag <> '#'),
n AS (SELECT tag, count(*) AS n FROM k GROUP BY tag),
c AS (SELECT a.tag AS a, b.tag AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS close
      FROM k a JOIN k b ON a."user" = b."user" AND a.tag <> b.tag JOIN n x ON x.tag = a.tag JOIN n y ON y.tag = b.tag GROUP BY ALL),
s AS (SELECT k."user", c.b AS hashtag, sum(c.close) AS score FROM k JOIN c ON c.a = k.tag
      WHERE NOT EXISTS (SELECT 1 FROM k o WHERE o."user" = k."user" AND o.tag = c.b) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY round(score, 9) DESC, hashtag) AS rank FROM s)
SELECT "user", rank::INTEGER AS rank, hashtag, score FROM r WHERE rank <= 5 AND round(score, 9) > 0
"""
