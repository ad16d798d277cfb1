"""Hashtag, user and bag reports over the user-post and tweet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.operators import hashtags as H
from skein.plans.common import stable
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.sources import sinks as S
from skein.plans import sql_parts as Q


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.post_records(L.read_lines(spark, tables_dir, L.POSTS))


def extract_post_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select("line_id", "user", "tags")


def user_hashtag_bags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.user_bags(posts(spark, tables_dir)).select("user", "tags", "n_lines", "n_tags")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive occurrences of every tag in every present post line.

    Lines are not checked for a user field: every tag of field 1 counts.
    """
    tags = L.post_tags_unchecked(L.read_lines(spark, tables_dir, L.POSTS))
    return H.tag_counts(tags, [])


def hashtag_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Publish the tag-frequency table as 'hashtag<TAB>n' text, highest first."""
    out_dir = out_dir or fresh_dir(spark, "hashtag-counts")
    counts = stable(hashtag_counts(spark, tables_dir))
    S.write_tag_counts(counts, out_dir)
    return H.ordered_counts(counts), out_dir


def hashtag_count_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts, _ = hashtag_count_report(spark, tables_dir)
    return counts


def hashtag_counts_by_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS)).select("collection", T.hashtags("text").alias("tags"))
    return H.tag_counts(docs, ["collection"])


def hashtag_counts_folded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tags = L.post_tags_unchecked(L.read_lines(spark, tables_dir, L.POSTS))
    return H.folded_counts(tags)


def hashtag_user_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.user_reach(posts(spark, tables_dir))


def top_hashtags_per_user_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    counts = H.tag_counts(posts(spark, tables_dir), ["user"])
    return H.top_per_group(counts, ["user"], "hashtag", k).select("user", "rank", "hashtag", "n")


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = posts(spark, tables_dir)
    return H.user_activity(p, p.count())


# Reference SQL (DuckDB) of what the jobs above return, used by the tests.

_POST_TEXT = Q.field("value", "','", 1)

POST_HASHTAGS_SQL = f"""SELECT line_id, "user", tags FROM {Q.post_records()}"""

USER_BAGS_SQL = f"""
SELECT "user", list_sort(flatten(list(tags))) AS tags, count(*) AS n_lines, len(flatten(list(tags)))::BIGINT AS n_tags
FROM {Q.post_records()} GROUP BY "user"
"""

HASHTAG_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({Q.tags(_POST_TEXT)}) AS hashtag FROM post_lines WHERE value IS NOT NULL AND length(value) > 0)
SELECT hashtag, count(*) AS n FROM t GROUP BY hashtag ORDER BY n DESC, hashtag
"""

COLLECTION_HASHTAG_COUNTS_SQL = f"""
WITH t AS (SELECT collection, unnest({Q.tags('text')}) AS hashtag FROM {Q.tweet_records()})
SELECT collection, hashtag, count(*) AS n FROM t GROUP BY collection, hashtag
"""

FOLDED_HASHTAG_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({Q.tags(_POST_TEXT)}) AS tag FROM post_lines WHERE value IS NOT NULL AND length(value) > 0),
f AS (SELECT '#' || lower(regexp_replace(tag, '[^\\p{{L}}\\p{{Nd}}_]', '', 'g')) AS hashtag, tag FROM t)
SELECT hashtag, count(*) AS n, count(DISTINCT tag) AS n_forms FROM f WHERE hashtag <> '#' GROUP BY hashtag
"""

_USER_TAGS = f"""(SELECT "user", unnest(tags) AS hashtag FROM {Q.post_records()})"""

HASHTAG_REACH_SQL = f"""
WITH c AS (SELECT hashtag, "user", count(*) AS n FROM {_USER_TAGS} GROUP BY ALL)
SELECT hashtag, count(*) AS n_users, sum(n)::BIGINT AS n, arg_min("user", (-n, "user")) AS top_user,
       max(n) AS top_user_n
FROM c GROUP BY hashtag
"""

TOP_USER_HASHTAGS_SQL = f"""
WITH c AS (SELECT "user", hashtag, count(*) AS n FROM {_USER_TAGS} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY n DESC, hashtag) AS rank FROM c)
SELECT "user", rank::INTEGER AS rank, hashtag, n FROM r WHERE rank <= 5
"""

USER_ACTIVITY_SQL = f"""
WITH p AS {Q.post_records()}
SELECT "user", count(*) AS n_lines, sum(len(tags))::BIGINT AS n_tags,
       count(*) / (SELECT count(*) FROM p) AS share, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM p GROUP BY "user"
"""
