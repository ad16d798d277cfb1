"""Feed jobs: parsing, quarantining, de-duplicating and keyed merges of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.operators import tokens as TK
from skein.operators.kmeans import preview
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.sources.versions import replace_tables
from skein.plans import sql_parts as Q

TWEET_COLUMNS = ["line_id", "collection", "key", "text", "created_at", "lang", "n_fields"]
PAGE_COLUMNS = ["line_id", "collection", "url", "host", "status", "fetched_at", "title", "text", "n_fields"]
POST_COLUMNS = ["line_id", "batch", "post_id", "text", "posted_at", "user", "n_fields"]


def parse_tweets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write well-formed tweets (``rows``, partitioned by collection) and quarantined lines; return the paths.

    A rerun into the same ``out_dir`` replaces the tables, also after a stop
    (see ``sources.versions``).
    """
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    tables = {"rows": L.tweet_records(raw).select(*TWEET_COLUMNS), "quarantine": L.tweet_quarantine(raw)}
    return replace_tables(out_dir or fresh_dir(spark, "tweets"), tables, {"rows": ["collection"]})


def parse_tweet_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = parse_tweets(spark, tables_dir)
    kinds = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS)).select(*TWEET_COLUMNS).schema
    return spark.read.schema(kinds).parquet(paths["rows"]).select(*TWEET_COLUMNS)


def preview_tweets_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` well-formed tweets by line_id: a look at the feed that gives the same rows each time."""
    records = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS))
    return preview(records.select(*TWEET_COLUMNS), n, ["line_id"])


def parse_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write crawl lines with 8+ fields (``rows``, by collection) and counts of short lines; a rerun replaces them."""
    raw = L.read_lines(spark, tables_dir, L.PAGES)
    short = L.page_short_lines(raw).groupBy("collection").agg(F.count(F.lit(1)).alias("short_lines"))
    tables = {"rows": L.page_records(raw).select(*PAGE_COLUMNS), "short_lines": short}
    return replace_tables(out_dir or fresh_dir(spark, "pages"), tables, {"rows": ["collection"]})


def parse_page_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = parse_pages(spark, tables_dir)
    kinds = L.page_records(L.read_lines(spark, tables_dir, L.PAGES)).select(*PAGE_COLUMNS).schema
    return spark.read.schema(kinds).parquet(paths["rows"]).select(*PAGE_COLUMNS)


def parse_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write well-formed posts (``rows``, by batch) and quarantined lines; a rerun replaces them."""
    raw = L.read_lines(spark, tables_dir, L.POSTS)
    tables = {"rows": L.post_records(raw).select(*POST_COLUMNS), "quarantine": L.post_quarantine(raw)}
    return replace_tables(out_dir or fresh_dir(spark, "posts"), tables, {"rows": ["batch"]})


def parse_post_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = parse_posts(spark, tables_dir)
    kinds = L.post_records(L.read_lines(spark, tables_dir, L.POSTS)).select(*POST_COLUMNS).schema
    return spark.read.schema(kinds).parquet(paths["rows"]).select(*POST_COLUMNS)


def malformed_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines per (source, collection or batch, reason)."""
    return L.bad_line_reasons(spark, tables_dir).groupBy("source", "grp", "reason").agg(F.count(F.lit(1)).alias("n"))


def tokenize_tweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    return L.tweet_docs(raw).select("line_id", "collection", "key", "tokens")


def training_corpus_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    return L.tweet_records(raw).select("line_id", "collection", T.corpus_words("text").alias("words"))


def tweet_key_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    return TK.key_duplicates(L.tweet_records(raw))


def dedup_redelivered_tweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    return TK.first_copies(L.present(raw))


def token_document_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = L.read_lines(spark, tables_dir, L.TWEETS)
    return TK.token_document_counts(L.tweet_docs(raw), ["collection"])


# Reference SQL (DuckDB) of what the jobs above return, used by the tests.

PARSED_TWEETS_SQL = f"""
SELECT line_id, collection, key, text, created_at, lang, n_fields FROM {Q.tweet_records()}
"""

FIRST_TWEETS_SQL = PARSED_TWEETS_SQL + "ORDER BY line_id LIMIT 20"

PARSED_PAGES_SQL = f"""
SELECT line_id, collection, url, host, status, fetched_at, title, text, n_fields FROM {Q.page_records()}
"""

PARSED_POSTS_SQL = f"""
SELECT line_id, batch, post_id, text, posted_at, "user", n_fields FROM {Q.post_records()}
"""

_TF = Q.TAB
BAD_LINES_SQL = f"""
WITH r AS (
  SELECT 'tweet_lines' AS source, collection AS grp, CASE
    WHEN value IS NULL THEN 'null' WHEN length(value) = 0 THEN 'empty'
    WHEN strpos(value, {_TF}) = 0 THEN 'no_tab'
    WHEN NOT {Q.has_non_space(Q.field('value', _TF, 1))} THEN 'empty_text' END AS reason
  FROM tweet_lines
  UNION ALL
  SELECT 'page_lines', collection, CASE
    WHEN value IS NULL THEN 'null' WHEN length(value) = 0 THEN 'empty'
    WHEN {Q.n_fields('value', _TF)} < 8 THEN 'few_fields'
    WHEN NOT {Q.has_non_space(Q.field('value', _TF, 7))} THEN 'empty_text' END
  FROM page_lines
  UNION ALL
  SELECT 'post_lines', batch, CASE
    WHEN value IS NULL THEN 'null' WHEN length(value) = 0 THEN 'empty'
    WHEN {Q.n_fields('value', "','")} < 4 THEN 'few_fields'
    WHEN NOT {Q.has_non_space(Q.field('value', "','", 3))} THEN 'blank_user'
    WHEN NOT {Q.has_non_space(Q.field('value', "','", 1))} THEN 'empty_text' END
  FROM post_lines)
SELECT source, grp, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

TOKENIZED_TWEETS_SQL = f"""
SELECT line_id, collection, key, {Q.tokens('text')} AS tokens FROM {Q.tweet_records()}
"""

TRAINING_WORDS_SQL = f"""
SELECT line_id, collection, {Q.corpus_words('text')} AS words FROM {Q.tweet_records()}
"""

KEY_DUPLICATES_SQL = f"""
SELECT collection, key, count(*) AS n_lines, count(DISTINCT text) AS n_texts,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM {Q.tweet_records()} GROUP BY collection, key HAVING count(*) >= 2
"""

FIRST_COPIES_SQL = """
SELECT arg_min(line_id, line_id) AS line_id, collection, arg_min(arrived_at, line_id) AS arrived_at, value,
       count(*) AS copies
FROM tweet_lines WHERE value IS NOT NULL AND length(value) > 0 GROUP BY collection, value
"""

TOKEN_DOCUMENT_COUNTS_SQL = f"""
WITH t AS (SELECT collection, line_id, unnest({Q.tokens('text')}) AS token FROM {Q.tweet_records()})
SELECT collection, token, count(*) AS n, count(DISTINCT line_id) AS n_docs FROM t GROUP BY collection, token
"""

LATEST_PAGES_SQL = f"""
SELECT url, arg_max(line_id, (fetched_at IS NOT NULL, fetched_at, line_id)) AS line_id,
       max(fetched_at) AS fetched_at,
       arg_max(text, (fetched_at IS NOT NULL, fetched_at, line_id)) AS text, count(*) AS n_fetches
FROM {Q.page_records()} GROUP BY url
"""

LATEST_TWEETS_SQL = f"""
SELECT collection, key, arg_max(text, line_id) AS text, max(line_id) AS line_id, count(*) AS n_versions
FROM {Q.tweet_records()} GROUP BY collection, key
"""
