"""Raw line feeds and their positional parsers.

Three feeds land one text line per row (``line_id``, a group column,
``arrived_at``, ``value``):

* tweet lines, tab-separated: key, text, then optionally created time and
  language;
* crawl lines, tab-separated with at least 8 fields: page number, URL, host,
  HTTP status, content type, fetch time, title, text, optional links;
* user-post lines, comma-separated with no quoting: post id, text, posted
  time, user field, optional place.  A comma inside the text shifts the later
  fields; that shift is kept, as the feed has no quoting.

Filters are applied before any splitting, so Parquet scans only read the
columns and row groups they need.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.session import read_table

TWEETS = "tweet_lines"
POSTS = "post_lines"
PAGES = "page_lines"

PAGE_MIN_FIELDS = 8
POST_MIN_FIELDS = 4


def read_lines(spark: SparkSession, tables_dir: str, name: str, group: str | None = None) -> DataFrame:
    """Read a feed table, optionally only one collection (pushed to the scan)."""
    df = read_table(spark, tables_dir, name)
    if group is not None:
        gcol = "batch" if name == POSTS else "collection"
        df = df.where(F.col(gcol) == group)
    return df


def present(lines: DataFrame) -> DataFrame:
    """Lines whose value is neither null nor of zero length."""
    return lines.where(F.col("value").isNotNull() & (F.length("value") > 0))


# ---------------------------------------------------------------- tweets

def tweet_records(lines: DataFrame) -> DataFrame:
    """Well-formed tweet lines: present and containing a tab.

    Columns: line_id, collection, arrived_at, key, text, created_at, lang,
    n_fields.  Empty keys and empty texts stay; repeated lines stay.
    """
    f = T.split_fields("value", T.TAB)
    return (
        present(lines)
        .where(F.instr("value", T.TAB) > 0)
        .select("line_id", "collection", "arrived_at", f.alias("_f"))
        .select(
            "line_id",
            "collection",
            "arrived_at",
            T.field("_f", 0).alias("key"),
            T.field("_f", 1).alias("text"),
            T.utc_time_z(T.field("_f", 2)).alias("created_at"),
            T.field("_f", 3).alias("lang"),
            F.size("_f").alias("n_fields"),
        )
    )


def tweet_quarantine(lines: DataFrame) -> DataFrame:
    """Present tweet lines without a tab (a lone space included)."""
    return present(lines).where(F.instr("value", T.TAB) == 0).select("line_id", "collection", "value")


def tweet_docs(lines: DataFrame) -> DataFrame:
    """Tokenised well-formed tweets: line_id, collection, arrived_at, key, tokens."""
    return tweet_records(lines).select(
        "line_id", "collection", "arrived_at", "key", T.tokens("text").alias("tokens"), "text"
    )


# ---------------------------------------------------------------- pages

def page_records(lines: DataFrame) -> DataFrame:
    """Crawl lines with at least eight tab-separated fields.

    Columns: line_id, collection, arrived_at, url, host, status, fetched_at,
    title, text, links (null when absent), n_fields.  Later fields are ignored.
    """
    f = T.split_fields("value", T.TAB)
    return (
        present(lines)
        .select("line_id", "collection", "arrived_at", f.alias("_f"))
        .where(F.size("_f") >= PAGE_MIN_FIELDS)
        .select(
            "line_id",
            "collection",
            "arrived_at",
            T.field("_f", 1).alias("url"),
            T.field("_f", 2).alias("host"),
            T.digits_to_int(T.field("_f", 3)).alias("status"),
            T.utc_time_z(T.field("_f", 5)).alias("fetched_at"),
            T.field("_f", 6).alias("title"),
            T.field("_f", 7).alias("text"),
            T.field("_f", 8).alias("links"),
            F.size("_f").alias("n_fields"),
        )
    )


def page_short_lines(lines: DataFrame) -> DataFrame:
    """Present crawl lines with fewer than eight fields."""
    f = T.split_fields("value", T.TAB)
    return present(lines).where(F.size(f) < PAGE_MIN_FIELDS).select("line_id", "collection", "value")


def page_docs(lines: DataFrame) -> DataFrame:
    """Tokenised pages: line_id, collection, url, tokens, text."""
    return page_records(lines).select(
        "line_id", "collection", "arrived_at", "url", T.tokens("text").alias("tokens"), "text", "fetched_at"
    )


# ---------------------------------------------------------------- posts

def _post_fields(lines: DataFrame) -> DataFrame:
    return present(lines).select(
        "line_id", "batch", "arrived_at", "value", T.split_fields("value", T.COMMA).alias("_f")
    )


def _post_ok(f: str = "_f"):
    return (F.size(f) >= POST_MIN_FIELDS) & T.has_non_space(T.field(f, 3))


def post_records(lines: DataFrame) -> DataFrame:
    """Well-formed user posts: at least four fields and a non-blank user field.

    Columns: line_id, batch, arrived_at, post_id, text, posted_at, user,
    n_fields, tags (the '#'-tokens of the text field, in order).
    """
    return (
        _post_fields(lines)
        .where(_post_ok())
        .select(
            "line_id",
            "batch",
            "arrived_at",
            T.field("_f", 0).alias("post_id"),
            T.field("_f", 1).alias("text"),
            T.utc_time_naive(T.field("_f", 2)).alias("posted_at"),
            T.first_token(T.field("_f", 3)).alias("user"),
            F.size("_f").alias("n_fields"),
            T.hashtags(T.field("_f", 1)).alias("tags"),
        )
    )


def post_quarantine(lines: DataFrame) -> DataFrame:
    """Present post lines with fewer than four fields or a blank user field."""
    return _post_fields(lines).where(~_post_ok()).select("line_id", "batch", "value")


def post_tags_unchecked(lines: DataFrame) -> DataFrame:
    """Tags of every present post line, without checking the user field.

    Field 1 is the text between the first and second comma; a line without a
    comma has no field 1 and so no tags.
    """
    return _post_fields(lines).select("line_id", "batch", T.hashtags(T.field("_f", 1)).alias("tags"))


# ---------------------------------------------------------------- bad lines

def bad_line_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad line of the three feeds with the first reason that applies.

    Reasons, in order: null, empty, no_tab (tweets), few_fields (pages under
    8 tab fields, posts under 4 comma fields), blank_user (posts),
    empty_text (text field without a non-space character).
    """
    v = F.col("value")

    tf = T.split_fields(v, T.TAB)
    tweets = read_table(spark, tables_dir, TWEETS).select(
        F.lit(TWEETS).alias("source"),
        F.col("collection").alias("grp"),
        F.when(v.isNull(), "null")
        .when(F.length(v) == 0, "empty")
        .when(F.instr(v, T.TAB) == 0, "no_tab")
        .when(~T.has_non_space(T.field(tf, 1)), "empty_text")
        .alias("reason"),
    )

    pf = T.split_fields(v, T.TAB)
    pages = read_table(spark, tables_dir, PAGES).select(
        F.lit(PAGES).alias("source"),
        F.col("collection").alias("grp"),
        F.when(v.isNull(), "null")
        .when(F.length(v) == 0, "empty")
        .when(F.size(pf) < PAGE_MIN_FIELDS, "few_fields")
        .when(~T.has_non_space(T.field(pf, 7)), "empty_text")
        .alias("reason"),
    )

    cf = T.split_fields(v, T.COMMA)
    posts = read_table(spark, tables_dir, POSTS).select(
        F.lit(POSTS).alias("source"),
        F.col("batch").alias("grp"),
        F.when(v.isNull(), "null")
        .when(F.length(v) == 0, "empty")
        .when(F.size(cf) < POST_MIN_FIELDS, "few_fields")
        .when(~T.has_non_space(T.field(cf, 3)), "blank_user")
        .when(~T.has_non_space(T.field(cf, 1)), "empty_text")
        .alias("reason"),
    )
    return tweets.unionByName(pages).unionByName(posts).where(F.col("reason").isNotNull())


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path usable by a file stream source.

    A stream source reads a folder of files; a single table file is turned
    into a one-file glob so the same job can replay a landed table.
    """
    p = path.rstrip("/")
    if is_single_file(spark, p):
        return p[:-1] + "[" + p[-1] + "]"
    return p


def is_single_file(spark: SparkSession, path: str) -> bool:
    from skein.session import is_file

    return is_file(spark, path)


# ---------------------------------------------------------------- text files

def collection_path(base_dir: str, kind: str, collection: str) -> str:
    """Where a collection's raw text lines are kept under ``base_dir``.

    Tweets: ``input/tweets/<c>.txt``; crawled pages (markup removed):
    ``input/webpages/z<c>-clean``; user posts: ``input/posts/<c>``.
    """
    base = base_dir.rstrip("/")
    if kind == "tweets":
        return f"{base}/input/tweets/{collection}.txt"
    if kind == "pages":
        return f"{base}/input/webpages/z{collection}-clean"
    if kind == "posts":
        return f"{base}/input/posts/{collection}"
    raise ValueError(f"unknown kind {kind!r}")


def scan_collections(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """All collection files of a kind (see :func:`collection_path`) as feed rows, in one scan.

    A collection's name is taken from its path, and stays text: '007' keeps its zeros.
    """
    before, after = (re.escape(x) for x in collection_path("", kind, "*").split("*"))
    folder = collection_path(base_dir, kind, "").rsplit("/", 1)[0]
    rows = spark.read.option("recursiveFileLookup", True).text(folder)
    # In the encoded path a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(path, f"^.*{before}([^/]+?){after}(/[^/]*)?$", 1)
    return _feed_rows(rows, name, "collection")


def scan_lines(spark: SparkSession, path: str, group: str, group_col: str = "collection") -> DataFrame:
    """Raw text files as feed rows: line_id, <group_col>, arrived_at, value.

    Every line of every file is one row (empty lines included, as in the
    tables).  ``line_id`` is unique within the scan and increases with the
    position in the input; ``arrived_at`` is the file's modification time.
    """
    return _feed_rows(spark.read.text(path), F.lit(group), group_col)


def _feed_rows(raw: DataFrame, group: Column, group_col: str) -> DataFrame:
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        group.alias(group_col),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )
