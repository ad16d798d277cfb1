"""Tweet and page collections as text files, one file or folder per collection.

Feeds often arrive as plain files: ``input/tweets/<collection>.txt`` and
``input/webpages/z<collection>-clean``, one line per tweet or page.  All files of
a kind are read in one scan, and each line's collection is taken from its path.
The rows are those of the feed tables, so every parser and clustering job takes
them.  The tables can be written as such files too, to hand them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans import sql_parts as Q
from skein.plans.common import DEFAULT_TWEET_COLLECTION
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.sources.sinks import write_collections
from skein.sources.versions import replace_tables


def export_collections(spark: SparkSession, tables_dir: str, base_dir: str) -> None:
    """Write every tweet and page collection as text below ``base_dir``; existing files are refused."""
    write_collections(L.read_lines(spark, tables_dir, L.TWEETS), base_dir, "tweets")
    write_collections(L.read_lines(spark, tables_dir, L.PAGES), base_dir, "pages")


def collection_texts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(texts, quarantine) of all collection files below ``base_dir``.

    texts: source ('tweets' or 'webpages'), collection, key (tweet key or URL)
    and text of every well-formed line; repeated lines stay.  quarantine: tweet
    lines without a tab.
    """
    tweets, pages = L.scan_collections(spark, base_dir, "tweets"), L.scan_collections(spark, base_dir, "pages")
    texts = L.tweet_records(tweets).select(F.lit("tweets").alias("source"), "collection", "key", "text").unionByName(
        L.page_records(pages).select(F.lit("webpages").alias("source"), "collection", F.col("url").alias("key"), "text")
    )
    return texts, L.tweet_quarantine(tweets)


def collections_through_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand all collections on as text files and read them back as keyed texts."""
    base = fresh_dir(spark, "text-files")
    export_collections(spark, tables_dir, base)
    texts, quarantine = collection_texts(spark, base)
    replace_tables(base + "/quarantine", {"tweets": quarantine})
    return texts


def tweets_through_files_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    """collection, key, text, created_at, lang, n_fields of one tweet collection handed on as a text file."""
    base = fresh_dir(spark, "text-files")
    write_collections(L.read_lines(spark, tables_dir, L.TWEETS, collection), base, "tweets")
    rows = L.scan_lines(spark, L.collection_path(base, "tweets", collection), collection)
    return L.tweet_records(rows).select("collection", "key", "text", "created_at", "lang", "n_fields")


# Reference SQL (DuckDB): the files hold each value's lines; one that contains line ends gives several.

def _lines(table: str) -> str:
    return f"(SELECT collection, unnest(regexp_split_to_array(value, '\\r\\n|\\r|\\n')) AS value FROM {table} WHERE value IS NOT NULL)"


COLLECTION_TEXTS_SQL = f"""
SELECT 'tweets' AS source, collection, {Q.field('value', Q.TAB, 0)} AS key, {Q.field('value', Q.TAB, 1)} AS text
FROM {_lines('tweet_lines')} WHERE {Q.n_fields('value', Q.TAB)} >= 2
UNION ALL
SELECT 'webpages', collection, {Q.field('value', Q.TAB, 1)}, {Q.field('value', Q.TAB, 7)}
FROM {_lines('page_lines')} WHERE {Q.n_fields('value', Q.TAB)} >= 8
"""
