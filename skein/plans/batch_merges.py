"""Keyed tables kept current while batches of lines arrive.

The table's folder holds each batch reduced to one row per key, with the
number of lines that the batch had then.  A run reduces only batches that are
new or have gained lines, in one job, and the table is the combination of the
latest state of every batch.  So late lines, batches out of order and stopped
runs all end in the same table as one computation over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.time import utc_date
from skein.plans import sql_parts as Q
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.streaming.tables import BatchLog


def merge_batches(records: DataFrame, table_dir: str, keys: list[str], winner: list[str]) -> DataFrame:
    """keys, best, n, first_batch and last_batch over all lines of ``records`` (with a column ``batch``).

    ``best`` is the largest struct of the ``winner`` columns and ``n`` the
    number of rows of a key.
    """
    log = BatchLog(records.sparkSession, table_dir)
    best = F.max(F.struct(*winner)).alias("best")
    sizes = records.groupBy("batch").agg(F.count(F.lit(1)).alias("lines"))
    reduce = lambda rows: rows.groupBy("batch", *keys).agg(best, F.count(F.lit(1)).alias("n")).join(sizes, "batch")
    schema = reduce(records).schema
    latest = lambda: log.read(schema).groupBy("batch").agg(F.max("lines").alias("lines"))
    todo = [r["batch"] for r in sizes.join(latest(), ["batch", "lines"], "left_anti").collect()]
    if todo:
        log.write(reduce(records.where(F.col("batch").isin(todo))), len(log.committed()))
    return log.read(schema).join(latest(), ["batch", "lines"]).groupBy(*keys).agg(
        F.max("best").alias("best"), F.sum("n").alias("n"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")
    )


def merge_user_bags(posts: DataFrame, table_dir: str) -> DataFrame:
    """Each user's tags, line count, first and last batch; tags are counted per user and listed only at the end."""
    tags = F.concat(F.array(F.lit(None).cast("string")), "tags")
    counts = merge_batches(posts.select("batch", "user", F.explode(tags).alias("tag")), table_dir, ["user", "tag"], ["tag"])
    listed = F.flatten(F.collect_list(F.when(F.col("tag").isNotNull(), F.array_repeat("tag", F.col("n").cast("int")))))
    return counts.groupBy("user").agg(
        F.sort_array(listed).alias("tags"),
        F.sum(F.when(F.col("tag").isNull(), F.col("n"))).alias("n_lines"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


def upsert_user_bags(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Bring the bag table at ``table_dir`` up to date with all post batches."""
    return merge_user_bags(L.post_records(L.read_lines(spark, tables_dir, L.POSTS)), table_dir)


def upsert_user_bags_by_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_user_bags(spark, tables_dir, fresh_dir(spark, "user-bags"))


def arrival_day(spark: SparkSession):
    return F.date_format(utc_date("arrived_at", spark), "yyyy-MM-dd")


def latest_page_per_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current page per URL: the latest fetch wins, then the larger line_id; merged by arrival day."""
    pages = L.page_records(L.read_lines(spark, tables_dir, L.PAGES)).withColumn("batch", arrival_day(spark))
    found = merge_batches(pages, fresh_dir(spark, "page-table"), ["url"], ["fetched_at", "line_id", "text"])
    return found.select("url", "best.line_id", "best.fetched_at", "best.text", F.col("n").alias("n_fetches"))


def upsert_tweet_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tweet per (collection, key): the last line_id wins; merged by arrival day."""
    tweets = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS)).withColumn("batch", arrival_day(spark))
    found = merge_batches(tweets, fresh_dir(spark, "tweet-table"), ["collection", "key"], ["line_id", "text"])
    return found.select("collection", "key", "best.text", "best.line_id", F.col("n").alias("n_versions"))


# Reference SQL (DuckDB): the merged table equals one computation over all lines.

USER_BAGS_BY_BATCH_SQL = f"""
SELECT "user", list_sort(flatten(list(tags))) AS tags, count(*) AS n_lines,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM {Q.post_records()} GROUP BY "user"
"""
