"""The table that a search page reads: current tweets and pages with the words that mark their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.plans import fixed_vectors as FV
from skein.plans import sql_parts as Q
from skein.plans.common import stable
from skein.plans.links import current_pages
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.sources.versions import replace_tables

LABEL_WORDS = 5


def cluster_labels(docs: DataFrame, n: int = LABEL_WORDS) -> DataFrame:
    """source, cluster, label: the up to ``n`` tokens that are most over-represented in each cluster.

    A token's lift is the share of the cluster's documents that hold it, less
    its share among all documents of the source; only tokens with a positive lift
    count.  Highest lift first, ties in code-point order.
    """
    keys = ["source", "cluster"]
    sizes = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    held = docs.select(*keys, F.explode(F.array_distinct("tokens")).alias("token")).groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))
    overall = held.groupBy("source", "token").agg(F.sum("n").alias("all"))
    lift = F.round(F.col("n") / F.col("size") - F.col("all") / F.col("total"), 9)
    rows = held.join(sizes, keys).join(totals, "source").join(overall, ["source", "token"]).select(*keys, "token", lift.alias("lift"))
    order = Window.partitionBy(*keys).orderBy(F.desc("lift"), "token")
    best = rows.where("lift > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    words = best.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("words"))
    none = F.array().cast("array<string>")
    return sizes.join(words, keys, "left").select(*keys, F.coalesce(F.col("words.token"), none).alias("label"))


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """source, collection, key, line_id, text of every tweet's last version and every page's latest fetch."""
    tweets = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS))
    tweets = tweets.groupBy("collection", "key").agg(F.max(F.struct("line_id", "text")).alias("last"))
    pages = current_pages(L.page_records(L.read_lines(spark, tables_dir, L.PAGES)), "collection", "line_id", "text")
    return tweets.select(F.lit("tweets").alias("source"), "collection", "key", "last.*").unionByName(
        pages.select(F.lit("pages").alias("source"), "collection", F.col("url").alias("key"), "line_id", "text")
    )


def rebuild_search_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the search table below ``out_dir``, replacing an earlier one only when it is whole.

    Columns: source, collection, key, line_id, text, cluster and label; the last
    two are null for texts without a token.
    """
    docs = stable(current_documents(spark, tables_dir).withColumn("tokens", T.tokens("text")))
    tweets = FV.model_assigner(spark, tables_dir, FV.TWEET_MODEL)(docs.where("source = 'tweets'"))
    pages = FV.model_assigner(spark, tables_dir, FV.PAGE_MODEL)(docs.where("source = 'pages'"))
    assigned = stable(tweets.unionByName(pages).drop("dist2"))
    rows = assigned.join(cluster_labels(assigned), ["source", "cluster"]).drop("tokens")
    empty = docs.where(F.size("tokens") == 0).drop("tokens")
    table = rows.unionByName(empty, allowMissingColumns=True).select("source", "collection", "key", "line_id", "text", "cluster", "label")
    return spark.read.parquet(replace_tables(out_dir, {"documents": table})["documents"])


def rebuild_search_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild_search_table(spark, tables_dir, fresh_dir(spark, "search-table"))


# Reference SQL (DuckDB) of what the job above returns, used by the tests.

_DOCUMENTS = f"""(SELECT 'tweets' AS source, collection, key, max(line_id) AS line_id, arg_max(text, line_id) AS text
  FROM {Q.tweet_records()} GROUP BY collection, key
  UNION ALL SELECT 'pages', arg_max(collection, o), url, arg_max(line_id, o), arg_max(text, o)
  FROM (SELECT *, (fetched_at IS NOT NULL, fetched_at, line_id) AS o FROM {Q.page_records()}) GROUP BY url)"""

SEARCH_TABLE_SQL = f"""
WITH d AS {_DOCUMENTS},
a AS (SELECT d.*, x.cluster FROM d LEFT JOIN {FV.ALL_ASSIGNED_SQL} x ON x.line_id = d.line_id AND starts_with(x.model, d.source)),
k AS (SELECT source, cluster, count(*) AS size FROM a WHERE cluster IS NOT NULL GROUP BY ALL),
n AS (SELECT source, sum(size) AS total FROM k GROUP BY source),
t AS (SELECT source, cluster, unnest(list_distinct({Q.tokens('text')})) AS token FROM a WHERE cluster IS NOT NULL),
c AS (SELECT source, cluster, token, count(*) AS n FROM t GROUP BY ALL),
o AS (SELECT source, token, sum(n) AS everywhere FROM c GROUP BY ALL),
f AS (SELECT c.source, c.cluster, c.token, round(c.n / k.size - o.everywhere / n.total, 9) AS lift
      FROM c JOIN k USING (source, cluster) JOIN n USING (source) JOIN o USING (source, token)),
r AS (SELECT *, row_number() OVER (PARTITION BY source, cluster ORDER BY lift DESC, token) AS rank FROM f WHERE lift > 0),
l AS (SELECT source, cluster, list(token ORDER BY rank) AS label FROM r WHERE rank <= 5 GROUP BY ALL)
SELECT a.source, a.collection, a.key, a.line_id, a.text, a.cluster, CASE WHEN a.cluster IS NOT NULL THEN coalesce(l.label, []) END AS label
FROM a LEFT JOIN l USING (source, cluster)
"""
