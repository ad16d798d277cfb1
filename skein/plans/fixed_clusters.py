"""Looking at, judging and updating the clusters of the fixed word-vector models.

Tweets and pages are assigned to the centres of ``centers`` by their pooled word
vectors (see ``fixed_vectors``).  The jobs here show what the clusters hold, how
they change from day to day and how well they are separated, and move the
centres to the tweets received since they were trained.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.time import utc_date
from skein.operators import centres as C
from skein.operators import embeddings as E
from skein.operators import tokens as TK
from skein.plans import fixed_vectors as FV
from skein.session import fresh_dir
from skein.sources import lines as L
from skein.sources.versions import replace_tables


def documents(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Per model, all tweets or pages with a token: line_id, collection, key (tweet key or URL), text, tokens."""
    columns = ["line_id", "collection", "key", "text", "tokens"]
    tweets = L.tweet_docs(L.read_lines(spark, tables_dir, L.TWEETS))
    pages = L.page_docs(L.read_lines(spark, tables_dir, L.PAGES)).withColumnRenamed("url", "key")
    return {model: docs.where(F.size("tokens") > 0).select(*columns) for model, docs in ((FV.TWEET_MODEL, tweets), (FV.PAGE_MODEL, pages))}


def both_models(parts: dict[str, DataFrame]) -> DataFrame:
    """The rows of every model in one table, named in its first column ``model``."""
    rows = [df.select(F.lit(model).alias("model"), "*") for model, df in parts.items()]
    return rows[0].unionByName(rows[1])


def preview_assignments_fixed_job(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The first ``n`` assignments of every collection by line_id: a quick look after a run.

    The lines are chosen first, so only those shown are assigned.
    """
    order = Window.partitionBy("collection").orderBy("line_id")
    parts = {}
    for model, docs in documents(spark, tables_dir).items():
        first = docs.drop("text").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        shown = FV.model_assigner(spark, tables_dir, model)(first)
        parts[model] = shown.select("collection", "rank", "line_id", "key", "cluster")
    return both_models(parts)


def cluster_central_texts_fixed_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` different texts closest to each centre, from which a person can name the cluster.

    A text that several lines hold is shown once, as the line with the smallest
    line_id.  Distances that agree in nine decimals rank by line_id.
    """
    order = Window.partitionBy("cluster").orderBy(F.round("dist2", 9), "line_id")
    parts = {}
    for model, docs in documents(spark, tables_dir).items():
        assigned = FV.model_assigner(spark, tables_dir, model)(docs)
        first = assigned.groupBy("cluster", "text").agg(F.min(F.struct("line_id", "key", "dist2")).alias("line"))
        ranked = first.select("cluster", "text", "line.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        parts[model] = ranked.select("cluster", "rank", "line_id", "key", "text", "dist2")
    return both_models(parts)


def cluster_silhouette_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, cluster, n, silhouette: how well each cluster is separated from the others.

    Unlike the cost, the silhouette doesn't fall merely because there are more clusters.
    """
    parts, reader = {}, E.vector_reader(FV.word_table(spark, tables_dir))
    for model, docs in documents(spark, tables_dir).items():
        clusters, centres = E.centre_matrix(FV.centre_table(spark, tables_dir, model))
        scores = C.silhouettes(*reader(docs.select("tokens")), centres)
        number = F.element_at(F.array(*[F.lit(int(c)) for c in clusters]), F.col("at").cast("int") + 1)
        parts[model] = scores.select(number.alias("cluster"), "n", "silhouette")
    return both_models(parts)


def refit_tweet_centres(spark: SparkSession, tables_dir: str, out_dir: str, rounds: int = 10, tolerance: float = 1e-4) -> DataFrame:
    """Move the tweet centres to all tweets received and store them below ``out_dir``; cluster numbers stay.

    Columns: cluster, center, moved (distance from the given centre), n_before
    and n_after (tweets nearest to the given and to the new centre).  The stored
    table ``centres`` can be passed to any assignment; a rerun replaces it.
    """
    clusters, given = E.centre_matrix(FV.centre_table(spark, tables_dir, FV.TWEET_MODEL))
    tweets = FV.kept_tweets(spark, tables_dir, None)
    centres, before, after = C.refit_to_texts(tweets, FV.word_table(spark, tables_dir), given, rounds, tolerance)
    moved = np.linalg.norm(centres - given, axis=1)
    rows = zip(clusters.tolist(), centres.tolist(), moved.tolist(), before.tolist(), after.tolist())
    table = spark.createDataFrame([*rows], "cluster int, center array<double>, moved double, n_before long, n_after long")
    return spark.read.parquet(replace_tables(out_dir, {"centres": table.coalesce(1)})["centres"])


def refit_tweet_centres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refit_tweet_centres(spark, tables_dir, fresh_dir(spark, "tweet-centres"))


def theme_shares(assigned: DataFrame, clusters: list[int]) -> DataFrame:
    """collection, day, cluster, n, share, change of tweets with a ``day`` and a ``cluster``.

    Each day on which a collection has a tweet gets a row for every cluster.
    ``change`` compares with the calendar day before and is null where the
    collection has no tweet on that day.
    """
    keys = ["collection", "day"]
    counts = assigned.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy(*keys).agg(F.sum("n").alias("all"))
    grid = days.select("*", F.explode(F.array(*[F.lit(int(c)) for c in clusters])).alias("cluster"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    shares = grid.join(counts, [*keys, "cluster"], "left").select(*keys, "cluster", n.alias("n"), (n / F.col("all")).alias("share"))
    before = Window.partitionBy("collection", "cluster").orderBy("day")
    follows = F.date_add(F.lag("day").over(before), 1) == F.col("day")
    return shares.withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(before)))


def daily_theme_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each collection's daily tweets every cluster holds, and the change since the day before.

    Copies of a line count once, on the day the first one arrived.
    """
    lines = TK.first_copies(L.present(L.read_lines(spark, tables_dir, L.TWEETS)))
    tweets = L.tweet_docs(lines).select("collection", utc_date("arrived_at", spark).alias("day"), "tokens")
    centres = FV.centre_table(spark, tables_dir, FV.TWEET_MODEL)
    assigned = FV.model_assigner(spark, tables_dir, FV.TWEET_MODEL)(tweets)
    return theme_shares(assigned, E.centre_matrix(centres)[0].tolist())


# Reference SQL (DuckDB) of what the jobs above return, used by the tests.

FIRST_ASSIGNMENTS_SQL = f"""
SELECT model, collection, rank::INTEGER AS rank, line_id, key, cluster
FROM (SELECT *, row_number() OVER (PARTITION BY model, collection ORDER BY line_id) AS rank FROM {FV.ALL_ASSIGNED_SQL})
WHERE rank <= 4
"""

_KEPT_TEXTS = f"""(SELECT '{FV.TWEET_MODEL}' AS model, line_id, text FROM {FV.Q.tweet_records()}
  UNION ALL SELECT '{FV.PAGE_MODEL}', line_id, text FROM {FV.Q.page_records()})"""

CENTRAL_TEXTS_SQL = f"""
WITH a AS (SELECT * FROM {FV.ALL_ASSIGNED_SQL} JOIN {_KEPT_TEXTS} USING (model, line_id)),
f AS (SELECT model, cluster, text, min(line_id) AS line_id, arg_min(key, line_id) AS key, arg_min(dist2, line_id) AS dist2
      FROM a GROUP BY model, cluster, text),
r AS (SELECT *, row_number() OVER (PARTITION BY model, cluster ORDER BY round(dist2, 9), line_id) AS rank FROM f)
SELECT model, cluster, rank::INTEGER AS rank, line_id, key, text, dist2 FROM r WHERE rank <= 10
"""

_FIRST_LINES = "line_id IN (SELECT min(line_id) FROM tweet_lines GROUP BY collection, value)"

DAILY_THEMES_SQL = f"""
WITH a AS {FV.assign_sql(FV.unit_sql(FV.sums_sql(FV.kept_sql('tweets', 'key', _FIRST_LINES))), FV.TWEET_MODEL)},
t AS (SELECT a.collection, (l.arrived_at AT TIME ZONE 'UTC')::DATE AS day, a.cluster FROM a JOIN tweet_lines l USING (line_id)),
d AS (SELECT collection, day, count(*) AS total FROM t GROUP BY ALL),
g AS (SELECT d.*, c.cluster FROM d, centers c WHERE c.model = '{FV.TWEET_MODEL}'),
s AS (SELECT g.collection, g.day, g.cluster, count(t.cluster) AS n, count(t.cluster) / any_value(g.total) AS share
      FROM g LEFT JOIN t USING (collection, day, cluster) GROUP BY ALL)
SELECT s.*, s.share - p.share AS change
FROM s LEFT JOIN s p ON p.collection = s.collection AND p.cluster = s.cluster AND p.day + 1 = s.day
"""
