"""Jobs over a given word-vector table and fixed cluster centres.

The word table ``word_vectors`` (word, vector) and the centre table
``centers`` (model, cluster, center) are models trained elsewhere; with them
fixed, pooling, assignment, sizes and costs are exact and repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import embeddings as E
from skein.operators import kmeans as KM
from skein.plans.common import DEFAULT_PAGE_COLLECTION, DEFAULT_TWEET_COLLECTION, stable
from skein.session import fresh_dir, read_table
from skein.sources import lines as L
from skein.sources import sinks as S
from skein.plans import sql_parts as Q
from skein.plans.common import DEFAULT_PAGE_COLLECTION as _PC, DEFAULT_TWEET_COLLECTION as _TC

TWEET_MODEL = "tweets_w2v"
PAGE_MODEL = "pages_w2v"


def word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_vectors")


def centre_table(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    return read_table(spark, tables_dir, "centers").where(F.col("model") == model).select("cluster", "center")


def kept_tweets(spark: SparkSession, tables_dir: str, collection: str | None) -> DataFrame:
    """Well-formed tweets with at least one token: line_id, collection, key, tokens."""
    docs = L.tweet_docs(L.read_lines(spark, tables_dir, L.TWEETS, collection))
    return docs.where(F.size("tokens") > 0).select("line_id", "collection", "key", "tokens")


def kept_pages(spark: SparkSession, tables_dir: str, collection: str | None) -> DataFrame:
    docs = L.page_docs(L.read_lines(spark, tables_dir, L.PAGES, collection))
    return docs.where(F.size("tokens") > 0).select("line_id", "collection", "url", "tokens")


def token_vectors_fixed_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    docs = kept_tweets(spark, tables_dir, collection).select("line_id", "tokens")
    return E.token_vectors(docs, word_table(spark, tables_dir), ["line_id"])


def summed_tweet_vectors_fixed_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    """Summed token vectors divided by the vector dimension (not the token count)."""
    docs = kept_tweets(spark, tables_dir, collection).select("line_id", "key", "tokens")
    s = E.summed_vectors(docs, word_table(spark, tables_dir))
    dim = F.size("sum")
    return s.select("line_id", "key", "n_tokens", "n_known", F.transform("sum", lambda x: x / dim).alias("scaled"))


def pooled_tweets(spark: SparkSession, tables_dir: str, collection: str | None) -> DataFrame:
    docs = kept_tweets(spark, tables_dir, collection)
    return E.pooled_vectors(docs, word_table(spark, tables_dir))


def pooled_tweet_vectors_fixed_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    return pooled_tweets(spark, tables_dir, collection).select("line_id", "key", "vector")


def model_assigner(spark: SparkSession, tables_dir: str, model: str) -> Callable[[DataFrame], DataFrame]:
    """Assignment of documents to the fixed centres of ``model``: adds cluster and dist2."""
    return E.assigner(word_table(spark, tables_dir), centre_table(spark, tables_dir, model))


def assigned_tweets(spark: SparkSession, tables_dir: str, collection: str | None) -> DataFrame:
    return model_assigner(spark, tables_dir, TWEET_MODEL)(kept_tweets(spark, tables_dir, collection))


def assigned_pages(spark: SparkSession, tables_dir: str, collection: str | None) -> DataFrame:
    return model_assigner(spark, tables_dir, PAGE_MODEL)(kept_pages(spark, tables_dir, collection))


def assign_tweets_fixed_centres_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    return assigned_tweets(spark, tables_dir, collection).select("line_id", "key", "cluster", "dist2")


def assign_pages_fixed_centres_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_PAGE_COLLECTION) -> DataFrame:
    return assigned_pages(spark, tables_dir, collection).select("line_id", "url", "cluster", "dist2")


def all_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, collection, line_id, cluster, dist2 for every kept tweet and page."""
    t = assigned_tweets(spark, tables_dir, None).select(F.lit(TWEET_MODEL).alias("model"), "collection", "line_id", "cluster", "dist2")
    p = assigned_pages(spark, tables_dir, None).select(F.lit(PAGE_MODEL).alias("model"), "collection", "line_id", "cluster", "dist2")
    return t.unionByName(p)


def cluster_sizes_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return KM.sizes(all_assignments(spark, tables_dir), by=["model", "collection"])


def kmeans_cost_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_assignments(spark, tables_dir).groupBy("model", "collection").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("wssse"), F.max("dist2").alias("worst")
    )


def write_fixed_assignments(spark: SparkSession, tables_dir: str, collection: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Write '(key,cluster)' lines for a collection to a new folder named for it."""
    out_dir = out_dir or fresh_dir(spark, "assignments") + "/" + collection
    assigned = assigned_tweets(spark, tables_dir, collection).select("line_id", "key", "cluster")
    assigned = stable(assigned)
    S.write_assignments(assigned, out_dir)
    return assigned, out_dir


def write_assignments_fixed_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    """line_id, line: the lines as read back from the folder that they were written to.

    Every distinct line must occur there exactly as often as among the assigned
    rows; identical lines (a repeated key in the same cluster) are
    interchangeable, so each takes the line_id of one of its rows.  Counting per distinct line is combined on the map side,
    so a very common line never gathers in one task.
    """
    assigned, path = write_fixed_assignments(spark, tables_dir, collection)
    mine = assigned.select("line_id", F.format_string("(%s,%d)", "key", "cluster").alias("line"))
    back = S.read_assignments(spark, path).groupBy("line").agg(F.count(F.lit(1)).alias("_b"))
    ours = mine.groupBy("line").agg(F.count(F.lit(1)).alias("_m"))
    mismatch = back.join(ours, "line", "full_outer").where(
        F.coalesce("_b", F.lit(0)) != F.coalesce("_m", F.lit(0))
    ).limit(1).count()
    if mismatch:
        raise RuntimeError(f"assignment lines in {path} differ from the assigned rows")
    return mine.join(back, "line").select("line_id", "line")


def similar_words_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.most_similar(word_table(spark, tables_dir), 5)


def cluster_top_tokens_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned = assigned_tweets(spark, tables_dir, None)
    return E.top_tokens_per_cluster(assigned, 10)


def fit_centres(points: DataFrame, k: int, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Train k-means on ``vector`` arrays; one row per centre with size and cost."""
    pts = stable(points.select("line_id", array_to_vector("vector").alias("features")))
    model = KM.fit(pts, k, max_iter, seed, order="line_id")
    centres = KM.centres_table(points.sparkSession, model)
    assigned = KM.assign(model, pts)
    costs = KM.summary_costs(assigned, centres)
    return centres.join(costs, "cluster", "left").select(
        "cluster",
        vector_to_array("center").alias("center"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


def kmeans_fit_tweet_vectors_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION, k: int = 8) -> DataFrame:
    """Centres with sizes and costs; the (cluster, center) table is saved for later assignment."""
    out = fit_centres(pooled_tweets(spark, tables_dir, collection), k)
    path = fresh_dir(spark, "tweet-centres")
    out.select("cluster", "center").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).join(out.drop("center"), "cluster")


# Reference SQL (DuckDB) of what the jobs above return, used by the tests.


def kept_sql(source: str, key: str, where: str) -> str:
    recs = Q.tweet_records() if source == "tweets" else Q.page_records()
    return f"""(SELECT line_id, collection, {key} AS key, {Q.tokens('text')} AS tokens FROM {recs}
       WHERE len({Q.tokens('text')}) > 0 AND ({where}))"""


def sums_sql(kept: str) -> str:
    """line_id, collection, key, n_tokens, n_known, s (summed vector) per kept line."""
    return f"""(WITH k AS {kept},
       o AS (SELECT line_id, unnest(tokens) AS token FROM k),
       j AS (SELECT o.line_id, w.vector FROM o JOIN word_vectors w ON w.word = o.token),
       e AS (SELECT line_id, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x FROM j),
       s AS (SELECT line_id, i, sum(x) AS x FROM e GROUP BY ALL),
       v AS (SELECT line_id, list(x ORDER BY i) AS s FROM s GROUP BY line_id),
       nk AS (SELECT line_id, count(*) AS n_known FROM j GROUP BY line_id),
       dim AS (SELECT max(len(vector)) AS d FROM word_vectors)
     SELECT k.line_id, k.collection, k.key, len(k.tokens)::INTEGER AS n_tokens,
            coalesce(nk.n_known, 0)::INTEGER AS n_known,
            coalesce(v.s, list_transform(range((SELECT d FROM dim)), lambda q: 0.0::DOUBLE)) AS s
     FROM k LEFT JOIN v USING (line_id) LEFT JOIN nk USING (line_id))"""


def unit_sql(sums: str) -> str:
    return f"""(SELECT *, CASE WHEN nrm > 0 THEN list_transform(s, lambda x: x / nrm)
                 ELSE list_transform(s, lambda x: 0.0 * x) END AS vector
     FROM (SELECT *, sqrt(list_sum(list_transform(s, lambda x: x * x))) AS nrm FROM {sums}))"""


def assign_sql(units: str, model: str) -> str:
    return f"""(WITH u AS {units},
       c AS (SELECT cluster, center FROM centers WHERE model = '{model}'),
       d AS (SELECT u.line_id, u.collection, u.key, c.cluster,
                    list_sum(list_transform(list_zip(u.vector, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist2
             FROM u, c)
     SELECT line_id, collection, key, arg_min(cluster, (dist2, cluster)) AS cluster, min(dist2) AS dist2
     FROM d GROUP BY line_id, collection, key)"""


_T1 = kept_sql("tweets", "key", f"collection = '{_TC}'")
_TALL = kept_sql("tweets", "key", "TRUE")
_PALL = kept_sql("pages", "url", "TRUE")

TOKEN_VECTORS_SQL = f"""
WITH k AS {_T1},
o AS (SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM k),
dim AS (SELECT max(len(vector)) AS d FROM word_vectors)
SELECT o.line_id, o.pos::INTEGER AS pos, o.token, w.word IS NOT NULL AS known,
       coalesce(w.vector::DOUBLE[], list_transform(range((SELECT d FROM dim)), lambda q: 0.0::DOUBLE)) AS vector
FROM o LEFT JOIN word_vectors w ON w.word = o.token
"""

SCALED_SUMS_SQL = f"""
SELECT line_id, key, n_tokens, n_known, list_transform(s, lambda x: x / len(s)) AS scaled FROM {sums_sql(_T1)}
"""

UNIT_POOLED_SQL = f"SELECT line_id, key, vector FROM {unit_sql(sums_sql(_T1))}"

TWEET_ASSIGNMENTS_SQL = f"SELECT line_id, key, cluster, dist2 FROM {assign_sql(unit_sql(sums_sql(_T1)), TWEET_MODEL)}"

PAGE_ASSIGNMENTS_SQL = (
    f"SELECT line_id, key AS url, cluster, dist2 FROM "
    f"{assign_sql(unit_sql(sums_sql(kept_sql('pages', 'url', f'collection = {chr(39)}{_PC}{chr(39)}'))), PAGE_MODEL)}"
)

ALL_ASSIGNED_SQL = f"""(SELECT '{TWEET_MODEL}' AS model, * FROM {assign_sql(unit_sql(sums_sql(_TALL)), TWEET_MODEL)}
  UNION ALL SELECT '{PAGE_MODEL}', * FROM {assign_sql(unit_sql(sums_sql(_PALL)), PAGE_MODEL)})"""

FIXED_SIZES_SQL = f"SELECT model, collection, cluster, count(*) AS n FROM {ALL_ASSIGNED_SQL} GROUP BY ALL"

FIXED_COSTS_SQL = f"""
SELECT model, collection, count(*) AS n, sum(dist2) AS wssse, max(dist2) AS worst FROM {ALL_ASSIGNED_SQL} GROUP BY ALL
"""

ALL_TWEET_ASSIGNMENTS_SQL = f"SELECT line_id, collection, key, cluster, dist2 FROM {assign_sql(unit_sql(sums_sql(_TALL)), TWEET_MODEL)}"

ASSIGNMENT_LINES_SQL = f"""
SELECT line_id, '(' || key || ',' || cluster::VARCHAR || ')' AS line FROM {assign_sql(unit_sql(sums_sql(_T1)), TWEET_MODEL)}
"""

SIMILAR_WORDS_SQL = """
WITH w AS (SELECT word, vector::DOUBLE[] AS v, sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) AS nrm
           FROM word_vectors),
p AS (SELECT a.word, b.word AS other,
             CASE WHEN a.nrm > 0 AND b.nrm > 0 THEN list_sum(list_transform(list_zip(a.v, b.v), lambda q: q[1] * q[2])) / (a.nrm * b.nrm)
                  ELSE 0.0 END AS cosine
      FROM w a JOIN w b ON a.word <> b.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, other) AS rank FROM p)
SELECT word, rank::INTEGER AS rank, other, cosine FROM r WHERE rank <= 5
"""

CLUSTER_TOP_TOKENS_SQL = f"""
WITH a AS {assign_sql(unit_sql(sums_sql(_TALL)), TWEET_MODEL)},
k AS {_TALL},
o AS (SELECT a.cluster, unnest(k.tokens) AS token FROM a JOIN k USING (line_id)),
c AS (SELECT cluster, token, count(*) AS n, CASE WHEN starts_with(token, '#') THEN 'hashtag' ELSE 'word' END AS kind
      FROM o GROUP BY cluster, token),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster, kind ORDER BY n DESC, token) AS rank FROM c)
SELECT cluster, kind, rank::INTEGER AS rank, token, n FROM r WHERE rank <= 10
"""
