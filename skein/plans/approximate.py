"""Fixed-memory estimates for very large feeds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  per-group state is a fixed register array, merged across tasks;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* document frequencies use a count-min sketch built as a Spark aggregate:
  every (document, token) pair adds one to ``depth`` counters, one per hash
  row, and a token's estimate is the smallest of its counters.  Counters only
  ever over-count, and the table has a fixed ``depth * width`` size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.functions.time import utc_date
from skein.operators import hashtags as H
from skein.plans.common import DEFAULT_TWEET_COLLECTION
from skein.sources import lines as L

DISTINCT_RSD = 0.01
# Log2 of the registers of one hashtag's user sketch, which starts small and grows only for widely used tags.
USERS_LOG_SIZE = 14
# Tags that the sketch of top hashtags tracks; a count is off by less than 0.03 % of all uses.
TOP_TRACKED = 10000
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
CMS_DEPTH = 5
CMS_WIDTH = 1 << 17


def approx_distinct_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = L.tweet_records(L.read_lines(spark, tables_dir, L.TWEETS))
    rows = recs.select("collection", utc_date("arrived_at", spark).alias("day"), F.explode_outer(T.hashtags("text")).alias("tag"))
    return rows.groupBy("collection", "day").agg(F.approx_count_distinct("tag", DISTINCT_RSD).alias("n_distinct"))


def approx_users_per_hashtag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = L.post_records(L.read_lines(spark, tables_dir, L.POSTS))
    return H.tag_rows(posts, ["user"]).groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", USERS_LOG_SIZE)).alias("n_users")
    )


def top_hashtags(tags: DataFrame, k: int = 20, tracked: int = TOP_TRACKED) -> DataFrame:
    """The k most used tags with estimated counts, ranked 1..k (ties by tag).

    One pass with a frequent-items sketch: each task remembers at most about
    ``tracked`` tags, whatever the number of tags.
    """
    sketch = tags.select(F.explode("tags").alias("tag")).agg(F.expr(f"approx_top_k(tag, {k}, {tracked})").alias("top"))
    ranked = F.array_sort(
        F.transform("top", lambda t: F.struct((-t.getField("count")).alias("less"), t.getField("item").alias("hashtag")))
    )
    return sketch.select(F.posexplode(ranked).alias("at", "t")).select(
        "t.hashtag", (-F.col("t.less")).alias("n"), (F.col("at") + 1).alias("rank")
    )


def approx_top_hashtags_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    tags = L.post_tags_unchecked(L.read_lines(spark, tables_dir, L.POSTS))
    return top_hashtags(tags, k)


def count_min_document_frequency(docs: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """token, df_est from a count-min sketch of (document, token) pairs.

    df_est is never below the true document frequency; its excess is at most
    (pairs / width) times a small factor with high probability.  The set of
    tokens is exact.
    """
    rows = F.array(*[F.lit(r) for r in range(depth)])
    pairs = docs.select(F.explode(F.array_distinct("tokens")).alias("token"))

    def cell(token_col):
        return F.pmod(F.xxhash64(F.col("row"), token_col), F.lit(width))

    sketch = (
        pairs.select(F.explode(rows).alias("row"), "token")
        .select("row", cell(F.col("token")).alias("cell"))
        .groupBy("row", "cell")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    tokens = pairs.distinct()
    probes = tokens.select("token", F.explode(rows).alias("row")).select("token", "row", cell(F.col("token")).alias("cell"))
    # The sketch has at most depth * width rows whatever the input size.
    return probes.join(F.broadcast(sketch), ["row", "cell"], "left").groupBy("token").agg(
        F.min(F.coalesce("c", F.lit(0))).alias("df_est")
    )


def approx_document_frequency_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_TWEET_COLLECTION) -> DataFrame:
    docs = L.tweet_docs(L.read_lines(spark, tables_dir, L.TWEETS, collection))
    return count_min_document_frequency(docs)


def token_count_quantiles(df: DataFrame, group: list[str]) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = df.groupBy(*group).agg(
        F.percentile_approx("n_tokens", qs, QUANTILE_ACCURACY).alias("_v"), F.max("n_tokens").alias("_max")
    )
    parts = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("_v")[i].alias("value")) for i, q in enumerate(QUANTILES)],
        F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("value")),
    )
    return agg.select(*group, F.explode(parts).alias("_p")).select(*group, "_p.q", F.col("_p.value").cast("long").alias("value"))


def approx_token_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = L.tweet_docs(L.read_lines(spark, tables_dir, L.TWEETS)).select(
        F.lit("tweets").alias("source"), "collection", F.size("tokens").alias("n_tokens")
    )
    pages = L.page_docs(L.read_lines(spark, tables_dir, L.PAGES)).select(
        F.lit("pages").alias("source"), "collection", F.size("tokens").alias("n_tokens")
    )
    return token_count_quantiles(tweets.unionByName(pages), ["source", "collection"])
