"""Fixed-memory estimates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from compare import data_dir
from skein.functions import text as T
from skein.operators import hashtags as H
from skein.plans import approximate as AP
from skein.plans.common import DEFAULT_TWEET_COLLECTION
from skein.sources import lines as L

DATA = "sf0.01"


def test_distinct_hashtags_per_day(spark):
    tables = data_dir(DATA)
    est = {(r.collection, r.day): r.n_distinct for r in AP.approx_distinct_hashtags_job(spark, tables).collect()}
    recs = L.tweet_records(L.read_lines(spark, tables, L.TWEETS))
    exact_df = recs.select("collection", F.to_date("arrived_at").alias("day"), F.explode_outer(T.hashtags("text")).alias("t")) \
        .groupBy("collection", "day").agg(F.countDistinct("t").alias("n"))
    exact = {(r.collection, r.day): r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_document_frequency_never_undercounts(spark):
    tables = data_dir(DATA)
    docs = L.tweet_docs(L.read_lines(spark, tables, L.TWEETS, DEFAULT_TWEET_COLLECTION))
    n = docs.count()
    est = {r.token: r.df_est for r in AP.count_min_document_frequency(docs).collect()}
    exact_df = docs.select("line_id", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").count()
    exact = {r.token: r["count"] for r in exact_df.collect()}
    assert set(est) == set(exact)
    assert all(exact[t] <= est[t] <= exact[t] + 0.001 * n for t in exact)


def test_top_hashtags(spark):
    tables = data_dir(DATA)
    top = AP.approx_top_hashtags_job(spark, tables).collect()
    tags = L.post_tags_unchecked(L.read_lines(spark, tables, L.POSTS))
    exact = {r.hashtag: r.n for r in H.tag_counts(tags, []).collect()}
    total = sum(exact.values())
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.n - exact[r.hashtag]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {t for t, n in exact.items() if n > twentieth + 0.002 * total}
    assert must <= {r.hashtag for r in top}


def test_users_per_hashtag(spark):
    tables = data_dir(DATA)
    est = {r.hashtag: r.n_users for r in AP.approx_users_per_hashtag_job(spark, tables).collect()}
    posts = L.post_records(L.read_lines(spark, tables, L.POSTS))
    exact = {r.hashtag: r.n for r in H.tag_rows(posts, ["user"]).groupBy("hashtag").agg(F.countDistinct("user").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - n) <= (1 if n < 20 else 0.05 * n) for t, n in exact.items())


def test_token_count_quantiles(spark):
    tables = data_dir(DATA)
    got = AP.approx_token_count_quantiles_job(spark, tables).collect()
    tw = L.tweet_docs(L.read_lines(spark, tables, L.TWEETS)).select("collection", F.size("tokens").alias("n")).collect()
    by = {}
    for r in tw:
        by.setdefault(("tweets", r.collection), []).append(r.n)
    for r in L.page_docs(L.read_lines(spark, tables, L.PAGES)).select("collection", F.size("tokens").alias("n")).collect():
        by.setdefault(("pages", r.collection), []).append(r.n)
    assert {(r.source, r.collection) for r in got} == set(by)
    for r in got:
        vals = sorted(by[(r.source, r.collection)])
        if r.q == 1.0:
            assert r.value == vals[-1]
            continue
        target = r.q * len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
