"""Physical plans: filters reach the scan, columns are pruned, hot paths stay in the JVM."""

from compare import data_dir
from skein.operators import tfidf as TF
from skein.plans import feeds as FD
from skein.plans import hashtag_reports as HR
from skein.plans.common import DEFAULT_TWEET_COLLECTION
from skein.sources import lines as L


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_features_have_no_python(spark, scratch):
    raw = L.read_lines(spark, data_dir("sf0.001"), L.TWEETS, DEFAULT_TWEET_COLLECTION)
    feats, _ = TF.fit_cluster_features(L.tweet_docs(raw).select("line_id", "tokens"), scratch + "/features")
    assert "EvalPython" not in plan(feats)


def test_top_k_is_limited_before_the_shuffle(spark):
    p = plan(HR.top_hashtags_per_user_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_token_counts_shuffle_once(spark):
    p = plan(FD.token_document_counts_job(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1
