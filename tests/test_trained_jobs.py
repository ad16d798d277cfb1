"""Jobs that train a model: their rows are recomputed from the model or the assignments."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import data_dir
from skein.functions import text as T
from skein.plans import fixed_vectors as FV
from skein.plans import user_clustering as UC
from skein.plans.common import DEFAULT_TWEET_COLLECTION
from skein.sources import lines as L

DATA = "sf0.001"


def test_centres_of_pooled_tweets(spark):
    rows = FV.kmeans_fit_tweet_vectors_job(spark, data_dir(DATA)).orderBy("cluster").collect()
    x = np.array([r.vector for r in FV.pooled_tweets(spark, data_dir(DATA), DEFAULT_TWEET_COLLECTION).collect()])
    d2 = ((x[:, None, :] - np.array([r.center for r in rows])[None, :, :]) ** 2).sum(axis=2)
    assert [r.n for r in rows] == np.bincount(d2.argmin(axis=1), minlength=len(rows)).tolist()
    assert sum(r.cost for r in rows) == pytest.approx(d2.min(axis=1).sum())


def test_profiles_rank_the_tags_of_each_group(spark):
    posts = L.post_records(L.read_lines(spark, data_dir(DATA), L.POSTS))
    group = {r.user: r.cluster for r in UC.cluster_users(posts, 4, 5).assignments.select("user", "cluster").collect()}
    counts = defaultdict(Counter)
    for r in posts.select("user", "tags").collect():
        counts[group[r.user]].update(r.tags)
    want = {(c, i, t, n) for c, tags in counts.items()
            for i, (t, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1)}
    got = UC.user_cluster_profiles_job(spark, data_dir(DATA)).where("rank is not null").collect()
    assert {(r.cluster, r["rank"], r.hashtag, r.n) for r in got} == want
    sizes = Counter(group.values())
    assert all(r.n_users == sizes[r.cluster] for r in got)
