"""Laws of the trained clusterings, checked against NumPy on the real tables."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from compare import data_dir
from skein.plans import user_clustering as UC
from skein.plans.common import centre_norms
from skein.sources import lines as L

DATA = "sf0.001"


def check_run(run, features_col):
    pts = run.assignments.select("cluster", vector_to_array(features_col).alias("x")).collect()
    cent = {r.cluster: np.array(r.c) for r in run.centres.select("cluster", vector_to_array("center").alias("c")).collect()}
    ids = sorted(cent)
    c = np.array([cent[i] for i in ids])
    x = np.array([r.x for r in pts])
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    chosen = np.array([ids.index(r.cluster) for r in pts])
    best = d2.min(axis=1)
    assert np.all(d2[np.arange(len(pts)), chosen] <= best + 1e-9), "a row is not at its nearest centre"
    cost = float(run.cost.first()["wssse"])
    assert cost == pytest.approx(float(best.sum()), rel=1e-9, abs=1e-9)
    sizes = {r.cluster: r.n for r in run.sizes.collect()}
    assert sum(sizes.values()) == len(pts)
    assert all(n > 0 for n in sizes.values())


def test_user_clustering_laws(spark):
    posts = L.post_records(L.read_lines(spark, data_dir(DATA), L.POSTS))
    run = UC.cluster_users(posts, k=3, min_doc_freq=2)
    users = posts.select("user").distinct().count()
    assert run.assignments.count() == users
    check_run(run, "kfeatures")
    total_tags = posts.select(F.sum(F.size("tags"))).first()[0]
    assert run.assignments.select(F.sum("n_tags")).first()[0] == total_tags
    # raw-count cost: same centres, every user re-assigned on its raw bucket counts
    cent = np.array([np.array(c) for c in run.extras["kmeans"].clusterCenters()])
    raw = 0.0
    for r in run.assignments.select("ktf", "rest2").collect():
        x = r.ktf.toArray()
        raw += min(((x - c) ** 2).sum() for c in cent) + r.rest2
    assert run.cost.first()["wssse_raw_tf"] == pytest.approx(raw, rel=1e-9)
    # rest2 is the part of the counts outside the weighted buckets
    full = UC.user_bucket_counts(posts).groupBy("user").agg(F.sum(F.col("tf") * F.col("tf")).alias("t2"))
    t2 = {r.user: r.t2 for r in full.collect()}
    for r in run.assignments.select("user", "ktf", "rest2").collect():
        assert float(r.ktf.dot(r.ktf)) + r.rest2 == pytest.approx(t2.get(r.user, 0.0))


def test_preset_with_few_users_gives_one_centre(spark):
    posts = L.post_records(L.read_lines(spark, data_dir(DATA), L.POSTS))
    run = UC.cluster_users(posts, k=4, min_doc_freq=5000)
    assert {r.cluster for r in run.assignments.select("cluster").distinct().collect()} == {0}
    assert [tuple(r) for r in centre_norms(run).collect()] == [(0, 0.0)], "a centre at the origin is reported too"
