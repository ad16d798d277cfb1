"""Updating and judging the fixed clusters, against plain NumPy versions over all points and pairs of points."""

import numpy as np
import pytest

from compare import data_dir
from skein.operators import centres as C
from skein.operators import embeddings as E
from skein.plans import fixed_clusters as FC
from skein.plans import fixed_vectors as FV


def points_of(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "vector array<double>").repartition(3)
    return df, "vector", E.vector_array


def plain_assign(x, centres):
    far = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1).sum()


def plain_refit(x, centres, rounds, tolerance):
    before, costs = None, []
    for _ in range(rounds):
        own, cost = plain_assign(x, centres)
        costs.append(cost)
        before = np.bincount(own, minlength=len(centres)) if before is None else before
        new = np.array([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        step = np.linalg.norm(new - centres, axis=1).max()
        centres = new
        if step <= tolerance:
            break
    own, cost = plain_assign(x, centres)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:] + [cost]))
    return centres, before, np.bincount(own, minlength=len(centres))


def plain_silhouettes(x, centres):
    own, _ = plain_assign(x, centres)
    far = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    scores = {}
    for i, c in enumerate(own):
        others = [far[i, own == o].mean() for o in set(own) - {c}]
        rest = (own == c) & (np.arange(len(x)) != i)
        a, b = far[i, rest].mean() if rest.any() else 0, min(others, default=0)
        scores.setdefault(c, []).append((b - a) / max(a, b) if rest.any() and others and max(a, b) > 0 else 0.0)
    return {int(c): (len(s), np.mean(s)) for c, s in scores.items()}


@pytest.mark.parametrize("rounds", [1, 10])
def test_refit_moves_centres_as_numpy_does(spark, rounds):
    r = np.random.default_rng(5)
    x = np.concatenate([r.normal(m, 0.3, (60, 3)) for m in (0, 1, 2)] + [np.zeros((4, 3)), np.ones((5, 3))])
    given = np.array([[0.5, 0, 0], [9, 9, 9], [1, 1, 1], [2, 2, 1.5]])
    centres, before, after = C.refit(*points_of(spark, x.tolist()), given, rounds)
    want = plain_refit(x, given, rounds, 1e-4)
    assert np.allclose(centres, want[0]) and (before == want[1]).all() and (after == want[2]).all()
    assert (centres[1] == given[1]).all() and before[1] == 0 and before.sum() == after.sum() == len(x)


def test_refit_job_keeps_cluster_numbers_and_can_be_rerun(spark, scratch):
    tables = data_dir("odd")
    rows = FC.refit_tweet_centres(spark, tables, scratch + "/centres").collect()
    clusters, given = E.centre_matrix(FV.centre_table(spark, tables, FV.TWEET_MODEL))
    x = np.array([r.vector for r in FV.pooled_tweets(spark, tables, None).collect()])
    centres, before, after = plain_refit(x, given, 10, 1e-4)
    assert [r.cluster for r in rows] == clusters.tolist()
    assert np.allclose([r.center for r in rows], centres) and np.allclose([r.moved for r in rows], np.linalg.norm(centres - given, axis=1))
    assert [r.n_before for r in rows] == before.tolist() and [r.n_after for r in rows] == after.tolist()
    again = FC.refit_tweet_centres(spark, tables, scratch + "/centres")
    assert np.allclose([r.center for r in again.collect()], centres)
    assert E.assign_fixed(FV.pooled_tweets(spark, tables, None), again).where("cluster is null").count() == 0


def test_numbered_texts_move_centres_as_their_vectors_do(spark):
    r = np.random.default_rng(8)
    rows = [(f"w{i}", r.normal(size=3).tolist()) for i in range(20)] + [("x", [1.0, 0.0, 0.0]), ("y", [0.0, 1.0, 0.0]), ("-x", [-1.0, 0.0, 0.0])]
    words = spark.createDataFrame(rows, "word string, vector array<double>")
    # Texts of random words, then copies that are as near to two centres, texts without a vector and without a token.
    texts = [[f"w{i}" for i in r.integers(0, 25, r.integers(1, 9))] for _ in range(2500)] + [["x", "y"]] * 7 + [["x", "-x"], ["unknown"], [], None]
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").coalesce(2)
    given = np.array([[0, 1.0, 0], [1.0, 0, 0], [0, 0, -1.0], [50, 0, 0]])
    x = np.array([v.vector for v in E.pooled_vectors(docs, words).collect()])
    for rounds in (1, 10):
        want = plain_refit(x, given, rounds, 1e-4)
        for limit in (C.WORD_PRODUCTS, 0):
            centres, before, after = C.refit_to_texts(docs, words, given, rounds, max_products=limit)
            assert np.allclose(centres, want[0]) and (before == want[1]).all() and (after == want[2]).all()
    bc = E.word_matrix(words, E.table_shape(words))
    sums, plain = C.text_sums(E.numbered_texts(docs, bc), bc, given), C.cluster_sums(*E.vector_reader(words)(docs), given)
    assert all(np.allclose(a, b) for a, b in zip(sums, plain)) and sums.n.sum() == len(texts) - 2


def test_silhouettes_match_all_pairs(spark):
    r = np.random.default_rng(6)
    # A cluster of one point, one of copies, one without points, and two that touch.
    x = np.concatenate([r.normal(0, 0.5, (40, 2)), r.normal(1.5, 0.5, (30, 2)), np.full((6, 2), 8.0), [[-9.0, 5.0]]])
    centres = np.array([[0, 0], [50, 50], [1.5, 1.5], [8, 8], [-9, 4]], dtype=float)
    got = {r["at"]: (r.n, r.silhouette) for r in C.silhouettes(*points_of(spark, x.tolist()), centres).collect()}
    want = plain_silhouettes(x, centres)
    assert got.keys() == want.keys() == {0, 2, 3, 4} and got[4] == (1, 0.0)
    assert all(got[c][0] == want[c][0] and got[c][1] == pytest.approx(want[c][1]) for c in want)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_silhouettes_without_another_cluster_are_zero(spark, rows):
    got = C.silhouettes(*points_of(spark, rows), np.array([[0.0, 0.0], [9.0, 9.0]])).collect()
    assert [tuple(r) for r in got] == ([(0, len(rows), 0.0)] if rows else [])


def test_silhouette_job_matches_all_pairs(spark):
    tables = data_dir("sf0.001")
    got = {(r.model, r.cluster): (r.n, r.silhouette) for r in FC.cluster_silhouette_fixed_job(spark, tables).collect()}
    want = {}
    for model, docs in FC.documents(spark, tables).items():
        clusters, centres = E.centre_matrix(FV.centre_table(spark, tables, model))
        x = np.array([r.vector for r in E.pooled_vectors(docs, FV.word_table(spark, tables)).collect()])
        want |= {(model, int(clusters[c])): v for c, v in plain_silhouettes(x, centres).items()}
    assert got.keys() == want.keys()
    assert all(got[c][0] == want[c][0] and got[c][1] == pytest.approx(want[c][1]) for c in want)


def test_large_word_and_centre_tables_assign_alike(spark):
    tables = data_dir("sf0.001")
    docs = FV.kept_tweets(spark, tables, None)
    words, centres = FV.word_table(spark, tables), FV.centre_table(spark, tables, FV.TWEET_MODEL)
    small, large = ({(r.line_id, r.cluster, round(r.dist2, 9)) for r in E.assigner(words, centres, limit)(docs).collect()} for limit in (10**7, 300))
    assert small == large and len(small) == docs.count()
