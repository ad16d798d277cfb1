"""Edge cases of parsing, tokenising, weighting, pooling and k-means on rows built here."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.operators import embeddings as E
from skein.operators import kmeans as KM
from skein.operators import tfidf as TF
from skein.plans import feeds as FD
from skein.sources import lines as L

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def lines(spark, values, group="collection", group_value="c"):
    """Feed rows for the given raw values; all values in these tests are made up."""
    rows = [(i + 1, group_value, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"line_id long, {group} string, arrived_at timestamp, value string")


def test_tweet_tokens_and_training_words(spark):
    df = lines(spark, ["t1\ta a b", "t2\t a  B ", "t3\ta c\tignored", "t4\t", "t1\tc", "\ta", "notab", " ", "", None])
    recs = L.tweet_records(df).select("line_id", "key", T.tokens("text").alias("tok"), T.corpus_words("text").alias("words"))
    got = {r.line_id: (r.key, r.tok, r.words) for r in recs.collect()}
    assert got == {
        1: ("t1", ["a", "a", "b"], ["a", "a", "b"]),
        2: ("t2", ["a", "B"], ["", "a", "", "B"]),
        3: ("t3", ["a", "c"], ["a", "c"]),
        4: ("t4", [], []),
        5: ("t1", ["c"], ["c"]),
        6: ("", ["a"], ["a"]),
    }
    assert sorted(r.line_id for r in L.tweet_quarantine(df).collect()) == [7, 8]


def test_tweet_times_and_fields(spark):
    df = lines(spark, ["k\tx\t2026-06-01T00:09:06Z\ten", "k\tx\t2026-06-01 00:09:06\tde", "k\tx"])
    got = {r.line_id: (r.created_at, r.lang, r.n_fields) for r in L.tweet_records(df).collect()}
    assert got[1] == (dt.datetime(2026, 6, 1, 0, 9, 6), "en", 4)
    assert got[2] == (None, "de", 4)
    assert got[3] == (None, None, 2)


def test_page_fields(spark):
    df = lines(spark, [
        "0\thttp://e.test/a,b\t\t\t\t\t\ta b",
        "1\thttp://e.test/c\th\t200\tt\t2026-06-01T02:21:40Z\tTitle\tc\textra",
        "2\thttp://e.test/d\t\t\t\t\t\t",
        "3\thttp://e.test/e\t\t\t\t\ta",
        "4\thttp://e.test/f\t\t-5\t\t\t\tz",
    ])
    got = {r.line_id: r for r in L.page_records(df).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1].url == "http://e.test/a,b" and got[1].text == "a b" and got[1].status is None
    assert got[2].status == 200 and got[2].text == "c" and got[2].n_fields == 9
    assert got[2].fetched_at == dt.datetime(2026, 6, 1, 2, 21, 40)
    assert got[3].text == ""
    assert got[5].status is None
    assert [r.line_id for r in L.page_short_lines(df).collect()] == [4]


def test_post_user_and_tags(spark):
    df = lines(spark, [
        "1,go #a #B,x,ann",
        "2,#a  again #a!,x,  ann smith",
        "3,no tags,x,bob",
        "4,mid#dle # ##x,x,cy",
        "5,#p, #q,x,dee",
        "6,#a,x,",
        "7,#a,x, ",
        "8,#a",
    ], "batch", "b1")
    got = {r.line_id: (r.user, r.tags) for r in L.post_records(df).collect()}
    assert got == {
        1: ("ann", ["#a", "#B"]),
        2: ("ann", ["#a", "#a!"]),
        3: ("bob", []),
        4: ("cy", ["#", "##x"]),
        5: ("x", ["#p"]),
    }
    assert sorted(r.line_id for r in L.post_quarantine(df).collect()) == [6, 7, 8]


def test_fold_hashtag_uses_simple_lower_case(spark):
    df = spark.createDataFrame([("#ΟΔΟΣ",), ("#οδοσ",), ("#İzmir",)], "t string")
    assert [r[0] for r in df.select(T.fold_hashtag("t")).collect()] == ["#οδοσ", "#οδοσ", "#izmir"]


def test_fold_hashtag(spark):
    df = spark.createDataFrame([("#CityPulse",), ("#citypulse",), ("#CityPulse!",), ("##",), ("#Été_1",)], "t string")
    got = [r[0] for r in df.select(T.fold_hashtag("t")).collect()]
    assert got == ["#citypulse", "#citypulse", "#citypulse", "#", "#été_1"]


def test_tfidf_and_l2_example(spark):
    docs = spark.createDataFrame(
        [(1, ["a", "a", "b"]), (2, ["a", "b"]), (3, ["a", "c"]), (4, [])], "line_id long, tokens array<string>"
    )
    _, feats = TF.fit_tfidf(docs, "tokens", 2)
    tfidf = {(r.line_id, r.bucket): r.value for r in TF.vector_rows(feats, ["line_id"], "tfidf").collect()}
    a, b, c = 369251, 673269, 74920
    assert tfidf[(1, a)] == pytest.approx(2 * math.log(5 / 4))
    assert tfidf[(1, b)] == pytest.approx(math.log(5 / 3))
    assert tfidf[(3, c)] == 0.0
    unit = {(r.line_id, r.bucket): r.value for r in TF.vector_rows(feats, ["line_id"], "features").collect()}
    assert unit[(1, a)] == pytest.approx(0.657932, abs=1e-6)
    assert unit[(1, b)] == pytest.approx(0.753077, abs=1e-6)
    assert unit[(3, a)] == pytest.approx(1.0)
    assert not [k for k in unit if k[0] == 4]


def test_compact_features_keep_distances(spark, scratch):
    from pyspark.ml.functions import vector_to_array

    docs = spark.createDataFrame(
        [(i, ["a", "b", "c"][: 1 + i % 3] + ["z%d" % (i % 4)]) for i in range(12)], "line_id long, tokens array<string>"
    )
    _, full = TF.fit_tfidf(docs, "tokens", 2)
    compact, weights = TF.fit_cluster_features(docs, scratch + "/features", min_doc_freq=2)
    buckets = [r.bucket for r in weights.orderBy("pos").collect()]
    assert len(buckets) == TF.vector_width(weights) < TF.NUM_FEATURES and buckets == sorted(buckets)
    a = {r.line_id: np.array(r.x) for r in full.select("line_id", vector_to_array("features").alias("x")).collect()}
    b = {r.line_id: np.array(r.x) for r in compact.select("line_id", vector_to_array("kfeatures").alias("x")).collect()}
    for i in a:
        for j in a:
            assert ((a[i] - a[j]) ** 2).sum() == pytest.approx(((b[i] - b[j]) ** 2).sum(), abs=1e-12)


def test_pooling_example(spark):
    words = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "word string, vector array<float>")
    docs = spark.createDataFrame(
        [(1, ["a", "a", "a", "b", "b", "zz"]), (2, ["zz"])], "line_id long, tokens array<string>"
    )
    sums = {r.line_id: (r.sum, r.n_known, r.n_tokens) for r in E.summed_vectors(docs, words).collect()}
    assert sums == {1: ([3.0, 4.0], 5, 6), 2: ([0.0, 0.0], 0, 1)}
    unit = {r.line_id: r.vector for r in E.pooled_vectors(docs, words).collect()}
    assert unit[1] == pytest.approx([0.6, 0.8]) and unit[2] == [0.0, 0.0]


def test_joined_word_table_pools_like_the_broadcast_one(spark):
    words = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "word string, vector array<float>")
    docs = spark.createDataFrame(
        [(1, None, ["a", "a", "b", "zz"]), (1, None, ["a", "a", "b", "zz"]), (2, "k", ["zz"]), (3, "k", [])],
        "line_id long, key string, tokens array<string>",
    )
    for unit in (False, True):
        small, large = (sorted(map(str, E.pooler(words, unit, limit)(docs).collect())) for limit in (100, 0))
        assert small == large and len(small) == 3


def test_nearest_among_a_thousand_centres(spark):
    rng = np.random.default_rng(5)
    x, centres = rng.normal(size=(300, 100)), rng.normal(size=(1000, 100))
    centres[700] = centres[3]
    x[0] = centres[3]
    want = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best, dist2 = E.nearest_centres(x, centres)
    assert best.tolist() == want.argmin(axis=1).tolist() and best[0] == 3
    assert dist2 == pytest.approx(want.min(axis=1))


def test_large_inputs_train_in_more_tasks(spark):
    rows = spark.range(1001)
    assert KM.training_tasks(rows, 16) == 16
    assert KM.training_tasks(rows, 16, rows_per_task=50) == 21


def test_long_texts_are_pooled_in_little_memory():
    import tracemalloc

    words = pa.array([f"w{i}" for i in range(50)])
    vectors = np.random.default_rng(1).normal(size=(50, 100))
    ids = np.random.default_rng(2).integers(0, 60, 400_000)  # the last ten words are unknown
    texts = pa.array([[], None] + [[f"w{i}" for i in part] for part in ids.reshape(4, -1)])
    tracemalloc.start()
    sums, known = E.pool_tokens(texts, words, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = [np.zeros(100)] * 2 + [np.bincount(part[part < 50], minlength=50) @ vectors for part in ids.reshape(4, -1)]
    assert np.allclose(sums, want) and known.tolist() == [0, 0, *(ids.reshape(4, -1) < 50).sum(axis=1)]
    assert peak < 32e6  # the vectors of all tokens take 320 MB


def test_many_texts_are_pooled_in_little_memory():
    import tracemalloc

    ids = np.random.default_rng(3).integers(0, 60, 3_000_000).astype(np.int32)  # the last ten words are unknown
    names, vectors = pa.array([f"w{i}" for i in range(60)]), np.random.default_rng(4).normal(size=(50, 2))
    texts = pa.ListArray.from_arrays(np.arange(0, 3_000_001, 1500, dtype=np.int32), names.take(pa.array(ids)))
    tracemalloc.start()
    sums, known = E.pool_tokens(texts, names[:50], vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = np.stack([np.bincount(part, minlength=60)[:50] for part in ids.reshape(-1, 1500)])
    assert np.allclose(sums, counts @ vectors) and (known == counts.sum(axis=1)).all()
    assert peak < 16e6  # the row numbers of all tokens take 24 MB


def test_similar_words_do_not_depend_on_the_blocks(spark):
    rng = np.random.default_rng(6)
    rows = [(f"w{i:02d}", rng.normal(size=4).tolist()) for i in range(40)] + [("zero", [0.0] * 4), ("twin", [1.0] * 4), ("twin2", [1.0] * 4)]
    words = spark.createDataFrame(rows, "word string, vector array<double>")
    one, many = (sorted(map(tuple, E.most_similar(words, 3, size).collect())) for size in (100, 8))
    assert one == many and len(one) == 3 * len(rows)
    assert ("twin", 1, "twin2") in {r[:3] for r in one}


def test_fixed_assignment_ties_go_to_lowest_cluster(spark):
    centres = spark.createDataFrame([(1, [10.0, 1.0]), (0, [0.0, 1.0])], "cluster int, center array<double>")
    pts = spark.createDataFrame([(1, [5.0, 1.0]), (2, [9.0, 1.0])], "id long, vector array<double>")
    got = {r.id: (r.cluster, r.dist2) for r in E.assign_fixed(pts, centres).collect()}
    assert got == {1: (0, 25.0), 2: (1, 1.0)}


def test_kmeans_small_example(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 0.0]), (4, [10.0, 2.0])], "id long, v array<double>")
    pts = pts.select("id", array_to_vector("v").alias("features"))
    model = KM.fit(pts, 2, 10, 42)
    centres = KM.centres_table(spark, model)
    assigned = KM.assign(model, pts)
    costs = KM.cluster_costs(assigned, centres)
    assert KM.total_cost(costs).first()["wssse"] == pytest.approx(4.0)
    assert sorted(r.n for r in KM.sizes(assigned).collect()) == [2, 2]
    got = sorted(tuple(c) for c in model.clusterCenters())
    assert got == [(0.0, 1.0), (10.0, 1.0)]


def test_kmeans_identical_points_give_one_centre(spark):
    pts = spark.createDataFrame([(i, [0.0, 0.0]) for i in range(6)], "id long, v array<double>")
    pts = pts.select("id", array_to_vector("v").alias("features"))
    model = KM.fit(pts, 4, 10, 42)
    assert len(model.clusterCenters()) == 1
    centres = KM.centres_table(spark, model)
    assert KM.total_cost(KM.cluster_costs(KM.assign(model, pts), centres)).first()["wssse"] == 0.0


def test_hashing_matches_known_buckets(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("été",)], "token string")
    got = {r.token: r.bucket for r in TF.token_buckets(df).collect()}
    assert got == {"a": 369251, "b": 673269, "c": 74920, "été": 470117}


def test_top_tokens_per_cluster_matches_brute_force(spark):
    from collections import Counter

    rows = [
        (0, ["a", "b", "#x", "a"]),
        (0, ["b", "#y", "#x"]),
        (1, []),
        (1, ["c", "c", "#z", "d", "e"]),
        (1, ["e", "d"]),
        (2, ["#only"]),
    ]
    df = spark.createDataFrame(rows, "cluster int, tokens array<string>")
    got = {(r.cluster, r.kind, r.rank): (r.token, r.n) for r in E.top_tokens_per_cluster(df, 2).collect()}
    want = {}
    for c in {r[0] for r in rows}:
        counts = Counter(t for cl, toks in rows if cl == c for t in toks)
        for kind in ("hashtag", "word"):
            items = sorted(((t, n) for t, n in counts.items() if t.startswith("#") == (kind == "hashtag")),
                           key=lambda x: (-x[1], x[0].encode()))
            for rank, (t, n) in enumerate(items[:2], start=1):
                want[(c, kind, rank)] = (t, n)
    assert got == want


def test_text_files_parse_like_tables(spark, scratch):
    # Raw tweet lines made up for the test, including a line without a tab and an empty line.
    import os

    folder = os.path.join(scratch, "input", "tweets")
    os.makedirs(folder)
    with open(os.path.join(folder, "demo.txt"), "w", encoding="utf-8") as fh:
        fh.write("t1\ta a b\nnotab\n\nt2\t #x  y \n")
    path = L.collection_path(scratch, "tweets", "demo")
    raw = L.scan_lines(spark, path, "demo")
    recs = {r.key: r for r in L.tweet_records(raw).collect()}
    assert set(recs) == {"t1", "t2"} and recs["t2"].collection == "demo"
    assert [r.value for r in L.tweet_quarantine(raw).collect()] == ["notab"]
    ids = [r.line_id for r in raw.collect()]
    assert len(set(ids)) == 4


def test_preview_is_ordered_and_bounded(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "cluster int, id int")
    got = [tuple(r) for r in KM.preview(df, 4, ["cluster", "id"]).collect()]
    assert got == [(0, 0), (0, 3), (0, 6), (0, 9)]
