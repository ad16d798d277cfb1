"""Row-count laws of the parsers and restart behaviour of the merge jobs."""

from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from skein.plans import batch_merges as BM
from skein.plans import feeds as FD
from skein.plans import fixed_vectors as FV
from skein.session import read_table
from skein.sources import lines as L
from skein.streaming import jobs as SJ

DATA = "odd"


def test_parser_counts_add_up(spark):
    tables = data_dir(DATA)
    for name, rows, bad in [
        (L.TWEETS, L.tweet_records, L.tweet_quarantine),
        (L.POSTS, L.post_records, L.post_quarantine),
        (L.PAGES, L.page_records, L.page_short_lines),
    ]:
        raw = L.read_lines(spark, tables, name)
        dropped = raw.where(F.col("value").isNull() | (F.length("value") == 0)).count()
        assert rows(raw).count() + bad(raw).count() + dropped == raw.count(), name


def test_batch_merges_resume_without_repeating(spark, scratch):
    tables = data_dir(DATA)
    first = spark_rows(BM.upsert_user_bags(spark, tables, scratch + "/bags"))
    from skein.streaming.tables import Snapshots

    versions = len(Snapshots(spark, scratch + "/bags").committed())
    again = spark_rows(BM.upsert_user_bags(spark, tables, scratch + "/bags"))
    assert first == again
    assert len(Snapshots(spark, scratch + "/bags").committed()) == versions


def test_late_lines_and_batches_out_of_order_are_merged(spark, scratch):
    rows = [("20260602", "a", ["#x"]), ("20260602", "b", []), ("20260601", "a", ["#y", "#x"]), ("20260602", "a", ["#z"]), ("20260603", "c", ["#x"])]
    posts = lambda n: spark.createDataFrame(rows[:n], "batch string, user string, tags array<string>")
    for n in (2, 3, 4, 4, 5):
        got = {tuple(r[:1]) + (tuple(r[1]), *r[2:]) for r in BM.merge_user_bags(posts(n), scratch + "/bags").collect()}
    assert got == {
        ("a", ("#x", "#x", "#y", "#z"), 3, "20260601", "20260602"), ("b", (), 1, "20260602", "20260602"), ("c", ("#x",), 1, "20260603", "20260603")
    }


def test_number_like_collections_stay_text(spark, scratch):
    lines = read_table(spark, data_dir(DATA), L.TWEETS).withColumn("collection", F.lit("007"))
    lines.write.parquet(f"{scratch}/{L.TWEETS}.parquet")
    got = FD.parse_tweet_lines_job(spark, scratch)
    assert got.schema["collection"].dataType.simpleString() == "string" and got.first()["collection"] == "007"


def test_stream_assignment_equals_batch_and_survives_restart(spark, scratch):
    tables = data_dir("sf0.001")
    df = read_table(spark, tables, L.TWEETS)
    mid = df.agg(F.expr("percentile_approx(line_id, 0.5)")).first()[0]
    df.where(F.col("line_id") <= mid).write.parquet(scratch + "/landing/a")
    words = read_table(spark, tables, "word_vectors")
    centres = read_table(spark, tables, "centers").where("model = 'tweets_w2v'").select("cluster", "center")
    SJ.run_assign_tweets_fixed(spark, scratch + "/landing/*", words, centres, scratch + "/out", scratch + "/ck")
    df.where(F.col("line_id") > mid).write.parquet(scratch + "/landing/b")
    out = SJ.run_assign_tweets_fixed(spark, scratch + "/landing/*", words, centres, scratch + "/out", scratch + "/ck")
    got = {(r.line_id, r.cluster) for r in out.collect()}
    assert out.count() == len(got)
    want = {(r.line_id, r.cluster) for r in FV.assigned_tweets(spark, tables, None).collect()}
    assert got == want
