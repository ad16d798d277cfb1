"""Streams stopped and restarted over landed files end equal to the batch results."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff, duck, duck_rows, spark_rows
from skein.plans import feeds as FD
from skein.plans import hashtag_reports as HR
from skein.session import read_table
from skein.streaming import jobs as SJ
from skein.streaming import tables

DATA = "odd"


def land(spark, table, folder, parts):
    """Write ``table`` as ``parts`` files in line_id order; return their paths in order."""
    df = read_table(spark, data_dir(DATA), table)
    lo, hi = df.agg(F.min("line_id"), F.max("line_id")).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        df.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def restart_run(spark, scratch, table, run, sql):
    paths = land(spark, table, scratch + "/all", 3)
    landing = scratch + "/landing"
    # first run sees two files, the restart sees the third as well; a last run sees nothing new
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.parquet(f"{landing}/f{i}")
        if i == 0:
            continue
        out = run(f"{landing}/*", scratch + "/out", scratch + "/ck")
    out = run(f"{landing}/*", scratch + "/out", scratch + "/ck")
    got = spark_rows(out, 5)
    want = duck_rows(duck(data_dir(DATA)), sql, out.columns, 5)
    assert got == want, diff(got, want)


def test_hashtag_counts_restart(spark, scratch):
    restart_run(spark, scratch, "tweet_lines",
                lambda s, o, c: SJ.run_hashtag_counts(spark, s, o, c, 1), HR.COLLECTION_HASHTAG_COUNTS_SQL)


def test_dedup_restart(spark, scratch):
    restart_run(spark, scratch, "tweet_lines",
                lambda s, o, c: SJ.run_dedup_tweets(spark, s, o, c, 1), SJ.STREAM_FIRST_COPIES_SQL)


def test_first_seen_restart(spark, scratch):
    restart_run(spark, scratch, "tweet_lines",
                lambda s, o, c: SJ.run_first_seen_hashtags(spark, s, o, c, 1), SJ.FIRST_SEEN_SQL)


def test_ingest_restart(spark, scratch):
    restart_run(spark, scratch, "tweet_lines",
                lambda s, o, c: SJ.run_ingest_tweets(spark, s, o, c, 1), FD.PARSED_TWEETS_SQL)


def test_latest_pages_restart(spark, scratch):
    restart_run(spark, scratch, "page_lines",
                lambda s, o, c: SJ.run_latest_page_upsert(spark, s, o, c, 1), FD.LATEST_PAGES_SQL)


def test_user_bags_restart(spark, scratch):
    restart_run(spark, scratch, "post_lines",
                lambda s, o, c: SJ.run_user_bag_upsert(spark, s, o, c, 1), SJ.STREAM_USER_BAGS_SQL)


def test_hourly_windows_restart(spark, scratch):
    restart_run(spark, scratch, "tweet_lines",
                lambda s, o, c: SJ.run_hashtag_hourly_windows(spark, s, o, c, 1), SJ.HOURLY_WINDOWS_SQL)


def test_replayed_batch_is_skipped(spark, scratch):
    from skein.streaming.tables import Snapshots

    t = Snapshots(spark, scratch + "/t")
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    assert t.write(df, 0) is True
    assert t.write(df.union(df), 0) is False
    assert t.current("id long, v string").count() == 1


def test_closed_hourly_windows_never_change(spark, scratch):
    from skein.streaming.tables import BatchLog

    paths = land(spark, "tweet_lines", scratch + "/all", 4)
    landing = scratch + "/landing"
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.parquet(f"{landing}/f{i}")
        final = SJ.run_hashtag_hourly_windows(spark, f"{landing}/*", scratch + "/out", scratch + "/ck", 1)
    closed = BatchLog(spark, scratch + "/out/closed").read(SJ.CLOSED_SCHEMA).collect()
    assert closed, "no window was closed"
    final_n = {(r.hour, r.hashtag): r.n for r in final.collect()}
    seen = set()
    for r in closed:
        assert final_n[(r.hour, r.hashtag)] == r.n
        assert (r.hour, r.hashtag) not in seen
        seen.add((r.hour, r.hashtag))


@pytest.mark.parametrize("run, table, sql, log, schema", [
    (SJ.run_hashtag_counts, "tweet_lines", HR.COLLECTION_HASHTAG_COUNTS_SQL, "", SJ.COUNT_UPDATES_SCHEMA),
    (SJ.run_hashtag_hourly_windows, "tweet_lines", SJ.HOURLY_WINDOWS_SQL, "/windows", SJ.WINDOW_UPDATES_SCHEMA),
])
def test_compacted_tables_read_a_snapshot_and_newer_batches(spark, scratch, monkeypatch, run, table, sql, log, schema):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    restart_run(spark, scratch, table, lambda s, o, c: run(spark, s, o, c, 1), sql)
    kept = tables.BatchLog(spark, scratch + "/out" + log)
    snapshots = tables._BatchKeyed(spark, kept.root + "/snapshots")
    last = snapshots.committed()[-1][0]
    assert len(kept._parts()[1]) < len(kept.committed()) + 1 and kept.committed()[0][0] < last
    # A snapshot without a success marker, as a stop leaves it, is not read.
    rows = kept.read(schema).count()
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{snapshots.root}/batch=999999999999/attempt=x")
    assert kept.read(schema).count() == rows


def test_hourly_state_expires(spark, scratch):
    paths = land(spark, "tweet_lines", scratch + "/all", 4)
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.parquet(f"{scratch}/landing/f{i}")
    out = SJ.run_hashtag_hourly_windows(spark, f"{scratch}/landing/*", scratch + "/out", scratch + "/ck", 1)
    state = spark.read.format("statestore").load(scratch + "/ck/hourly_windows")
    oldest, newest = state.agg(F.min("key.window.end"), F.max("key.window.end")).first()
    first, last = out.agg(F.min("hour"), F.max("hour")).first()
    assert (last - first).days > 7 and (newest - oldest).days < 7


@pytest.mark.parametrize("run, sql, where", [
    (SJ.run_first_seen_hashtags, SJ.FIRST_SEEN_SQL, "marks"),
    (SJ.run_first_seen_hashtags, SJ.FIRST_SEEN_SQL, None),
    (SJ.run_hashtag_counts, HR.COLLECTION_HASHTAG_COUNTS_SQL, None),
])
def test_stop_between_a_write_and_the_commit(spark, scratch, monkeypatch, run, sql, where):
    """A run that fails before the second table's write, or after all writes, goes on at the first restart."""
    from skein.streaming.tables import _BatchKeyed

    first, second = land(spark, "tweet_lines", scratch + "/all", 2)
    spark.read.parquet(first).write.parquet(scratch + "/landing/f0")
    write = _BatchKeyed.write

    def stopped(self, df, batch_id, partition_by=None):
        if where and self.root.endswith(where):
            raise RuntimeError("stopped")
        done = write(self, df, batch_id, partition_by)
        if where is None and (self.root.endswith("marks") or "counts" in run.__name__):
            raise RuntimeError("stopped")
        return done

    monkeypatch.setattr(_BatchKeyed, "write", stopped)
    with pytest.raises(Exception, match="stopped"):
        run(spark, scratch + "/landing/*", scratch + "/out", scratch + "/ck", 1)
    monkeypatch.undo()
    run(spark, scratch + "/landing/*", scratch + "/out", scratch + "/ck", 1)
    spark.read.parquet(second).write.parquet(scratch + "/landing/f1")
    out = run(spark, scratch + "/landing/*", scratch + "/out", scratch + "/ck", 1)
    got, want = spark_rows(out, 5), duck_rows(duck(data_dir(DATA)), sql, out.columns, 5)
    assert got == want, diff(got, want)
