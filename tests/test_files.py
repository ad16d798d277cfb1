"""Collections as text files, and outputs that a rerun replaces."""

import datetime as dt

import pytest
from skein.plans import feeds as FD
from skein.sources import lines as L
from skein.sources.versions import current_tables, replace_tables

NOW = dt.datetime(2026, 6, 1)


def feed(spark, rows):
    return spark.createDataFrame([(i, c, NOW, v) for i, (c, v) in enumerate(rows)], "line_id long, collection string, arrived_at timestamp, value string")


def test_files_from_elsewhere_are_read_by_their_path(spark, tmp_path):
    folder = tmp_path / "input" / "tweets"
    folder.mkdir(parents=True)
    (folder / "012.txt").write_text("1\tone file\n")
    (folder / "b.txt").mkdir()
    (folder / "b.txt" / "part.txt").write_text("2\ta folder\n")
    got = L.tweet_records(L.scan_collections(spark, str(tmp_path), "tweets"))
    assert {(r.collection, r.key, r.text) for r in got.collect()} == {("012", "1", "one file"), ("b", "2", "a folder")}


def test_reruns_replace_their_output(spark, scratch, monkeypatch):
    from skein.sources import versions

    tables = scratch + "/tables"
    feed(spark, [("c", "k\tx"), ("c", "bad")]).write.parquet(tables + "/tweet_lines.parquet")
    rows = lambda: spark.read.parquet(current_tables(spark, scratch + "/out")["rows"]).count()
    assert current_tables(spark, scratch + "/out") == {}
    FD.parse_tweets(spark, tables, scratch + "/out")
    FD.parse_tweets(spark, tables, scratch + "/out")
    assert rows() == 1

    write = versions.write_table

    def stopped(df, path, by=None):
        if path.endswith("quarantine"):
            raise RuntimeError("stopped")
        return write(df, path, by)

    feed(spark, [("c", "k\ty"), ("c", "k\tz")]).write.mode("append").parquet(tables + "/tweet_lines.parquet")
    monkeypatch.setattr(versions, "write_table", stopped)
    with pytest.raises(RuntimeError):
        FD.parse_tweets(spark, tables, scratch + "/out")
    assert rows() == 1
    monkeypatch.undo()
    FD.parse_tweets(spark, tables, scratch + "/out")
    assert rows() == 3


def test_versions_are_read_in_order(spark, scratch):
    for n in range(12):
        replace_tables(scratch + "/t", {"n": spark.range(n)})
    assert spark.read.parquet(current_tables(spark, scratch + "/t")["n"]).count() == 11


def test_status_with_a_line_feed_is_no_number(spark):
    line = "0\thttp://e.test/a\th\t200\n\tt\t2026-06-01T02:21:40Z\n\tTitle\tc"
    row = L.page_records(feed(spark, [("c", line)])).first()
    assert row.status is None and row.fetched_at is None
