"""Streaming jobs over landed feed files.

Every job reads a folder (or a single file) of feed Parquet files as a file
stream and keeps its progress in ``checkpoint_dir``: stopping and rerunning
with the same folders resumes after the last committed batch, neither losing
nor repeating a line.  Lines are expected to land in ``line_id`` order.

Keyed running results (tag counts, hourly window counts, latest page per
URL, user bags, first occurrences) are streaming aggregations whose state
Spark keeps; their changed rows are appended per batch through
``foreachBatch``.  Fixed-centre scoring reuses the batch DataFrame code per
micro-batch.  Ingest uses Spark's file sink.

``run_*`` functions take (source, out_dir, checkpoint_dir) and return the
final output table; ``*_job`` functions replay a whole feed table into new
folders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as T
from skein.functions.time import utc_hour
from skein.operators import embeddings as E
from skein.operators import hashtags as H
from skein.plans import feeds as FD
from skein.plans.fixed_vectors import TWEET_MODEL
from skein.session import fresh_dir, read_table
from skein.sources import lines as L
from skein.streaming.tables import BatchLog, Snapshots
from skein.plans import sql_parts as Q

LATE_AFTER_HOURS = 2


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over feed Parquet files, with the schema taken from the files."""
    path = L.stream_glob(spark, source)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _run(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = fresh_dir(spark, name) if out_dir is None or checkpoint_dir is None else None
    return out_dir or base + "/out", checkpoint_dir or base + "/checkpoint"


# ------------------------------------------------------------------ hashtag counts

COUNTS_SCHEMA = "collection string, hashtag string, n long"
COUNT_UPDATES_SCHEMA = "collection string, hashtag string, n long, batch long"


def read_through(batch: DataFrame) -> None:
    """Compute a replayed batch without keeping it: Spark commits its state only for partitions that were read."""
    batch.write.format("noop").mode("overwrite").save()


def _run_updates(stream: DataFrame, log: BatchLog, checkpoint_dir: str, name: str) -> None:
    """Run a streaming aggregation in update mode, appending each batch's changed rows to ``log``."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            read_through(updated)
        else:
            log.write(updated.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The current table from a log of changed rows: per key, the row of the latest batch."""
    return updates.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_l")).select(
        *keys, *[F.col(f"_l.{v}").alias(v) for v in values]
    )


def current_table(log: BatchLog, schema: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest row per key of a log of changed rows, which is compacted if it has grown long."""
    log.compact(schema, keys, values)
    return latest_per_key(log.read(schema), keys, values)


def run_hashtag_counts(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Running (collection, hashtag) occurrence counts.

    The counts live in Spark's state store (checkpointed with the source
    offsets); every batch appends the rows whose count changed, so a batch
    costs in proportion to its own size.  The result table is the latest
    row per key.
    """
    log = BatchLog(spark, out_dir)
    recs = L.tweet_records(feed_stream(spark, source, max_files_per_trigger))
    counts = (
        recs.select("collection", F.explode(T.hashtags("text")).alias("hashtag"))
        .groupBy("collection", "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _run_updates(counts, log, checkpoint_dir, "hashtag_counts")
    return current_table(log, COUNT_UPDATES_SCHEMA, ["collection", "hashtag"], ["n"])


def stream_hashtag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-hashtag-counts", None, None)
    return run_hashtag_counts(spark, f"{tables_dir}/{L.TWEETS}.parquet", out, ck)


# ------------------------------------------------------------------ hourly windows

WINDOW_UPDATES_SCHEMA = "seen struct<start: timestamp, end: timestamp>, hour timestamp, hashtag string, n long, batch long"
ARRIVALS_SCHEMA = "seen struct<start: timestamp, end: timestamp>, late_lines long, max_arrival timestamp, batch long"
LATE_SCHEMA = "late_lines long, max_arrival timestamp"
CLOSED_SCHEMA = "hour timestamp, hashtag string, n long"
# How far behind the latest arrival a line may lie in the feed and still meet its hour's state.
DISORDER_HOURS = 24


def hour_totals(updates: DataFrame) -> DataFrame:
    """hour, hashtag, n from the log of changed counts."""
    latest = latest_per_key(updates, ["seen", "hour", "hashtag"], ["n"])
    return latest.groupBy("hour", "hashtag").agg(F.sum("n").alias("n"))


def run_hashtag_hourly_windows(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Hourly tag counts by creation time; lines arriving over 2 hours late are left out.

    Counts per (hour, tag) are streaming aggregation state; each batch
    appends the windows it changed to ``windows``.  A group without a tag for
    each hour of arrival holds the late lines left out and the latest arrival;
    their totals are written to ``late``.  Each hour is appended to ``closed``
    once no line within the allowance can still reach it: its end plus 2 hours
    lies before the latest arrival (lines arrive in line_id order).

    State expires: counts are kept by the hour in which a tweet was ``seen``,
    the earlier of creation and arrival, which follows the feed even where
    creation times lie in the future.  A line in order is seen at most 2 hours
    before the latest arrival, so Spark forgets hours that lie further back by
    ``DISORDER_HOURS``.  Lines that come later than that are not counted.
    """
    windows = BatchLog(spark, out_dir + "/windows")
    arrivals = BatchLog(spark, out_dir + "/arrivals")
    late = Snapshots(spark, out_dir + "/late")
    closed = BatchLog(spark, out_dir + "/closed")

    f = T.split_fields("value", T.TAB)
    stream = feed_stream(spark, source, max_files_per_trigger)
    rows = stream.where(F.col("value").isNotNull()).select(
        "arrived_at", F.size(f).alias("_n"), T.utc_time_z(T.field(f, 2)).alias("created_at"),
        T.hashtags(T.field(f, 1)).alias("tags"),
    ).where((F.col("_n") >= 4) & F.col("created_at").isNotNull())
    is_late = F.col("arrived_at") > F.col("created_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    tagged = rows.where(~is_late).select(
        F.least("created_at", "arrived_at").alias("at"), utc_hour("created_at", spark).alias("hour"),
        F.explode("tags").alias("hashtag"), F.lit(0).alias("_late"), "arrived_at",
    )
    sentinel = rows.select(
        F.col("arrived_at").alias("at"), F.lit(None).cast("timestamp").alias("hour"), F.lit(None).cast("string").alias("hashtag"),
        F.when(is_late, 1).otherwise(0).alias("_late"), "arrived_at",
    )
    counts = (
        tagged.unionByName(sentinel)
        .withWatermark("at", f"{LATE_AFTER_HOURS + DISORDER_HOURS} hours")
        .groupBy(F.window("at", "1 hour").alias("seen"), "hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_late").cast("long").alias("late_lines"), F.max("arrived_at").alias("max_arrival"))
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        read_through(changed)
        windows.write(changed.where("hashtag is not null").select("seen", "hour", "hashtag", "n", "batch"), batch_id)
        arrivals.write(changed.where("hashtag is null").select("seen", "late_lines", "max_arrival", "batch"), batch_id)
        arrived = latest_per_key(arrivals.read(ARRIVALS_SCHEMA, before=batch_id + 1), ["seen"], ["late_lines", "max_arrival"])
        late.write(arrived.agg(F.coalesce(F.sum("late_lines"), F.lit(0)).alias("late_lines"), F.max("max_arrival").alias("max_arrival")), batch_id)
        if not closed.has(batch_id):
            # hours h with h + 3h < horizon, not closed at the previous horizon;
            # literal bounds on the grouping key reach the scan of the log
            allowance = timedelta(hours=1 + LATE_AFTER_HOURS)
            now, before = late.latest(LATE_SCHEMA, before=batch_id + 1), late.latest(LATE_SCHEMA, before=batch_id)
            horizon, old = now.first()["max_arrival"], before.first()["max_arrival"] if before is not None else None
            log = windows.read(WINDOW_UPDATES_SCHEMA, before=batch_id + 1)
            log = log.limit(0) if horizon is None else log.where(F.col("hour") < F.lit(horizon - allowance))
            if old is not None:
                log = log.where(F.col("hour") >= F.lit(old - allowance))
            closed.write(hour_totals(log), batch_id)
        changed.unpersist()

    q = (
        counts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/hourly_windows").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    windows.compact(WINDOW_UPDATES_SCHEMA, ["seen", "hour", "hashtag"], ["n"])
    arrivals.compact(ARRIVALS_SCHEMA, ["seen"], ["late_lines", "max_arrival"])
    return hour_totals(windows.read(WINDOW_UPDATES_SCHEMA))


def stream_hashtag_hourly_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-hourly-windows", None, None)
    return run_hashtag_hourly_windows(spark, f"{tables_dir}/{L.TWEETS}.parquet", out, ck)


# ------------------------------------------------------------------ fixed-centre assignment

ASSIGN_SCHEMA = "line_id long, collection string, key string, cluster int, dist2 double"


def run_assign_tweets_fixed(spark, source, words: DataFrame, centres: DataFrame, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Append the nearest fixed centre of every arriving tweet with a token."""
    log = BatchLog(spark, out_dir)
    assign = E.assigner(words, centres)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        docs = L.tweet_docs(batch).where(F.size("tokens") > 0).select("line_id", "collection", "key", "tokens")
        log.write(assign(docs).select("line_id", "collection", "key", "cluster", "dist2"), batch_id)

    _run(feed_stream(spark, source, max_files_per_trigger), handle, checkpoint_dir, "assign_fixed")
    return log.read(ASSIGN_SCHEMA)


def stream_assign_tweets_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-assign-fixed", None, None)
    words = read_table(spark, tables_dir, "word_vectors")
    centres = read_table(spark, tables_dir, "centers").where(F.col("model") == TWEET_MODEL).select("cluster", "center")
    return run_assign_tweets_fixed(spark, f"{tables_dir}/{L.TWEETS}.parquet", words, centres, out, ck)


# ------------------------------------------------------------------ user bags

BAGS_SCHEMA = "user string, tags array<string>, n_lines long, last_line_id long"
BAG_UPDATES_SCHEMA = "user string, tags array<string>, n_lines long, last_line_id long, batch long"


def run_user_bag_upsert(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Per-user hashtag bags kept current as posts stream in; malformed lines to quarantine.

    Bags, line counts and last line ids are streaming aggregation state;
    every batch appends the users it changed, and the bag table is the
    latest row per user.  Quarantined lines go through Spark's file sink.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    quarantine = (
        L.post_quarantine(stream).writeStream.format("parquet").option("path", out_dir + "/quarantine")
        .option("checkpointLocation", checkpoint_dir + "/quarantine").trigger(availableNow=True).start()
    )
    log = BatchLog(spark, out_dir + "/bags")
    bags = L.post_records(stream).groupBy("user").agg(
        F.sort_array(F.flatten(F.collect_list("tags"))).alias("tags"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_id").alias("last_line_id"),
    )
    _run_updates(bags, log, checkpoint_dir, "user_bags")
    quarantine.awaitTermination()
    return current_table(log, BAG_UPDATES_SCHEMA, ["user"], ["tags", "n_lines", "last_line_id"])


def stream_user_bag_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-user-bags", None, None)
    return run_user_bag_upsert(spark, f"{tables_dir}/{L.POSTS}.parquet", out, ck)


# ------------------------------------------------------------------ first occurrences

def _run_first_occurrences(rows: DataFrame, keys: list[str], carry: list[str], log: BatchLog, marks: Snapshots,
                           checkpoint_dir: str, name: str) -> None:
    """Append, once, the first occurrence (smallest line_id) of every key.

    The first occurrence per key is streaming aggregation state, so keys seen
    in earlier batches cost nothing later.  One extra group with all keys
    null tracks the largest line_id seen; since lines arrive in line_id
    order, a key changed in a batch is new exactly when its first line_id is
    above the previous batch's largest one.  ``rows`` must have non-null keys.
    """
    sentinel = rows.select(*[F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in keys], *carry, "line_id")
    firsts = (
        rows.select(*keys, *carry, "line_id").unionByName(sentinel)
        .groupBy(*keys)
        .agg(F.min(F.struct("line_id", *carry)).alias("_f"), F.max("line_id").alias("_hi"))
    )
    is_sentinel = F.col(keys[0]).isNull()
    for k in keys[1:]:
        is_sentinel = is_sentinel & F.col(k).isNull()

    def handle(changed: DataFrame, batch_id: int) -> None:
        prev = marks.latest("hi long", before=batch_id)
        hi_prev = prev.first()["hi"] if prev is not None else None
        changed = changed.persist()
        read_through(changed)
        hi = changed.where(is_sentinel).select("_hi").first()
        new = changed.where(~is_sentinel)
        if hi_prev is not None:
            new = new.where(F.col("_f.line_id") > F.lit(hi_prev))
        log.write(new.select(*keys, "_f.line_id", *[F.col(f"_f.{c}").alias(c) for c in carry]), batch_id)
        hi_now = hi["_hi"] if hi is not None else hi_prev
        marks.write(spark_of(changed).createDataFrame([(hi_now,)], "hi long"), batch_id)
        changed.unpersist()

    q = (
        firsts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start()
    )
    q.awaitTermination()


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


# ------------------------------------------------------------------ de-duplication

DEDUP_SCHEMA = "line_id long, collection string, arrived_at timestamp, value string"
DEDUP_LOG_SCHEMA = "collection string, value string, line_id long, arrived_at timestamp"


def run_dedup_tweets(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Pass on each distinct (collection, value) line once: the copy with the smallest line_id."""
    log = BatchLog(spark, out_dir + "/lines")
    rows = L.present(feed_stream(spark, source, max_files_per_trigger)).select("collection", "value", "line_id", "arrived_at")
    _run_first_occurrences(rows, ["collection", "value"], ["arrived_at"], log, Snapshots(spark, out_dir + "/marks"),
                           checkpoint_dir, "dedup")
    return log.read(DEDUP_LOG_SCHEMA).select("line_id", "collection", "arrived_at", "value")


def stream_dedup_tweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-dedup", None, None)
    return run_dedup_tweets(spark, f"{tables_dir}/{L.TWEETS}.parquet", out, ck)


# ------------------------------------------------------------------ ingest

INGEST_COLUMNS = FD.TWEET_COLUMNS


def run_ingest_tweets(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Parse arriving tweet lines into a table partitioned by collection, plus a quarantine table.

    Both outputs use Spark's file sink, whose commit log makes every batch
    appear exactly once, also after a restart.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    rows = (
        L.tweet_records(stream).select(*INGEST_COLUMNS).writeStream.format("parquet")
        .partitionBy("collection").option("path", out_dir + "/rows")
        .option("checkpointLocation", checkpoint_dir + "/rows").trigger(availableNow=True).start()
    )
    quarantine = (
        L.tweet_quarantine(stream).writeStream.format("parquet").option("path", out_dir + "/quarantine")
        .option("checkpointLocation", checkpoint_dir + "/quarantine").trigger(availableNow=True).start()
    )
    rows.awaitTermination()
    quarantine.awaitTermination()
    kinds = L.tweet_records(stream).select(*INGEST_COLUMNS).schema
    return spark.read.schema(kinds).parquet(out_dir + "/rows").select(*INGEST_COLUMNS)


def stream_ingest_tweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-ingest", None, None)
    return run_ingest_tweets(spark, f"{tables_dir}/{L.TWEETS}.parquet", out, ck)


# ------------------------------------------------------------------ latest page per URL

PAGES_SCHEMA = "url string, line_id long, fetched_at timestamp, text string, n_fetches long"
PAGE_UPDATES_SCHEMA = "url string, line_id long, fetched_at timestamp, text string, n_fetches long, batch long"


def run_latest_page_upsert(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Current page per URL: latest fetch time wins (null loses), ties to the larger line_id.

    The winning version and fetch count per URL are kept in Spark's state
    store; each batch appends the URLs it changed, and the page table is
    the latest row per URL.  A late line with an older fetch time leaves the
    winner in place.
    """
    log = BatchLog(spark, out_dir)
    recs = L.page_records(feed_stream(spark, source, max_files_per_trigger))
    pages = recs.groupBy("url").agg(
        F.max(F.struct("fetched_at", "line_id", "text")).alias("_w"), F.count(F.lit(1)).alias("n_fetches")
    ).select("url", "_w.line_id", "_w.fetched_at", "_w.text", "n_fetches")
    _run_updates(pages, log, checkpoint_dir, "latest_pages")
    return current_table(log, PAGE_UPDATES_SCHEMA, ["url"], ["line_id", "fetched_at", "text", "n_fetches"])


def stream_latest_page_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-latest-pages", None, None)
    return run_latest_page_upsert(spark, f"{tables_dir}/{L.PAGES}.parquet", out, ck)


# ------------------------------------------------------------------ first-seen hashtags

FIRST_SCHEMA = "hashtag string, line_id long, collection string, arrived_at timestamp"


def run_first_seen_hashtags(spark, source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Announce every tag once, at the smallest line_id whose text holds it."""
    log = BatchLog(spark, out_dir + "/announced")
    recs = L.tweet_records(feed_stream(spark, source, max_files_per_trigger))
    rows = recs.select(F.explode(F.array_distinct(T.hashtags("text"))).alias("hashtag"), "line_id", "collection", "arrived_at")
    _run_first_occurrences(rows, ["hashtag"], ["collection", "arrived_at"], log, Snapshots(spark, out_dir + "/marks"),
                           checkpoint_dir, "first_seen")
    return log.read(FIRST_SCHEMA)


def stream_first_seen_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-first-seen", None, None)
    return run_first_seen_hashtags(spark, f"{tables_dir}/{L.TWEETS}.parquet", out, ck)


# Reference SQL (DuckDB): after the whole feed, each streaming table equals a batch computation.

STREAM_USER_BAGS_SQL = f"""
SELECT "user", list_sort(flatten(list(tags))) AS tags, count(*) AS n_lines, max(line_id) AS last_line_id
FROM {Q.post_records()} GROUP BY "user"
"""

STREAM_FIRST_COPIES_SQL = """
SELECT min(line_id) AS line_id, collection, arg_min(arrived_at, line_id) AS arrived_at, value
FROM tweet_lines WHERE value IS NOT NULL AND length(value) > 0 GROUP BY collection, value
"""

FIRST_SEEN_SQL = f"""
WITH t AS (SELECT line_id, collection, arrived_at, unnest(list_distinct({Q.tags('text')})) AS hashtag FROM {Q.tweet_records()})
SELECT hashtag, min(line_id) AS line_id, arg_min(collection, line_id) AS collection, arg_min(arrived_at, line_id) AS arrived_at
FROM t GROUP BY hashtag
"""

HOURLY_WINDOWS_SQL = f"""
WITH r AS (SELECT arrived_at, {Q.utc_z(Q.field('value', Q.TAB, 2))} AS created_at, {Q.tags(Q.field('value', Q.TAB, 1))} AS tags
           FROM tweet_lines WHERE value IS NOT NULL AND {Q.n_fields('value', Q.TAB)} >= 4),
t AS (SELECT date_trunc('hour', created_at) AS hour, unnest(tags) AS hashtag FROM r
      WHERE created_at IS NOT NULL AND arrived_at <= created_at + INTERVAL 2 HOUR)
SELECT hour, hashtag, count(*) AS n FROM t GROUP BY ALL
"""
