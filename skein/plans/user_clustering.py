"""Clustering users by the hashtags of their posts.

Each user is one document: the bag of all tags of all their lines.  The bag
is never materialised for clustering; tags are counted per (user, tag) and
hashed into 2^20 buckets, so a very active user is combined on the map side
and its vector holds at most one entry per bucket.  Features are hashed
TF-IDF without normalising; k-means runs for up to 20 rounds.  Two costs are
reported: on the TF-IDF features, and the same centres measured on raw
bucket counts with every user re-assigned to its nearest centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import vectors as V
from skein.operators import hashtags as H
from skein.operators import kmeans as KM
from skein.operators import tfidf as TF
from skein.plans.common import ClusteringRun, one_row, publish, reused
from skein.session import fresh_dir
from skein.plans.tfidf_reports import user_bucket_counts
from skein.sources import lines as L

USER_K = 4
USER_MAX_ITER = 20
USER_MIN_DOC_FREQ = 1000
PRESET_K = 4
PRESET_MIN_DOC_FREQ = 5000


def user_feature_vectors(posts: DataFrame, min_doc_freq: int, path: str,
                         num_features: int = TF.NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Per user: n_tags, kfeatures (TF-IDF), ktf (raw counts) on the weighted buckets, rest2; and the weights.

    ``rest2`` is the squared norm of the user's counts in unweighted buckets,
    which the raw-count cost needs but clustering does not.  Both tables are
    written below the new folder ``path``.
    """
    posts = reused(posts.select("user", "tags"))
    rows = reused(user_bucket_counts(posts, num_features))
    users = posts.groupBy("user").agg(F.sum(F.size("tags")).cast("long").alias("n_tags"))
    weights = TF.bucket_weights(TF.document_frequency(rows), users.count(), min_doc_freq, path + "/weights")
    per_user = rows.join(weights, "bucket", "left").groupBy("user").agg(
        V.sorted_entries("pos", F.col("tf") * F.col("idf")).alias("_all_weighted"),
        V.sorted_entries("pos", F.col("tf")).alias("_all_counts"),
        F.sum(F.when(F.col("pos").isNull(), F.col("tf") * F.col("tf")).otherwise(0)).cast("double").alias("rest2"),
    )
    width = TF.vector_width(weights)
    kept = {name: F.filter(name, lambda e: e.getField("i").isNotNull()) for name in ("_all_weighted", "_all_counts")}
    out = V.write_vectors(
        users.join(per_user, "user", "left").select(
            "user",
            "n_tags",
            V.stored_vector(kept["_all_weighted"], width).alias("kfeatures"),
            V.stored_vector(kept["_all_counts"], width).alias("ktf"),
            F.coalesce("rest2", F.lit(0.0)).alias("rest2"),
        ),
        ["kfeatures", "ktf"],
        path + "/features",
    )
    rows.unpersist()
    posts.unpersist()
    return out, weights


def cluster_users(posts: DataFrame, k: int = USER_K, min_doc_freq: int = USER_MIN_DOC_FREQ,
                  max_iter: int = USER_MAX_ITER, seed: int = 42, partitions: int = KM.TRAINING_PARTITIONS) -> ClusteringRun:
    """Cluster the users of ``posts`` (user, tags) by TF-IDF vectors of their hashtags; training runs in ``partitions`` tasks."""
    spark = posts.sparkSession
    feats, weights = user_feature_vectors(posts, min_doc_freq, fresh_dir(spark, "user-features"))
    model = KM.fit(feats, k, max_iter, seed, "kfeatures", order="user", partitions=partitions)
    centres = KM.centres_table(spark, model)
    assigned = KM.assign(model, feats, "kfeatures")
    cost = KM.total_cost(KM.cluster_costs(assigned, centres, "kfeatures")).first()["wssse"]
    raw = KM.assign(model, feats, "ktf", "raw_cluster")
    raw_kept = KM.total_cost(KM.cluster_costs(raw, centres, "ktf", "raw_cluster")).first()["wssse"]
    rest = feats.select(F.coalesce(F.sum("rest2"), F.lit(0.0))).first()[0]
    costs = one_row(spark, wssse=float(cost), wssse_raw_tf=float(raw_kept + rest))
    return ClusteringRun(
        assignments=assigned, sizes=KM.sizes(assigned), cost=costs, centres=centres, buckets=weights,
        extras={"kmeans": model},
    )


def users_run(spark: SparkSession, tables_dir: str, k: int, min_doc_freq: int, partitions: int = KM.TRAINING_PARTITIONS) -> ClusteringRun:
    raw = L.read_lines(spark, tables_dir, L.POSTS)
    run = cluster_users(L.post_records(raw), k, min_doc_freq, partitions=partitions)
    run.quarantine = L.post_quarantine(raw)
    return run


def cluster_users_by_hashtags_job(spark: SparkSession, tables_dir: str, k: int = USER_K, min_doc_freq: int = USER_MIN_DOC_FREQ) -> DataFrame:
    run = users_run(spark, tables_dir, k, min_doc_freq)
    publish(run, fresh_dir(spark, "user-clusters"))
    return run.assignments.select("user", "n_tags", "cluster")


def cluster_users_by_hashtags_preset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = users_run(spark, tables_dir, PRESET_K, PRESET_MIN_DOC_FREQ)
    publish(run, fresh_dir(spark, "user-clusters-preset"), ("sizes", "quarantine"))
    return run.assignments.select("user", "n_tags", "cluster")


def cluster_profiles(posts: DataFrame, assigned: DataFrame, top: int = 10) -> DataFrame:
    """cluster, n_users, rank, hashtag, n: the most common tags of each user cluster."""
    users = assigned.select("user", "cluster")
    n_users = users.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_users"))
    counts = H.tag_counts(posts, ["user"]).join(users, "user").groupBy("cluster", "hashtag").agg(F.sum("n").alias("n"))
    ranked = H.top_per_group(counts, ["cluster"], "hashtag", top)
    return n_users.join(ranked, "cluster", "left").select("cluster", "n_users", "rank", "hashtag", "n")


def user_cluster_profiles_job(spark: SparkSession, tables_dir: str, k: int = USER_K, min_doc_freq: int = 5) -> DataFrame:
    """Profiles of a user clustering trained with a low threshold, so tags carry weight."""
    posts = L.post_records(L.read_lines(spark, tables_dir, L.POSTS))
    run = cluster_users(posts, k, min_doc_freq)
    return cluster_profiles(posts, run.assignments)
