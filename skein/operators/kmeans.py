"""Euclidean k-means on vector columns, with the model kept as a table.

Training is ``pyspark.ml.clustering.KMeans`` (k-means|| start).  Around it:

* the centres are exposed as a table ``(cluster, center)``, read from the
  saved model, so later jobs can score new rows without retraining;
* cluster sizes and the within-cluster sum of squared distances of the
  final centres are computed from per-cluster aggregates
  (``sum ||x||^2 - 2 c.sum(x) + n ||c||^2``): (index, value) aggregates for
  sparse features, ``Summarizer`` statistics for dense word vectors.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import vectors as V
from skein.session import fresh_dir


# Fewest partitions of the training rows.  The start centres depend on their number, so it follows the rows and not the cores.
TRAINING_PARTITIONS = 16
# Rows that one training task holds at most, on average.
ROWS_PER_TASK = 250_000


def training_tasks(rows: DataFrame, least: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that share the training rows: ``least``, or more where they would hold over ``rows_per_task`` each."""
    return max(least, math.ceil(rows.count() / rows_per_task))


def fit(df: DataFrame, k: int, max_iter: int, seed: int = 42, features_col: str = "features", init_steps: int = 2,
        tol: float = 1e-4, order: str | None = None, partitions: int = TRAINING_PARTITIONS) -> KMeansModel:
    """Train k-means; the input is cached by the estimator while it iterates.

    With ``order``, a unique column, the rows are dealt to ``partitions`` by it
    and sorted, so the same rows give the same centres on any cluster.  Large
    inputs get more partitions, see :func:`training_tasks`.
    """
    if order is not None:
        df = df.select(order, features_col).repartition(training_tasks(df, partitions), order).sortWithinPartitions(order)
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col, initSteps=init_steps, tol=tol, predictionCol="_pred")
    return km.fit(df)


def assign(model: KMeansModel, df: DataFrame, features_col: str = "features", out: str = "cluster") -> DataFrame:
    """Add the 0-based index of the nearest centre (the lowest index on ties)."""
    m = model.copy()
    m.setFeaturesCol(features_col)
    m.setPredictionCol("_pred")
    return m.transform(df).withColumn(out, F.col("_pred").cast("int")).drop("_pred")


def save(model: KMeansModel, path: str) -> str:
    """Save the model to a new folder (an existing folder is refused)."""
    model.write().save(path)
    return path


def centres_table(spark: SparkSession, model: KMeansModel, path: str | None = None) -> DataFrame:
    """Save the model to ``path`` (or a new work folder) and return its centres as a table (cluster, center)."""
    return load_centres(spark, save(model, path or fresh_dir(spark, "kmeans-model")))


def load_centres(spark: SparkSession, path: str) -> DataFrame:
    """Centres of a model saved by :func:`centres_table`."""
    data = spark.read.parquet(path + "/data")
    return data.select(F.col("clusterIdx").cast("int").alias("cluster"), F.col("clusterCenter").alias("center"))


def sizes(assigned: DataFrame, cluster_col: str = "cluster", by: list[str] | None = None) -> DataFrame:
    """Members per cluster; clusters without members have no row."""
    keys = (by or []) + [cluster_col]
    return assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def cluster_costs(assigned: DataFrame, centres: DataFrame, features_col: str = "features", cluster_col: str = "cluster", by: list[str] | None = None) -> DataFrame:
    """Per cluster: n and the sum of squared distances of members to their centre.

    ``centres`` has columns (by..., cluster, center) with ML vectors.
    """
    by = by or []
    keys = by + [cluster_col]
    pts = assigned.select(*keys, F.col(features_col).alias("_x"))
    per = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(V.sq_norm("_x")).alias("_sx2")
    )
    sums = (
        pts.select(*keys, F.explode(V.entries("_x")).alias("_e"))
        .groupBy(*keys, F.col("_e.i").alias("i"))
        .agg(F.sum("_e.v").alias("_s"))
    )
    cents = centres.select(*by, F.col("cluster").alias(cluster_col), F.col("center"))
    cent_entries = (
        cents.select(*keys, F.explode(V.entries("center")).alias("_e"))
        .where(F.col("_e.v") != 0.0)
        .select(*keys, F.col("_e.i").alias("i"), F.col("_e.v").alias("_c"))
    )
    cross = sums.join(cent_entries, keys + ["i"]).groupBy(*keys).agg(F.sum(F.col("_s") * F.col("_c")).alias("_xc"))
    cnorm = cents.select(*keys, V.sq_norm("center").alias("_c2"))
    out = (
        per.join(cnorm, keys, "left")
        .join(cross, keys, "left")
        .select(
            *keys,
            "n",
            F.greatest(
                F.lit(0.0),
                F.col("_sx2") - 2.0 * F.coalesce("_xc", F.lit(0.0)) + F.col("n") * F.coalesce("_c2", F.lit(0.0)),
            ).alias("cost"),
        )
    )
    return out


def summary_costs(assigned: DataFrame, centres: DataFrame, features_col: str = "features",
                  cluster_col: str = "cluster") -> DataFrame:
    """Per-cluster n and cost of dense vectors, from Summarizer statistics.

    For each cluster the count, the sum of members and the per-dimension L2
    norm over members are aggregated (compiled, combined on the map side);
    then cost = sum_d norm_d^2 - 2 c.sum + n ||c||^2 for the k clusters.
    """
    import numpy as np
    from pyspark.ml.stat import Summarizer

    stats = assigned.groupBy(cluster_col).agg(
        Summarizer.metrics("count", "sum", "normL2").summary(F.col(features_col)).alias("s")
    ).collect()
    cent = {r["cluster"]: r["center"].toArray() for r in centres.select("cluster", "center").collect()}
    rows = []
    for r in stats:
        c = cent[r[cluster_col]]
        total = r["s"]["sum"].toArray()
        l2 = r["s"]["normL2"].toArray()
        n = int(r["s"]["count"])
        cost = float(np.dot(l2, l2) - 2.0 * np.dot(c, total) + n * np.dot(c, c))
        rows.append((int(r[cluster_col]), n, max(cost, 0.0)))
    spark = assigned.sparkSession
    return spark.createDataFrame(rows, f"{cluster_col} int, n long, cost double")


def total_cost(costs: DataFrame, by: list[str] | None = None, name: str = "wssse") -> DataFrame:
    by = by or []
    return costs.groupBy(*by).agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias(name))


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """At most ``n`` rows in a repeatable order (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)
