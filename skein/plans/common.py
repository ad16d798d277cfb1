"""Shared pieces of the clustering jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import vectors as V
from skein.session import work_dir

# Collections a job reads when none is named.
DEFAULT_TWEET_COLLECTION = "harborfire"
DEFAULT_PAGE_COLLECTION = "c1"


@dataclass
class ClusteringRun:
    """Everything one clustering run reports.

    assignments: one row per clustered item with its ``cluster``.
    sizes: (cluster, n), clusters without members have no row.
    cost: one row, ``wssse`` (and any extra costs).
    centres: (cluster, center) as ML vectors.
    quarantine: malformed input lines, when the job reads raw lines.
    model_path: where the fitted model is saved.
    buckets: for hashed features, the weighted buckets and their positions in
      the centres (bucket, pos, idf).
    """

    assignments: DataFrame
    sizes: DataFrame
    cost: DataFrame
    centres: DataFrame
    quarantine: DataFrame | None = None
    model_path: str | None = None
    buckets: DataFrame | None = None
    extras: dict = field(default_factory=dict)


def publish(run: ClusteringRun, out_dir: str, parts=("sizes", "cost", "centres", "quarantine")) -> str:
    """Write a run's reports (sizes, cost, centres, quarantined lines) as tables under a new folder."""
    for name in parts:
        df = getattr(run, name, None)
        if df is None:
            continue
        if name == "centres":
            centre_norms(run).write.mode("errorifexists").parquet(f"{out_dir}/centre_norms")
            df = centre_entries(run)
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return out_dir


def centre_entries(run: ClusteringRun) -> DataFrame:
    """Centres as long rows (cluster, position, value) of their non-zero entries.

    Positions are bucket numbers for hashed features (re-indexed centres are
    mapped back) and vector positions otherwise.
    """
    from pyspark.ml.functions import vector_to_array

    rows = run.centres.select("cluster", F.posexplode(vector_to_array("center")).alias("pos", "value")).where("value != 0")
    if run.buckets is None:
        return rows
    return rows.join(run.buckets, "pos").select("cluster", F.col("bucket").alias("pos"), "value")


def centre_norms(run: ClusteringRun) -> DataFrame:
    """cluster, squared_norm: one row per centre, also for a centre at the origin, which has no entries."""
    return run.centres.select("cluster", V.sq_norm("center").alias("squared_norm"))


def stable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and continue from the copy.

    Cuts the lineage before iterative training, so lost executors are
    recovered from files instead of recomputing the whole chain.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reused(df: DataFrame) -> DataFrame:
    """Keep ``df`` for a few passes (memory, spilling to disk; lost blocks are recomputed)."""
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def one_row(spark: SparkSession, **values) -> DataFrame:
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
