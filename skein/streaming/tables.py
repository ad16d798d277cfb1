"""Batch-keyed tables that make ``foreachBatch`` outputs exactly once.

A streaming query may run a micro-batch again after a failure, with the same
batch id and the same input.  Outputs written here are keyed by batch id:

* :class:`BatchLog` appends one set of rows per batch (an append-only table),
  and can keep a snapshot of its latest row per key, after which only newer
  batches are read;
* :class:`Snapshots` stores one full version of a keyed table per batch
  (the result of merging that batch into the previous version).

Each write goes to a new attempt folder; an attempt counts once Spark has
committed it (its ``_SUCCESS`` marker exists), and a batch that already has
a committed attempt is skipped.  Nothing is ever deleted, so a crash in the
middle of a write leaves only an uncommitted folder that readers ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import hadoop_fs, list_dirs

_BATCH = "batch="
_ATTEMPT = "attempt="
# Batches after which a log of changed rows gets a new snapshot.
COMPACT_AFTER = 50


def _committed_attempt(spark: SparkSession, batch_path: str) -> str | None:
    fs, _ = hadoop_fs(spark, batch_path)
    jvm = spark.sparkContext._jvm
    for name in list_dirs(spark, batch_path):
        if name.startswith(_ATTEMPT):
            p = f"{batch_path}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p + "/_SUCCESS")):
                return p
    return None


class _BatchKeyed:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def _key(batch_id: int | str) -> str:
        return f"{batch_id:012d}" if isinstance(batch_id, int) else batch_id

    def _batch_path(self, batch_id: int | str) -> str:
        return f"{self.root}/{_BATCH}{self._key(batch_id)}"

    def committed(self, after: str = "") -> list[tuple[str, str]]:
        """(batch name, attempt path) of every committed batch past ``after``, in order of the names; numbers are padded with zeros."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith(_BATCH) and name[len(_BATCH):] > after:
                att = _committed_attempt(self.spark, f"{self.root}/{name}")
                if att:
                    out.append((name[len(_BATCH):], att))
        return sorted(out)

    def has(self, batch_id: int | str) -> bool:
        return _committed_attempt(self.spark, self._batch_path(batch_id)) is not None

    def write(self, df: DataFrame, batch_id: int | str, partition_by: list[str] | None = None) -> bool:
        """Write ``df`` for ``batch_id`` unless that batch is already committed."""
        if self.has(batch_id):
            return False
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self._batch_path(batch_id)}/{_ATTEMPT}{uuid.uuid4().hex}")
        return True


class BatchLog(_BatchKeyed):
    """Append-only table: the union of every committed batch.

    A log of changed rows, of which the latest row per key counts, can be
    compacted.  It is then its newest snapshot and the batches after that.
    """

    def _parts(self, before: int | str | None = None) -> tuple[str, list[tuple[str, str]]]:
        """The batch of the newest snapshot, and the snapshot and later batches, as :meth:`committed` gives them."""
        early = lambda found: [x for x in found if before is None or x[0] < self._key(before)]
        snapshot = early(_BatchKeyed(self.spark, self.root + "/snapshots").committed())[-1:]
        last = snapshot[0][0] if snapshot else ""
        return last, snapshot + early(self.committed(last))

    def compact(self, schema: str, keys: list[str], values: list[str]) -> None:
        """Store the latest row per key as a snapshot, if ``COMPACT_AFTER`` batches have come since the last one.

        Call it between runs of the stream.  The batches stay, so a stop
        before the snapshot is complete loses nothing.
        """
        last, parts = self._parts()
        if len([b for b, _ in parts if b > last]) >= COMPACT_AFTER:
            latest = self.read(schema).groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_l"))
            _BatchKeyed(self.spark, self.root + "/snapshots").write(latest.select(*keys, "_l.*"), parts[-1][0])

    def read(self, schema: str, before: int | str | None = None) -> DataFrame:
        paths = [p for _, p in self._parts(before)[1]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Snapshots(_BatchKeyed):
    """A keyed table kept as one full version per merged batch."""

    def latest(self, schema: str, before: int | str | None = None) -> DataFrame | None:
        versions = [p for b, p in self.committed() if before is None or b < self._key(before)]
        if not versions:
            return None
        return self.spark.read.schema(schema).parquet(versions[-1])

    def current(self, schema: str) -> DataFrame:
        got = self.latest(schema)
        return got if got is not None else self.spark.createDataFrame([], schema)
