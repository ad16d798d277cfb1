"""Sets of tables that a rerun replaces.

Each run writes all its tables below a new version folder and marks the version
complete at the end.  Readers take the latest complete version, so they never
see a half-written one, and a rerun after a stop replaces the result instead of
adding to it.  This needs no rename, so it also holds on object stores.
Older versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skein.session import hadoop_fs, list_dirs, path_exists
from skein.sources.sinks import write_table

COMPLETE = "_COMPLETE"


def replace_tables(root: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write ``tables`` as the new version of ``root`` and return the path of each."""
    root, spark = root.rstrip("/"), next(iter(tables.values())).sparkSession
    known = [int(v[1:9]) for v in list_dirs(spark, root) if v[:1] == "v" and v[1:9].isdigit()]
    version = f"{root}/v{max(known, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    paths = {name: write_table(df, f"{version}/{name}", (partition_by or {}).get(name)) for name, df in tables.items()}
    fs, mark = hadoop_fs(spark, f"{version}/{COMPLETE}")
    fs.create(mark, False).close()
    return paths


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of each table in the latest complete version of ``root`` (none yet: empty)."""
    root = root.rstrip("/")
    for version in reversed(list_dirs(spark, root)):
        if version.startswith("v") and path_exists(spark, f"{root}/{version}/{COMPLETE}"):
            return {name: f"{root}/{version}/{name}" for name in list_dirs(spark, f"{root}/{version}")}
    return {}
