"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_date(ts: str | Column, spark: SparkSession) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, tz))


def utc_hour(ts: str | Column, spark: SparkSession) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_timestamp(c) / 3600) * 3600)
