"""Repair archived event times that came in seconds or microseconds instead of milliseconds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.time import archive_dt

REPAIRED_DDL = "timestamp bigint, hashtags array<string>, unit string, dt date"


def repair_timestamps(records: DataFrame, period_start_ms: int, period_end_ms: int) -> DataFrame:
    """``timestamp, hashtags, dt, unit``: event times in milliseconds, by the unit that puts them in the period.

    The period includes its start and not its end.  A value that no unit puts
    there keeps its ``timestamp`` and has a null ``unit``.  The bounds are
    converted rather than the values, so that huge values can't overflow.
    """
    ts = F.col("timestamp")

    def within(start: int, end: int):
        return (ts >= F.lit(start)) & (ts < F.lit(end))

    unit = (
        F.when(within(period_start_ms, period_end_ms), "ms")
        # The first whole second at or after each bound.
        .when(within(-(-period_start_ms // 1000), -(-period_end_ms // 1000)), "s")
        .when(within(period_start_ms * 1000, period_end_ms * 1000), "us")
    )
    in_ms = F.when(F.col("unit") == "s", F.try_multiply(ts, F.lit(1000))).when(F.col("unit") == "us", F.expr("timestamp div 1000"))
    repaired = records.select("timestamp", "hashtags", unit.alias("unit"))
    repaired = repaired.withColumn("timestamp", F.coalesce(in_ms, ts))
    return repaired.select("timestamp", "hashtags", archive_dt("timestamp").alias("dt"), "unit")


def repair_archive(spark: SparkSession, records: DataFrame, root: str, period_start_ms: int, period_end_ms: int) -> DataFrame:
    """Write the repaired archive by ``dt``, and records of unknown unit to ``root/quarantine`` too; return the archive."""
    archive = os.path.join(root, "archive")
    repaired = repair_timestamps(records, period_start_ms, period_end_ms)
    repaired.hint("rebalance", F.col("dt")).write.partitionBy("dt").parquet(archive)
    written = spark.read.schema(REPAIRED_DDL).parquet(archive).select("timestamp", "hashtags", "dt", "unit")
    written.where(F.col("unit").isNull()).write.parquet(os.path.join(root, "quarantine"))
    return written
