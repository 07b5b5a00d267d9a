"""Kept totals per window, revised by signed changes.

A run adds its changes to the latest totals of the windows that they touch and
writes the result to a folder of its own, ``run=<number>``.  A window's totals are
those of the last run that touched it.  No run alters what an earlier one wrote,
so a run that failed can be repeated, and repeating any run gives the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.tables import read_or_empty


def window_runs(spark: SparkSession, path: str, windows: Sequence[int], before: int | None = None) -> DataFrame:
    """``window_start_ms, run``: the runs that touched each of the windows, from the names of their folders."""
    stored = read_or_empty(spark, path, "run bigint, window_start_ms bigint").where(F.col("window_start_ms").isin(*windows))
    return (stored if before is None else stored.where(F.col("run") < before)).distinct()


def read_totals(
    spark: SparkSession, path: str, windows: Sequence[int], keys: str = "hashtag string", before: int | None = None
) -> DataFrame:
    """``window_start_ms``, the keys and ``mentions`` of some windows, as of now or as they were before a run.

    Only the last folder of each window is read.  The driver holds one number for each window.
    """
    totals = read_or_empty(spark, path, f"{keys}, mentions bigint, run bigint, window_start_ms bigint")
    by_run: dict[int, list[int]] = {}
    for row in window_runs(spark, path, windows, before).groupBy("window_start_ms").agg(F.max("run").alias("run")).collect():
        by_run.setdefault(row["run"], []).append(row["window_start_ms"])
    latest = [(F.col("run") == run) & F.col("window_start_ms").isin(*starts) for run, starts in by_run.items()]
    return totals.where(reduce(or_, latest, F.lit(False))).where("hashtag is not null").drop("run")


def revise_totals(spark: SparkSession, changes: DataFrame, root: str, run: int, keys: str = "hashtag string") -> list[int]:
    """Add ``changes`` (``window_start_ms``, the keys, ``mentions`` above or below 0) to the totals in ``root/totals``.

    ``hashtag`` is one of the keys.  Returns the starts of the windows that changed; their number
    is bounded by the period, not by the records.
    """
    names = [key.split()[0] for key in keys.split(", ")]
    changes.select("window_start_ms", *names, "mentions").write.mode("overwrite").parquet(f"{root}/changes/run={run}")
    changes = spark.read.schema(f"window_start_ms bigint, {keys}, mentions bigint").parquet(f"{root}/changes/run={run}")
    touched = [row["window_start_ms"] for row in changes.select("window_start_ms").distinct().collect()]
    if not touched:
        return []
    before = read_totals(spark, f"{root}/totals", touched, keys, before=run)
    revised = before.unionByName(changes).groupBy("window_start_ms", *names).agg(F.sum("mentions").alias("mentions"))
    # A row without a tag stands for the window itself, which may have lost all its mentions.
    marks = spark.createDataFrame([(start,) for start in touched], "window_start_ms bigint")
    revised = revised.where("mentions != 0").unionByName(marks, allowMissingColumns=True)
    writer = revised.hint("rebalance", F.col("window_start_ms")).write.mode("overwrite").partitionBy("window_start_ms")
    writer.parquet(f"{root}/totals/run={run}")
    return touched
