"""Keep the trend store current while records arrive, many of them late.

Each day's arrivals are counted once and added to the kept totals of the
windows that they touch.  Only those windows are ranked again and replaced in the
store.  Running a day again gives the same totals, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.time import DAY_MS, utc_date
from tagtide.operators.mentions import rank_within, windowed_counts
from tagtide.plans.totals import read_totals, revise_totals, window_runs
from tagtide.sinks.trend_store import replace_folders
from tagtide.sources.tables import read_or_empty

EPOCH = dt.date(1970, 1, 1)
STORE_DDL = "hashtag string, mentions bigint, rank bigint, revisions bigint, last_arrival_day date, window_start_ms bigint"


def land_by_day(log: DataFrame, path: str) -> list[dt.date]:
    """Write an arrival log in one folder for each UTC day of ``arrived_at``; return the days in order."""
    landed = log.select("timestamp", "hashtags", utc_date(F.unix_millis("arrived_at")).alias("arrival_day"))
    landed.hint("rebalance", F.col("arrival_day")).write.partitionBy("arrival_day").parquet(path)
    stored = log.sparkSession.read.schema("arrival_day date").parquet(path)
    return [row["arrival_day"] for row in stored.distinct().orderBy("arrival_day").collect()]


def read_revised_store(spark: SparkSession, root: str) -> DataFrame:
    """``window_start_ms, hashtag, mentions, rank, revisions, last_arrival_day`` of every window."""
    store = read_or_empty(spark, os.path.join(root, "store"), STORE_DDL)
    return store.select("window_start_ms", "hashtag", "mentions", "rank", "revisions", "last_arrival_day")


def add_arrivals(
    spark: SparkSession, arrivals: DataFrame, day: dt.date, root: str, duration_ms: int = DAY_MS, k: int = 10
) -> None:
    """Bring the store under ``root`` up to date with the records that arrived on ``day``.

    ``revisions`` counts the arrival days that brought a window mentions, and
    ``last_arrival_day`` is the latest of them.
    """
    counted = windowed_counts(arrivals, duration_ms)
    touched = revise_totals(spark, counted, root, run=(day - EPOCH).days)
    if not touched:
        return
    totals = f"{root}/totals"
    last_day = F.date_from_unix_date(F.max("run").cast("int")).alias("last_arrival_day")
    days = window_runs(spark, totals, touched).groupBy("window_start_ms").agg(F.count("run").alias("revisions"), last_day)
    ranked = rank_within(read_totals(spark, totals, touched), k, ["window_start_ms"])
    replace_folders(ranked.join(days, "window_start_ms"), os.path.join(root, "store"), "window_start_ms")


def replay_arrivals(spark: SparkSession, log: DataFrame, root: str, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """Take an arrival log day by day, in order; return the store after the last day."""
    landed = os.path.join(root, "arrivals")
    days = land_by_day(log, landed)
    arrivals = read_or_empty(spark, landed, "timestamp bigint, hashtags array<string>, arrival_day date")
    for day in days:
        add_arrivals(spark, arrivals.where(F.col("arrival_day") == F.lit(day)), day, root, duration_ms, k)
    return read_revised_store(spark, root)
