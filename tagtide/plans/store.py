"""Trend-store jobs: store fresh trends, recompute from a point in time, check and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.time import DAY_MS
from tagtide.operators.analytics import daily_documents
from tagtide.operators.joins import join_small
from tagtide.operators.mentions import trends
from tagtide.session import scratch_path
from tagtide.sinks.trend_store import TREND_COLUMNS, read_store, replace_windows, tombstones


def fresh_trends(records: DataFrame, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    return trends(records, duration_ms, k)


def trends_since(records: DataFrame, from_ms: int, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """Top k of every window ending after ``from_ms``, counted over the whole archive.

    Only records from the start of the window holding ``from_ms`` are read;
    that bound reaches the scan as a pushed filter, so earlier files and row
    groups are skipped.
    """
    first_start = from_ms - from_ms % duration_ms  # Python's % floors, so this holds for any from_ms
    scoped = records.where(F.col("timestamp") >= F.lit(first_start))
    return trends(scoped, duration_ms, k)


def store_after_replace(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a store holds after ``fresh`` replaced the windows it contains."""
    kept = stored.join(fresh.select("window_start_ms").distinct(), "window_start_ms", "left_anti")
    return kept.select(*TREND_COLUMNS).unionByName(fresh.select(*TREND_COLUMNS))


def recompute_into_store(
    spark: SparkSession, records: DataFrame, store_path: str, from_ms: int, duration_ms: int = DAY_MS, k: int = 10
) -> DataFrame:
    """Replace the store's windows that end after ``from_ms`` with trends recomputed from the archive.

    Stored windows in that range that no longer hold a timed mention are
    emptied with a tombstone.  Their keys (one per window, bounded by the
    period, not the data) are read before the write, so the store is never
    read and overwritten by the same job.
    """
    # Written once and read back, so that the archive is aggregated once.
    path = scratch_path(spark, "fresh-trends")
    trends_since(records, from_ms, duration_ms, k).write.parquet(path)
    fresh = read_store(spark, path)
    stored = read_store(spark, store_path).where(F.col("window_end_ms") > from_ms)
    stale = stored.select("window_start_ms", "window_end_ms").distinct().join(
        fresh.select("window_start_ms").distinct(), "window_start_ms", "left_anti"
    )
    gone = [(r["window_start_ms"], r["window_end_ms"]) for r in stale.collect()]
    replace_windows(fresh.unionByName(tombstones(spark, gone)) if gone else fresh, store_path)
    return fresh


def validate_store(stored: DataFrame, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """Per window: repeats, rank sequence, rank order against mentions, window bounds."""
    per_window = stored.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("hashtag").alias("distinct_hashtags"),
        F.min(
            (F.col("window_end_ms") == F.col("window_start_ms") + F.lit(duration_ms))
            & (F.pmod("window_start_ms", F.lit(duration_ms)) == 0)
        ).alias("end_ok"),
    )
    distinct = stored.select(*TREND_COLUMNS).distinct()
    w = Window.partitionBy("window_start_ms").orderBy(F.col("mentions").desc(), F.col("hashtag").asc())
    ordered = distinct.withColumn("expected", F.row_number().over(w))
    checks = ordered.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("rank").alias("ranks"),
        F.min("rank").alias("lo"),
        F.max("rank").alias("hi"),
        F.min(F.col("rank") == F.col("expected")).alias("order_ok"),
    )
    ranks_ok = (
        (F.col("n") <= k) & (F.col("ranks") == F.col("n")) & (F.col("lo") == 1) & (F.col("hi") == F.col("n"))
    )
    return per_window.join(checks, "window_start_ms").select(
        "window_start_ms",
        "rows",
        "distinct_hashtags",
        (F.col("rows") - F.col("n")).alias("duplicate_rows"),
        ranks_ok.alias("ranks_ok"),
        "order_ok",
        "end_ok",
    )


def trend_drift(records: DataFrame, stored: DataFrame, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """For each stored window: tags kept, added (fresh only) or dropped (stored only), with both ranks."""
    old = stored.select(*TREND_COLUMNS).distinct().select(
        "window_start_ms", "hashtag", F.col("rank").alias("stored_rank"), F.col("mentions").alias("stored_mentions")
    )
    windows = old.select("window_start_ms").distinct()
    new = join_small(trends(records, duration_ms, k), windows, ["window_start_ms"], "left_semi").select(
        "window_start_ms", "hashtag", F.col("rank").alias("fresh_rank"), F.col("mentions").alias("fresh_mentions")
    )
    both = old.join(new, ["window_start_ms", "hashtag"], "full")
    status = (
        F.when(F.col("stored_rank").isNull(), F.lit("added"))
        .when(F.col("fresh_rank").isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return both.select(
        "window_start_ms", "hashtag", "stored_rank", "stored_mentions", "fresh_rank", "fresh_mentions", status.alias("status")
    )


def trend_documents(records: DataFrame, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """Top k per window as one document per window keyed by ``_id``."""
    return daily_documents(trends(records, duration_ms, k))
