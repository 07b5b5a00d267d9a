"""Trend jobs over the archive: mentions, counts, windows and top-k rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.time import DAY_MS, HOUR_MS, WEEK_MS
from tagtide.operators import mentions as m
from tagtide.operators.rankings import fading_trends, hourly_weights, settling_times
from tagtide.sources.tables import read_archive_records, read_arrival_log

HALF_LIFE_MS = 6 * HOUR_MS
#: The first and the last full hour to rank: 2024-01-01 01:00 to 2024-01-31 00:00 UTC.
TRENDING_HOURS_MS = (1_704_070_800_000, 1_706_659_200_000)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_records(spark, tables_dir)


def daily_top3_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most mentioned hashtags of each UTC day."""
    return m.trends(_archive(spark, tables_dir), DAY_MS, 3)


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mention with its record's event time (null kept)."""
    return m.explode_hashtags(_archive(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time mentions of every tag."""
    return m.hashtag_counts(_archive(spark, tables_dir))


def windowed_counts_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per tag in hourly tumbling windows."""
    return m.windowed_counts(_archive(spark, tables_dir), HOUR_MS)


def windowed_counts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per tag in one-hour windows sliding every fifteen minutes."""
    return m.windowed_counts(_archive(spark, tables_dir), HOUR_MS, 15 * 60_000)


def top_trends_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten tags of each hourly window."""
    return m.trends(_archive(spark, tables_dir), HOUR_MS, 10)


def top_trends_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten tags over the whole archive, whatever the timestamps."""
    return m.top_trends_overall(m.hashtag_counts(_archive(spark, tables_dir)), 10)


def weekly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten tags of each seven-day window (weeks start on Thursday, as epoch 0 did)."""
    return m.trends(_archive(spark, tables_dir), WEEK_MS, 10)


def trending_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten of every hour of the service period, by mentions whose weight halves every six hours."""
    weights = hourly_weights(read_archive_records(spark, tables_dir), HALF_LIFE_MS, *TRENDING_HOURS_MS)
    return fading_trends(weights, HALF_LIFE_MS, *TRENDING_HOURS_MS, k=10)


def trend_settling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how often its top ten changed while records arrived, and when for the last time."""
    return settling_times(read_arrival_log(spark, tables_dir), k=10)
