"""Analytics jobs over the archive: daily statistics, co-occurrence, bursts and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import analytics as a
from tagtide.sources.tables import read_archive_records

# The tag every lookup example follows, and the service period of the data.
FOCUS_TAG = "vyntrel"
SERVICE_FIRST_DAY = "2024-01-01"
SERVICE_LAST_DAY = "2024-01-30"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_records(spark, tables_dir)


def rising_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten tags whose mentions grew most over the previous day."""
    return a.rising_hashtags(_archive(spark, tables_dir), k=10)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records mentioning each pair of distinct tags together."""
    return a.hashtag_cooccurrence(_archive(spark, tables_dir))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty tags most often found together with the focus tag."""
    return a.related_hashtags(_archive(spark, tables_dir), FOCUS_TAG, k=20)


def distinct_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: timed records, mentions and distinct tags."""
    return a.distinct_hashtags_per_day(_archive(spark, tables_dir))


def approx_distinct_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, a HyperLogLog estimate of distinct tags."""
    return a.approx_distinct_hashtags_per_day(_archive(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags holding at least one percent of all mentions, from a bounded sketch."""
    return a.approx_heavy_hitters(_archive(spark, tables_dir), phi=0.01)


def approx_mention_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate p50/p90/p99 of mentions per tag."""
    return a.approx_mention_quantiles(_archive(spark, tables_dir))


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags spelt several ways that differ only by case or Unicode composition."""
    return a.tag_spelling_variants(_archive(spark, tables_dir))


def tags_per_record_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records carry each number of tags."""
    return a.tags_per_record_histogram(_archive(spark, tables_dir))


def mention_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's share of the day's mentions."""
    return a.mention_share_daily(_archive(spark, tables_dir))


def new_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sighting of each tag and its mentions that day."""
    return a.new_hashtags_daily(_archive(spark, tables_dir))


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours where a tag's mentions jump far above its previous 24 hours."""
    return a.hashtag_bursts(_archive(spark, tables_dir), min_mentions=20, z=3.0)


def hashtag_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per tag, split by thirty minutes of silence."""
    return a.hashtag_sessions(_archive(spark, tables_dir), gap_ms=1_800_000)


def hashtag_daily_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily series of the hundred most mentioned tags over the service period."""
    return a.hashtag_daily_timeseries(_archive(spark, tables_dir), SERVICE_FIRST_DAY, SERVICE_LAST_DAY, n=100)


def rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day changes of the daily top ten."""
    return a.rank_changes(_archive(spark, tables_dir), k=10)


def mentions_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and mentions by day and hour with subtotals and a grand total."""
    return a.mentions_rollup(_archive(spark, tables_dir))


def records_with_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records holding the focus tag on 2024-01-10 (UTC)."""
    return a.records_with_hashtag(_archive(spark, tables_dir), FOCUS_TAG, 1_704_844_800_000, 1_704_931_200_000)


def hashtag_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules between tags with support of at least 100 records."""
    return a.hashtag_association_rules(_archive(spark, tables_dir), min_support=100)


def case_folded_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top ten with spellings folded by case and Unicode composition."""
    return a.case_folded_trends(_archive(spark, tables_dir), k=10)


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date partition: rows, nulls, empty lists, null elements, repeats and date mismatches."""
    return a.archive_quality_report(_archive(spark, tables_dir))


def trend_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each tag stayed in the daily top ten, its best rank and peak mentions."""
    return a.trend_lifetimes(_archive(spark, tables_dir), k=10)


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed records, mentions and distinct tags by UTC hour of day."""
    return a.hourly_activity_profile(_archive(spark, tables_dir))
