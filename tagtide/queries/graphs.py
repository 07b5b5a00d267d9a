"""Graph and forecasting jobs over the archive's co-occurrence structure and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import forecast, graph
from tagtide.operators.rankings import frequent_tag_sets
from tagtide.queries.analytics import SERVICE_FIRST_DAY, SERVICE_LAST_DAY
from tagtide.sources.tables import read_archive_records, read_arrival_log

MIN_RECORDS = 5


def hashtag_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of tags joined in at least five records."""
    return graph.connected_components(spark, read_archive_records(spark, tables_dir), MIN_RECORDS)


def hashtag_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of tags in the weighted co-occurrence graph."""
    return graph.pagerank(spark, read_archive_records(spark, tables_dir), MIN_RECORDS, damping=0.85)


def hashtag_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic clusters of tags by the company they keep."""
    return graph.topic_clusters(spark, read_archive_records(spark, tables_dir), MIN_RECORDS)


def forecast_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast for the hundred leading tags, from the service period's history."""
    return forecast.forecast_next_day(read_archive_records(spark, tables_dir), SERVICE_FIRST_DAY, SERVICE_LAST_DAY)


def frequent_hashtag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more tags that at least three records, and one in 5,000, hold together."""
    return frequent_tag_sets(read_arrival_log(spark, tables_dir))
