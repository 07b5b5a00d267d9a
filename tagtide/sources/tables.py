"""Readers for the service's tables stored as Parquet.

Each reader takes a path and returns a lazy DataFrame; projections and
filters applied later reach the Parquet scan (column pruning, pushed
filters), so readers never select or cache on their own.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The tables the service keeps, by name.
TABLES = (
    "feed_lines",
    "topic_messages",
    "consumer_offsets",
    "archive_records",
    "legacy_archive",
    "stored_trends",
    "arrival_log",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines: ``file_name, landed_at, value``."""
    return read_table(spark, tables_dir, "feed_lines")


def read_topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic rows with the topic source's envelope columns, kept as a table."""
    return read_table(spark, tables_dir, "topic_messages")


def read_consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")


def read_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed archive rows: ``timestamp long, hashtags array<string>, dt date``."""
    return read_table(spark, tables_dir, "archive_records")


def read_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows in the old per-column encoded layout."""
    return read_table(spark, tables_dir, "legacy_archive")


def read_stored_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_trends")


def read_arrival_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with the time at which each one arrived."""
    return read_table(spark, tables_dir, "arrival_log")


def read_or_empty(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """The rows stored at ``path``, or none when nothing was written there yet."""
    try:
        return spark.read.format(fmt).schema(ddl).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)
