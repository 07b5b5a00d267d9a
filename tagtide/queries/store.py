"""Trend-store jobs: write, recompute, document shape, validation and drift."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.time import DAY_MS
from tagtide.plans import arrivals, service, store
from tagtide.session import scratch_path
from tagtide.sinks.documents import DOCUMENT_DDL, upsert_documents
from tagtide.sinks.trend_store import read_store, replace_windows, seed_store
from tagtide.sources.tables import read_archive_records, read_arrival_log, read_feed_lines, read_stored_trends

RECOMPUTE_FROM_MS = 1_705_276_800_000  # 2024-01-15 00:00 UTC


def _seeded_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = scratch_path(spark, name)
    seed_store(read_stored_trends(spark, tables_dir), path)
    return path


def write_trends_replace_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store fresh daily top-ten trends over the existing store; return the store after the write."""
    path = _seeded_store(spark, tables_dir, "trend-store")
    replace_windows(store.fresh_trends(read_archive_records(spark, tables_dir), DAY_MS, 10), path)
    return read_store(spark, path)


def recompute_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute windows ending after 2024-01-15 00:00 UTC into the store; return the store."""
    path = _seeded_store(spark, tables_dir, "trend-store")
    store.recompute_into_store(spark, read_archive_records(spark, tables_dir), path, RECOMPUTE_FROM_MS, DAY_MS, 10)
    return read_store(spark, path)


def trend_documents_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top ten as one document per window, upserted by ``_id``; return the stored documents."""
    path = scratch_path(spark, "trend-documents")
    upsert_documents(store.trend_documents(read_archive_records(spark, tables_dir)), path)
    return spark.read.schema(DOCUMENT_DDL).parquet(path).select("_id", "window_end_ms", "trends")


def validate_trend_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored window: repeats, rank sequence, order and bounds checks."""
    return store.validate_store(read_stored_trends(spark, tables_dir))


def trend_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily trends against trends recomputed from the archive."""
    return store.trend_drift(read_archive_records(spark, tables_dir), read_stored_trends(spark, tables_dir))




def feed_to_trend_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines to stored daily top tens, each post counted once and withdrawn posts left out."""
    return service.feed_to_trend_store(spark, read_feed_lines(spark, tables_dir), scratch_path(spark, "service"))


def refresh_trends_with_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top tens kept current day by day, revising only the windows that each day's arrivals touch."""
    return arrivals.replay_arrivals(spark, read_arrival_log(spark, tables_dir), scratch_path(spark, "arrivals"))
