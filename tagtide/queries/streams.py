"""Structured Streaming jobs run over the tables' files until everything landed is processed.

Each run uses ``availableNow``: it drains what has landed, commits, and
stops; running again continues from the checkpoint.  The functions return
what the job's sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json import MESSAGE_DDL
from tagtide.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from tagtide.plans.apps import run_service
from tagtide.session import scratch_path
from tagtide.sinks.trend_store import read_store
from tagtide.streaming import ingest
from tagtide.streaming import trends as st
from tagtide.streaming.runner import await_all, table_stream
from tagtide.streaming.sessions import read_sessions, start_sessions_sink
from tagtide.streaming.withdrawals import read_post_archive, start_post_archive

TOPIC = "tweets"


def _decoded_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    msgs = spark.read.schema("key binary, value binary").parquet(topic_path)
    return msgs.select(F.from_json(F.col("value").cast("string"), MESSAGE_DDL).alias("m")).select("m.*")


def stream_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming producer over the landed feed; returns the published messages decoded to their wire fields."""
    root = scratch_path(spark, "stream-producer")
    topic_path = ingest.stream_feed_to_topic(spark, tables_dir, root)
    return _decoded_messages(spark, topic_path)


def publish_posts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming producer that publishes a line once, however often it lands within a week; returns the messages."""
    root = scratch_path(spark, "stream-once")
    topic_path = ingest.stream_feed_to_topic(spark, tables_dir, root, resent_within="7 days")
    return _decoded_messages(spark, topic_path)


def delivery_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the streaming producer: status, rows written, error."""
    root = scratch_path(spark, "delivery")
    lines = table_stream(spark, tables_dir, "feed_lines.parquet")
    _, report = ingest.publish_with_report(spark, lines, root)
    return spark.read.schema(ingest.METRICS_DDL).parquet(report).select("batch_id", "status", "n_rows", "error")


def stream_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten per 10-minute window over the archive stream, each window emitted once closed."""
    root = scratch_path(spark, "stream-trends")
    return st.archive_stream_trends(spark, tables_dir, root, duration_ms=600_000, delay_ms=300_000, k=10)


def stream_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running all-time mentions per tag over the archive stream."""
    root = scratch_path(spark, "stream-counts")
    out = st.running_counts(spark, table_stream(spark, tables_dir, "archive_records.parquet"), root)
    return st.read_running_counts(spark, out)


def topic_to_trend_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic stream to the daily trend store: decode, count with a one-hour watermark, rank, store."""
    root = scratch_path(spark, "topic-trends")
    records = ingest.decoded_topic_stream(table_stream(spark, tables_dir, "topic_messages.parquet"), TOPIC)
    store = st.stream_trends(spark, records, root, duration_ms=DAY_MS, delay_ms=HOUR_MS, k=10)
    return read_store(spark, store)


def honour_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep an archive of the feed's posts from which withdrawn ones are erased; return its rows."""
    root = scratch_path(spark, "post-archive")
    await_all([start_post_archive(table_stream(spark, tables_dir, "feed_lines.parquet"), root)])
    return read_post_archive(spark, root)


def service_as_deployed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer, consumer and trend programs in a row, over the feed's files; return the trend documents."""
    root = scratch_path(spark, "service")
    return run_service(spark, table_stream(spark, tables_dir, "feed_lines.parquet"), root)


def stream_hashtag_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per tag over the archive stream, each stored once no record can extend it."""
    root = scratch_path(spark, "stream-sessions")
    records = table_stream(spark, tables_dir, "archive_records.parquet")
    await_all([start_sessions_sink(records, root, gap_ms=30 * MINUTE_MS, delay_ms=HOUR_MS)])
    return read_sessions(spark, root)
