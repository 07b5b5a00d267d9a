"""Ingestion jobs: the producer over landed feed lines and the consumer over the topic.

Jobs whose work is a write (a sink, a quarantine, a store) run the write
into a fresh location under the session's checkpoint root and return what a
reader of that location sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.time import MINUTE_MS
from tagtide.operators import messages as msg
from tagtide.operators import posts
from tagtide.operators.lateness import dropped_as_late
from tagtide.operators.sampling import sampled_daily_trends
from tagtide.plans import consumer, legacy, producer
from tagtide.plans.dedupe import ingest_new_posts
from tagtide.plans.repair import repair_archive
from tagtide.session import scratch_path
from tagtide.sinks.archive import compact_archive as compact
from tagtide.sinks.archive import read_archive, read_since, write_archive, write_by_event_day
from tagtide.sinks.tag_index import index_new_files, read_tagged
from tagtide.sources.tables import (
    read_archive_records,
    read_arrival_log,
    read_consumer_offsets,
    read_feed_lines,
    read_legacy_archive,
    read_topic_snapshot,
)
from tagtide.sources.topic import read_topic_table
from tagtide.streaming.ingest import archive_encoded_topic, consume_topic_stream

TOPIC = "tweets"
LANGUAGE = "en"
SAMPLE_FRACTION = 0.25
ARCHIVE_FROM_MS = 1_705_276_800_000  # 2024-01-15 00:00 UTC
#: The service ran from 2024-01-01 up to 2024-01-31, UTC.
SERVICE_PERIOD_MS = (1_704_067_200_000, 1_706_659_200_000)
#: The tag and day of the lookup through the tag index.
LOOKUP_TAG = "vyntrel"
LOOKUP_PERIOD_MS = (1_704_844_800_000, 1_704_931_200_000)


# ------------------------------------------------------------------ producer


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line classified, with the post fields the jobs use."""
    return posts.parse_feed_lines(read_feed_lines(spark, tables_dir))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the producer and return the lines it set aside, with reasons."""
    out = producer.publish_feed(read_feed_lines(spark, tables_dir), scratch_path(spark, "producer"), LANGUAGE)
    return producer.read_quarantine(spark, out)


def sample_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable quarter of the feed's posts, chosen by a hash of the post id."""
    return posts.sample_posts(read_feed_lines(spark, tables_dir), SAMPLE_FRACTION)


def ingest_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the producer; return the published messages decoded to their wire fields."""
    out = producer.publish_feed(read_feed_lines(spark, tables_dir), scratch_path(spark, "producer"), LANGUAGE)
    return producer.read_published_records(spark, out)


def feed_to_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records the archive holds after producer and consumer handle the feed."""
    return posts.feed_to_archive_records(read_feed_lines(spark, tables_dir), LANGUAGE)


def dedupe_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id; ids are remembered so a later run skips them."""
    return ingest_new_posts(spark, read_feed_lines(spark, tables_dir), scratch_path(spark, "posts"))


def feed_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, line kinds, English posts, tagged ones and distinct posts."""
    return posts.feed_daily_profile(read_feed_lines(spark, tables_dir), LANGUAGE)


def sampled_trend_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top ten estimated from a quarter sample of the feed's posts."""
    return sampled_daily_trends(read_feed_lines(spark, tables_dir), SAMPLE_FRACTION, LANGUAGE, k=10)


# ------------------------------------------------------------------ consumer


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the tweets topic with the source's envelope columns."""
    return read_topic_table(read_topic_snapshot(spark, tables_dir), TOPIC)


def quarantine_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload does not fully decode, kept with the reason."""
    flagged = msg.quarantine_messages(read_topic_snapshot(spark, tables_dir), TOPIC)
    path = scratch_path(spark, "topic-quarantine")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason")


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the archive sink from its committed offsets; return the rows it appends."""
    root = scratch_path(spark, "resume")
    commits_path = f"{root}/commits"
    read_consumer_offsets(spark, tables_dir).write.parquet(commits_path)
    written = consumer.resume_batch(
        spark,
        read_topic_snapshot(spark, tables_dir),
        consumer.read_commits(spark, commits_path),
        "archive",
        f"{root}/archive",
        commits_path,
        TOPIC,
    )
    return written


def fan_out_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and document sinks, each resuming from its own committed offsets."""
    root = scratch_path(spark, "fan-out")
    commits_path = f"{root}/commits"
    read_consumer_offsets(spark, tables_dir).write.parquet(commits_path)
    formats = {"archive": "parquet", "documents": "json"}
    return consumer.resume_sinks(spark, read_topic_snapshot(spark, tables_dir), root, commits_path, formats, TOPIC)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, messages arriving more than five minutes or an hour late."""
    return msg.late_arrivals(read_topic_snapshot(spark, tables_dir), TOPIC)


def stream_late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received records that ten-minute trends, computed every minute, discard since their window was closed."""
    log = read_arrival_log(spark, tables_dir)
    return dropped_as_late(log, duration_ms=10 * MINUTE_MS, delay_ms=5 * MINUTE_MS, interval_ms=MINUTE_MS)


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, approximate lateness percentiles."""
    return msg.ingest_lag_percentiles(read_topic_snapshot(spark, tables_dir), TOPIC)


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once."""
    return msg.duplicate_payloads(read_topic_snapshot(spark, tables_dir), TOPIC)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition."""
    return msg.offset_gaps(read_topic_snapshot(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sink and partition: committed position, end and messages still waiting."""
    return msg.consumer_lag(read_topic_snapshot(spark, tables_dir), read_consumer_offsets(spark, tables_dir))


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per partition and hour of arrival."""
    return msg.topic_throughput(read_topic_snapshot(spark, tables_dir))


# -------------------------------------------------------------------- archive


def encode_archive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive in the legacy per-column Avro layout; return the Avro rows."""
    path = scratch_path(spark, "legacy-avro")
    legacy.write_legacy_avro(read_archive_records(spark, tables_dir), path)
    return legacy.read_legacy_avro(spark, path).select("timestamp", "hashtags")


def migrate_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the legacy archive into the typed, date-partitioned layout; return the typed rows."""
    path = scratch_path(spark, "migrated-archive")
    legacy.migrate_legacy_archive(read_legacy_archive(spark, tables_dir), path)
    return read_archive(spark, path)


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the archive into few large files per day; return the rewritten rows."""
    return compact(spark, read_archive_records(spark, tables_dir), scratch_path(spark, "compacted-archive"))


def ingest_topic_to_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the archive and the document store; return the archive's rows."""
    root = scratch_path(spark, "consumer")
    consume_topic_stream(spark, tables_dir, root, TOPIC)
    return read_archive(spark, f"{root}/archive")


def stream_topic_to_encoded_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into Avro files in the legacy per-column layout; return the encoded rows."""
    root = scratch_path(spark, "encoded-consumer")
    archive_encoded_topic(spark, tables_dir, root, TOPIC)
    return legacy.read_legacy_avro(spark, f"{root}/archive")


def read_archive_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the archive by event day; return its records since 2024-01-15 00:00 UTC, reading no earlier day."""
    path = scratch_path(spark, "archive-by-day")
    write_by_event_day(read_archive_records(spark, tables_dir), path)
    return read_since(spark, path, ARCHIVE_FROM_MS)


def repair_archive_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring event times given in seconds or microseconds to milliseconds; return the repaired archive."""
    return repair_archive(spark, read_archive_records(spark, tables_dir), scratch_path(spark, "repaired"), *SERVICE_PERIOD_MS)


def post_text_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the producer; return the post texts it logs (every English, non-deleted post)."""
    out = producer.publish_feed(read_feed_lines(spark, tables_dir), scratch_path(spark, "producer"), LANGUAGE)
    return producer.read_post_log(spark, out)


def indexed_tag_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records of one day with a tag, read only from the files that an index names for it."""
    root = scratch_path(spark, "indexed-archive")
    archive, index = f"{root}/archive", f"{root}/index"
    write_archive(read_archive_records(spark, tables_dir), archive)
    index_new_files(spark, archive, index)
    return read_tagged(spark, archive, index, LOOKUP_TAG, *LOOKUP_PERIOD_MS).select("timestamp", "hashtags")
