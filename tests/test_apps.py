"""The producer, consumer and recompute programs, end to end over files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagtide.plans.apps import run_consumer, run_producer, run_recompute
from tagtide.session import scratch_path
from tagtide.sinks.archive import AVRO_FORMAT, read_archive, write_archive
from tagtide.sinks.trend_store import read_store, seed_store
from tagtide.sources.tables import read_archive_records, read_stored_trends
from tagtide.streaming.runner import await_all
from tests.conftest import tables_dir

# Made-up landed feed: two publishable posts, a French one, a delete and junk.
LINES = [
    '{"id":1,"lang":"en","text":"a","timestamp_ms":"1704067200000","entities":{"hashtags":[{"text":"x"},{"text":"y"}]}}',
    '{"id":2,"lang":"en","text":"b","timestamp_ms":"1704067260000","entities":{"hashtags":[{"text":"x"}]}}',
    '{"id":3,"lang":"fr","text":"c","timestamp_ms":"1704067320000","entities":{"hashtags":[{"text":"z"}]}}',
    '{"delete":{"status":{"id":1}}}',
    "not json",
]


def test_producer_then_consumer(spark):
    root = scratch_path(spark, "apps")
    landing = os.path.join(root.removeprefix("file:"), "landing", "dt=2024-01-01")
    os.makedirs(landing)
    with open(os.path.join(landing, "feed-1.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    produced = os.path.join(root, "producer")
    await_all(run_producer(spark, os.path.join(root, "landing"), produced, available_now=True))
    messages = spark.read.parquet(os.path.join(produced, "topic"))
    assert messages.count() == 2
    assert spark.read.parquet(os.path.join(produced, "post_log")).count() == 2

    envelope = messages.select(
        "key", "value", F.lit("tweets").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    staged = os.path.join(root, "topic-envelope")
    envelope.write.parquet(staged)
    stream = spark.readStream.schema(envelope.schema).parquet(staged)
    consumed = os.path.join(root, "consumer")
    await_all(run_consumer(spark, consumed, messages=stream, available_now=True, archive_format=AVRO_FORMAT))
    archive = read_archive(spark, os.path.join(consumed, "archive"), AVRO_FORMAT)
    got = sorted((r["timestamp"], tuple(r["hashtags"]), r["dt"].isoformat()) for r in archive.collect())
    assert got == [(1704067200000, ("x", "y"), "2024-01-01"), (1704067260000, ("x",), "2024-01-01")]


def test_recompute_program(spark):
    folder = tables_dir("sf0.001")
    root = scratch_path(spark, "recompute-app")
    archive_path, store_path = os.path.join(root, "archive"), os.path.join(root, "store")
    write_archive(read_archive_records(spark, folder), archive_path)
    seed_store(read_stored_trends(spark, folder), store_path)
    from_ms = 1_705_276_800_000
    run_recompute(spark, archive_path, store_path, from_ms)
    store = read_store(spark, store_path)
    stored = read_stored_trends(spark, folder)
    assert store.where(F.col("window_end_ms") <= from_ms).count() == stored.where(F.col("window_end_ms") <= from_ms).count()
    assert store.where(F.col("window_end_ms") > from_ms).groupBy("window_start_ms").count().where("count > 10").count() == 0
