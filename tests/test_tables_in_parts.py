"""Streaming jobs over tables that are folders of several files."""

from __future__ import annotations

import datetime as dt
import json

from tagtide.queries import streams
from tagtide.session import scratch_path
from tagtide.streaming.runner import for_each_batch, table_stream
from tests.compare import spark_rows

LINES_DDL = "file_name string, landed_at timestamp, value string"
RECORDS_DDL = "timestamp bigint, hashtags array<string>"


def _land(spark, folder, table, rows, ddl):
    """Add a file for each of ``rows`` to the table's folder."""
    for row in rows:
        spark.createDataFrame([row], ddl).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_a_table_stream_reads_every_file_once_as_files_land(spark):
    folder, seen = scratch_path(spark, "tables"), []

    def values():
        query = for_each_batch(
            table_stream(spark, folder, "numbers.parquet"), lambda batch, _: seen.extend(r["n"] for r in batch.collect()), f"{folder}/_checkpoint"
        )
        query.awaitTermination()
        return sorted(seen)

    _land(spark, folder, "numbers", [(1,), (2,)], "n int")
    _land(spark, folder, "others", [(9,)], "n int")
    assert values() == [1, 2]
    _land(spark, folder, "numbers", [(3,)], "n int")
    assert values() == [1, 2, 3]


def test_delivery_report_covers_every_file(spark):
    folder = scratch_path(spark, "tables")
    # Made-up posts; the one in French isn't published.
    posts = [{"id": n, "lang": lang, "text": "t", "entities": {"hashtags": [{"text": "x"}]}} for n, lang in enumerate(["en", "fr", "en"])]
    _land(spark, folder, "feed_lines", [("f", dt.datetime(2024, 1, 1), json.dumps(post)) for post in posts], LINES_DDL)
    assert [tuple(row) for row in streams.delivery_metrics(spark, folder).collect()] == [(0, "succeeded", 2, None)]


def test_running_counts_cover_every_file(spark):
    folder = scratch_path(spark, "tables")
    _land(spark, folder, "archive_records", [(5, ["a", "a"]), (None, ["b", None]), (7, ["a"])], RECORDS_DDL)
    assert spark_rows(streams.stream_hashtag_counts(spark, folder)) == {("a", 3): 1, ("b", 1): 1}


def test_trends_cover_every_file_however_old_its_records(spark):
    folder, window = scratch_path(spark, "tables"), 600_000
    _land(spark, folder, "archive_records", [(9 * window, ["late"]), (5, ["a", "b"]), (7, ["b"])], RECORDS_DDL)
    assert spark_rows(streams.stream_trends(spark, folder)) == {(0, window, "b", 2, 1): 1, (0, window, "a", 1, 2): 1}


def test_stored_trends_cover_every_file_of_the_topic(spark):
    folder, day = scratch_path(spark, "tables"), 86_400_000
    sent = [("tweets", 2 * day, ["open"]), ("tweets", 5, ["a", "b"]), ("other", 6, ["a"]), ("tweets", 7, ["b"])]
    payloads = [(topic, json.dumps({"timestamp": str(time), "hashtags": tags}).encode()) for topic, time, tags in sent]
    _land(spark, folder, "topic_messages", payloads, "topic string, value binary")
    assert spark_rows(streams.topic_to_trend_store_stream(spark, folder)) == {(0, day, "b", 2, 1): 1, (0, day, "a", 1, 2): 1}
