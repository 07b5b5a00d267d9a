"""Writers and streams: read-back equality, idempotent reruns, restarts and round trips."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.functions.avro import decode_long, decode_tag_list
from tagtide.operators import posts
from tagtide.operators.posts import feed_to_archive_records
from tagtide.plans import legacy, producer
from tagtide.plans.dedupe import ingest_new_posts
from tagtide.plans.store import fresh_trends, store_after_replace
from tagtide.queries import ingest, store, streams
from tagtide.session import scratch_path
from tagtide.sinks.archive import read_archive, write_archive
from tagtide.sinks.trend_store import read_store, replace_windows, seed_store
from tagtide.sources.tables import read_archive_records, read_feed_lines, read_legacy_archive, read_stored_trends
from tagtide.streaming import ingest as stream_ingest
from tests.compare import _norm
from tests.conftest import tables_dir

SMALL = "sf0.001"


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return tables_dir(SMALL)


def test_legacy_layout_round_trips(spark, folder):
    archive = read_archive_records(spark, folder)
    encoded = legacy.encode_legacy(archive)
    decoded = legacy.decode_legacy(encoded)
    assert rows(decoded, ["timestamp", "hashtags"]) == rows(archive, ["timestamp", "hashtags"])
    old = read_legacy_archive(spark, folder)
    again = legacy.encode_legacy(legacy.decode_legacy(old))
    assert rows(again) == rows(old)


def test_avro_decoder_rejects_malformed_datums():
    # Made-up byte strings: trailing bytes, a null branch, a truncated varint, a bad item branch.
    assert decode_long(b"\x00\x02") == 1
    assert decode_long(b"\x00\x02\x00") is None
    assert decode_long(b"\x02") is None
    assert decode_long(b"\x00\x80") is None
    assert decode_tag_list(b"\x00\x00") == []
    assert decode_tag_list(b"\x00\x04\x00\x02a\x02\x00") == ["a", None]
    assert decode_tag_list(b"\x00\x01\x06\x00\x02a\x00") == ["a"]  # negative count with a byte size
    assert decode_tag_list(b"\x00\x02\x04\x00") is None
    assert decode_tag_list(b"\x00\x02\x00\x02a") is None


def test_legacy_avro_files_and_migration(spark, folder):
    typed = ingest.migrate_legacy_archive(spark, folder)
    assert typed.count() == read_legacy_archive(spark, folder).count()
    enc = ingest.encode_archive_columns(spark, folder)
    assert rows(legacy.decode_legacy(enc), ["timestamp", "hashtags"]) == rows(
        read_archive_records(spark, folder), ["timestamp", "hashtags"]
    )


def test_compaction_keeps_the_multiset(spark, folder):
    assert rows(ingest.compact_archive(spark, folder)) == rows(read_archive_records(spark, folder))


def test_archive_round_trip_keeps_nulls(spark):
    # Made-up records: null timestamp, null list, null element, out-of-range time, repeats.
    data = [(None, ["a"]), (5, None), (7, [None, "b"]), (10**16, ["far"]), (7, [None, "b"]), (1704067200000, [])]
    df = spark.createDataFrame(data, "timestamp bigint, hashtags array<string>").withColumn(
        "dt", F.when(F.col("timestamp").between(0, 253402300799999), F.to_date(F.timestamp_millis("timestamp")))
    )
    path = scratch_path(spark, "archive-test")
    write_archive(df, path)
    assert rows(read_archive(spark, path)) == rows(df)


def test_trend_store_replace_is_idempotent(spark, folder):
    fresh = fresh_trends(read_archive_records(spark, folder))
    path = scratch_path(spark, "store-test")
    seed_store(read_stored_trends(spark, folder), path)
    replace_windows(fresh, path)
    once = rows(read_store(spark, path))
    assert once == rows(store_after_replace(read_stored_trends(spark, folder), fresh))
    replace_windows(fresh, path)
    assert rows(read_store(spark, path)) == once


def test_recompute_leaves_earlier_windows(spark, folder):
    stored = read_stored_trends(spark, folder)
    after = store.recompute_trends(spark, folder)
    cutoff = 1_705_276_800_000
    assert rows(after.where(F.col("window_end_ms") <= cutoff)) == rows(stored.where(F.col("window_end_ms") <= cutoff))
    assert after.where(F.col("window_end_ms") > cutoff).groupBy("window_start_ms", "rank").count().where("count > 1").count() == 0


def test_producer_routes_every_line_once(spark, folder):
    lines = read_feed_lines(spark, folder)
    out = producer.publish_feed(lines, scratch_path(spark, "producer-test"))
    published = producer.read_published_records(spark, out)
    direct = feed_to_archive_records(lines)
    assert published.count() == direct.count()
    quarantined = producer.read_quarantine(spark, out)
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert rows(quarantined) == rows(posts.quarantine_feed_lines(lines))
    parsed = posts.parse_feed_lines(lines)
    assert producer.read_post_log(spark, out).count() == parsed.where("kind = 'post' AND lang = 'en'").count()


def test_dedupe_second_run_adds_nothing(spark, folder):
    root = scratch_path(spark, "dedupe-test")
    lines = read_feed_lines(spark, folder)
    first = ingest_new_posts(spark, lines, root, "run-1")
    assert first.count() == first.select("id").distinct().count() > 0
    second = ingest_new_posts(spark, lines, root, "run-2")
    assert second.count() == 0


def test_stream_producer_restart_republishes_nothing(spark, folder):
    root = scratch_path(spark, "stream-producer-test")
    path = stream_ingest.stream_feed_to_topic(spark, folder, root)
    n1 = spark.read.parquet(path).count()
    stream_ingest.stream_feed_to_topic(spark, folder, root)
    assert spark.read.parquet(path).count() == n1
    assert rows(streams.stream_feed_to_topic(spark, folder)) == rows(ingest.ingest_feed_to_topic(spark, folder))


def test_stream_consumer_matches_batch_and_restarts_cleanly(spark, folder):
    root = scratch_path(spark, "consumer-test")
    stream_ingest.consume_topic_stream(spark, folder, root)
    archive = read_archive(spark, os.path.join(root, "archive"))
    docs = spark.read.json(os.path.join(root, "documents"))
    stream_ingest.consume_topic_stream(spark, folder, root)
    assert archive.count() == read_archive(spark, os.path.join(root, "archive")).count()
    assert rows(archive, ["timestamp", "hashtags"]) == rows(docs, ["timestamp", "hashtags"])


def test_delivery_report_counts_rows_and_failures(spark, folder):
    report = streams.delivery_metrics(spark, folder)
    published = ingest.ingest_feed_to_topic(spark, folder).count()
    got = report.collect()
    assert [r["status"] for r in got] == ["succeeded"] * len(got)
    assert sum(r["n_rows"] for r in got) == published

    root = scratch_path(spark, "failing-delivery")

    def failing(batch, batch_id):
        raise RuntimeError("broker unreachable")  # made-up failure for the test

    lines = spark.readStream.schema("file_name string, landed_at timestamp, value string").option(
        "pathGlobFilter", "feed_lines.parquet"
    ).parquet(folder)
    q = (
        stream_ingest.feed_message_stream(lines)
        .writeStream.foreachBatch(stream_ingest.reporting_writer(failing, os.path.join(root, "delivery")))
        .option("checkpointLocation", os.path.join(root, "ck"))
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        q.awaitTermination()
    failed = spark.read.parquet(os.path.join(root, "delivery")).collect()
    assert failed[0]["status"] == "failed" and "broker unreachable" in failed[0]["error"]


def test_one_failing_sink_stops_the_others(spark, folder):
    from tagtide.streaming.runner import await_all, table_stream

    root = scratch_path(spark, "fail-fast")
    stream = table_stream(spark, folder, "archive_records.parquet")

    def failing(batch, batch_id):
        raise RuntimeError("document store unreachable")  # made-up failure for the test

    slow = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(root, "ok"))
        .option("checkpointLocation", os.path.join(root, "ck-ok"))
        .trigger(processingTime="1 second")
        .start()
    )
    bad = stream.writeStream.foreachBatch(failing).option("checkpointLocation", os.path.join(root, "ck-bad")).start()
    with pytest.raises(Exception, match="unreachable"):
        await_all([slow, bad])
    assert not slow.isActive and not bad.isActive


def test_console_and_for_each_batch(spark, folder, capsys):
    from tagtide.sinks.console import write_console
    from tagtide.streaming.runner import for_each_batch, table_stream

    recs = read_archive_records(spark, folder).limit(3)  # three rows to print, not a result
    assert write_console(recs, enabled=False) is None
    write_console(recs, enabled=True, rows=3)
    assert "hashtags" in capsys.readouterr().out

    seen = []

    def collect_counts(batch, batch_id):
        seen.append((batch_id, batch.count()))

    root = scratch_path(spark, "for-each-batch")
    q = for_each_batch(table_stream(spark, folder, "archive_records.parquet"), collect_counts, os.path.join(root, "ck"))
    q.awaitTermination()
    assert sum(n for _, n in seen) == read_archive_records(spark, folder).count()
    q2 = for_each_batch(table_stream(spark, folder, "archive_records.parquet"), collect_counts, os.path.join(root, "ck"))
    q2.awaitTermination()
    assert sum(n for _, n in seen) == read_archive_records(spark, folder).count()
