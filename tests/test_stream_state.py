"""State of streaming jobs: kept on disk, and taken up again when a job runs on."""

from __future__ import annotations

from pathlib import Path

from tagtide.session import scratch_path
from tagtide.sinks.trend_store import read_store
from tagtide.streaming import runner
from tagtide.streaming import trends as st
from tagtide.streaming.ingest import decoded_topic_stream
from tagtide.streaming.runner import table_stream
from tests.compare import spark_rows

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
RECORDS_DDL = "timestamp bigint, hashtags array<string>"
HOUR = 3_600_000


def _land(spark, folder, table, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _state_files(root):
    """Endings of the files that hold a job's state: zip for a store on disk, delta for one in memory."""
    states = Path(root.removeprefix("file:")).glob("_checkpoints/*/state/0/[0-9]*/*.*")
    return {path.suffix for path in states} & {".zip", ".delta"}


def test_trends_keep_open_windows_on_disk(spark):
    root, before = scratch_path(spark, "trends"), spark.conf.get(PROVIDER)
    _land(spark, root, "archive_records", [(5, ["a"]), (9 * HOUR, ["b"])], RECORDS_DDL)
    st.stream_trends(spark, table_stream(spark, root, "archive_records.parquet"), root, HOUR, 0, 10)
    assert _state_files(root) == {".zip"}
    assert spark.conf.get(PROVIDER) == before


def test_running_counts_keep_tags_on_disk(spark):
    root = scratch_path(spark, "counts")
    _land(spark, root, "archive_records", [(5, ["a"])], RECORDS_DDL)
    st.running_counts(spark, table_stream(spark, root, "archive_records.parquet"), root)
    assert _state_files(root) == {".zip"}


def test_running_counts_go_on_from_state_that_was_kept_in_memory(spark, monkeypatch):
    root = scratch_path(spark, "counts")

    def counts(tags):
        _land(spark, root, "archive_records", [(5, tags)], RECORDS_DDL)
        out = st.running_counts(spark, table_stream(spark, root, "archive_records.parquet"), root)
        return spark_rows(st.read_running_counts(spark, out))

    with monkeypatch.context() as patch:
        patch.setattr(runner, "STATE_ON_DISK", {})
        assert counts(["a", "b"]) == {("a", 1): 1, ("b", 1): 1}
    assert counts(["a"]) == {("a", 2): 1, ("b", 1): 1}


def test_topic_trends_keep_open_days_on_disk(spark):
    root = scratch_path(spark, "topic-trends")
    # Made-up messages, two days apart.
    first, last = b'{"timestamp": "5", "hashtags": ["a"]}', b'{"timestamp": "%d", "hashtags": ["b"]}' % (50 * HOUR)
    payloads = [("tweets", first), ("tweets", last)]
    _land(spark, root, "topic_messages", payloads, "topic string, value binary")
    records = decoded_topic_stream(table_stream(spark, root, "topic_messages.parquet"))
    store = st.stream_trends(spark, records, root, 24 * HOUR, HOUR, 10)
    assert _state_files(root) == {".zip"}
    assert spark_rows(read_store(spark, store)) == {(0, 24 * HOUR, "a", 1, 1): 1}
