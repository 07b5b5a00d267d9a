"""Streaming trends over the topic's messages: what is decoded, and which messages have an event time."""

from __future__ import annotations

import json

from tagtide.functions.time import DAY_MS, HOUR_MS, MAX_EVENT_MS
from tagtide.queries import streams
from tagtide.session import scratch_path
from tagtide.streaming import trends as st
from tagtide.streaming.ingest import decoded_topic_stream
from tagtide.streaming.runner import table_stream
from tests.compare import spark_rows


def _send(spark, folder, messages):
    """Write made-up messages, each a timestamp's text and tags."""
    payloads = [("tweets", json.dumps({"timestamp": time, "hashtags": tags}).encode()) for time, tags in messages]
    spark.createDataFrame(payloads, "topic string, value binary").coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")


def test_no_filter_decodes_messages_again(spark, capsys):
    root = scratch_path(spark, "topic-trends")
    _send(spark, root, [("5", ["a"])])  # closes no window, so the only batch is the one that reads the message
    counts = st.closed_window_counts(decoded_topic_stream(table_stream(spark, root, "topic_messages.parquet")), DAY_MS, HOUR_MS)
    query = st.start_trend_store_sink(counts, f"{root}/store", f"{root}/_checkpoint", 10)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("from_json" in line for line in plan)
    assert not [line for line in plan if "Filter" in line and "from_json" in line]


def test_messages_without_a_usable_time_neither_count_nor_close_windows(spark):
    untimed = [(time, ["x"]) for time in (None, "-1", "soon", str(MAX_EVENT_MS + 1), str(2**63 - 1))]
    day = [("5", ["a", "b"]), ("7", ["b"])]
    still_open, closed = scratch_path(spark, "tables"), scratch_path(spark, "tables")
    _send(spark, still_open, day + untimed)
    assert spark_rows(streams.topic_to_trend_store_stream(spark, still_open)) == {}
    _send(spark, closed, [*day, *untimed, (str(DAY_MS + HOUR_MS), [])])
    assert spark_rows(streams.topic_to_trend_store_stream(spark, closed)) == {(0, DAY_MS, "b", 2, 1): 1, (0, DAY_MS, "a", 1, 2): 1}
