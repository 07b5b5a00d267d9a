"""Connector edges: options built for Kafka, resume offsets, and a clear error without the package."""

from __future__ import annotations

import json

import pytest

from tagtide.plans.consumer import COMMIT_DDL
from tagtide.sources.topic import broker_list, kafka_options, read_topic, starting_offsets_json
from tagtide.streaming.ingest import resume_points


def test_brokers_accept_lists_and_strings():
    assert broker_list(["a:9092", " b:9092 "]) == "a:9092,b:9092"
    assert broker_list("a:9092, b:9092,") == "a:9092,b:9092"
    with pytest.raises(ValueError):
        broker_list([])


def test_kafka_source_reads_from_the_earliest_offset():
    opts = kafka_options(["a:9092"], "tweets", maxOffsetsPerTrigger=1000)
    assert opts["subscribe"] == "tweets"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "a:9092"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_resume_points_become_starting_offsets():
    spec = json.loads(starting_offsets_json([("tweets", 0, 12), ("tweets", 3, 40)]))
    assert spec == {"tweets": {"0": 12, "3": 40}}


def test_partitions_without_a_commit_start_at_the_earliest_offset(spark):
    commits = spark.createDataFrame([("archive", 3, "tweets", 1, 40, None), ("other", 9, "tweets", 0, 7, None)], COMMIT_DDL)
    assert resume_points(commits, "archive", 3) == [("tweets", 0, -2), ("tweets", 1, 40), ("tweets", 2, -2)]


def test_missing_kafka_package_fails_clearly(spark):
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        pytest.skip("the Kafka connector is installed; a live broker would be needed")
    except Exception:
        pass
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, "localhost:9", "tweets", streaming=False).schema


def test_topic_rows_keep_the_payload_time_and_documents_append(spark):
    from tagtide.operators.messages import decode_records
    from tagtide.session import scratch_path
    from tagtide.sinks.documents import append_documents

    # Made-up topic rows whose envelope time differs from the payload's event time.
    msgs = spark.createDataFrame(
        [(None, b'{"timestamp":"1704067200000","hashtags":["a"]}', "tweets", 0, 5, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestampType int",
    ).selectExpr("*", "TIMESTAMP '2030-01-01 00:00:00' AS timestamp")
    rec = decode_records(msgs).first()
    assert rec["timestamp"] == 1704067200000 and rec["dt"].isoformat() == "2024-01-01"

    path = scratch_path(spark, "documents-append")
    records = decode_records(msgs).select("timestamp", "hashtags")
    append_documents(records, path)
    append_documents(records, path)
    assert spark.read.json(path).count() == 2  # appends are at-least-once: a repeat adds rows
