"""Jobs that may run again: late arrivals, the whole service, repairs and the encoded stream archive."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tagtide.functions.time import DAY_MS
from tagtide.plans import arrivals, legacy, repair, service
from tagtide.queries import ingest
from tagtide.session import scratch_path
from tagtide.sinks.archive import AVRO_FORMAT
from tagtide.sources.topic import read_topic_table
from tagtide.sources.tables import read_topic_snapshot
from tagtide.operators.messages import decode_records
from tagtide.streaming.ingest import archive_encoded_topic
from tests.compare import spark_rows
from tests.conftest import tables_dir

LINES_DDL = "file_name string, landed_at timestamp, value string"


def test_running_a_day_again_changes_nothing(spark):
    root = scratch_path(spark, "again")
    first, second = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    days = {
        first: spark.createDataFrame([(5, ["a", "b", "a"]), (None, ["a"]), (-1, ["a"])], "timestamp bigint, hashtags array<string>"),
        second: spark.createDataFrame([(6, ["b", "b", None]), (DAY_MS, ["c"])], "timestamp bigint, hashtags array<string>"),
    }
    for day, rows in days.items():
        arrivals.add_arrivals(spark, rows, day, root)
    store = spark_rows(arrivals.read_revised_store(spark, root))
    assert set(store) == {(0, "b", 3, 1, 2, second), (0, "a", 2, 2, 2, second), (DAY_MS, "c", 1, 1, 1, second)}
    arrivals.add_arrivals(spark, days[first], first, root)
    assert spark_rows(arrivals.read_revised_store(spark, root)) == store


def test_an_empty_arrival_log_leaves_an_empty_store(spark):
    log = spark.createDataFrame([], "record_id bigint, arrived_at timestamp, timestamp bigint, hashtags array<string>")
    assert arrivals.replay_arrivals(spark, log, scratch_path(spark, "none")).count() == 0


def _post(post_id: int, tag: str, user) -> str:
    """A made-up post line."""
    post = {"id": post_id, "text": "t", "lang": "en", "timestamp_ms": "7", "user": user, "entities": {"hashtags": [{"text": tag}]}}
    return json.dumps(post)


def test_withdrawn_posts_stay_out_and_landing_again_changes_nothing(spark):
    root = scratch_path(spark, "service")

    def land(day: int, *values: str):
        rows = [("f", dt.datetime(2024, 1, day), value) for value in values]
        return spark_rows(service.feed_to_trend_store(spark, spark.createDataFrame(rows, LINES_DDL), root))

    lines = (_post(1, "a", {"id": 9}), _post(2, "a", {"id": 9}), _post(3, "a", {"id": "9"}), "not json")
    assert land(1, *lines) == land(2, *lines)
    assert set(land(3, '{"delete": {"status": {"id": 3}}}')) == {(0, DAY_MS, "a", 2, 1, 1)}
    # The post lands again after it was withdrawn.
    assert set(land(4, _post(3, "a", {"id": 5}))) == {(0, DAY_MS, "a", 2, 1, 1)}
    gone = [json.dumps({"delete": {"status": {"id": n}}}) for n in (1, 2)]
    assert not land(5, *gone)


def test_repaired_times_stay_as_they_are(spark):
    start, end = 1_704_067_200_000, 1_706_659_200_000
    biggest = 2**63 - 1
    given = [start, end - 1, end, start // 1000, end // 1000, start * 1000 + 999, end * 1000 - 1, biggest, -biggest, None]
    records = spark.createDataFrame([(t, ["x", None], None) for t in given], "timestamp bigint, hashtags array<string>, dt date")
    once = repair.repair_timestamps(records, start, end)
    found = [(r["timestamp"], r["unit"]) for r in once.collect()]
    assert found == [
        (start, "ms"), (end - 1, "ms"), (end, None), (start, "s"), (end // 1000, None),
        (start, "us"), (end - 1, "us"), (biggest, None), (-biggest, None), (None, None),
    ]
    again = repair.repair_timestamps(once, start, end)
    assert spark_rows(again.drop("unit")) == spark_rows(once.drop("unit"))


def test_unrepaired_records_are_set_aside(spark):
    root = scratch_path(spark, "repair")
    records = spark.createDataFrame([(1, ["x"]), (1_704_067_200, ["y"])], "timestamp bigint, hashtags array<string>")
    assert repair.repair_archive(spark, records, root, *ingest.SERVICE_PERIOD_MS).count() == 2
    assert [r["timestamp"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == [1]


def test_encoded_stream_archive_decodes_to_the_topic_and_restarts_without_repeats(spark):
    folder = tables_dir("sf0.001")
    root = scratch_path(spark, "encoded")
    archive_encoded_topic(spark, folder, root)
    archive_encoded_topic(spark, folder, root)
    encoded = spark.read.format(AVRO_FORMAT).load(f"{root}/archive")
    expected = decode_records(read_topic_table(read_topic_snapshot(spark, folder), "tweets"))
    assert spark_rows(legacy.decode_legacy(encoded)) == spark_rows(expected)
    assert spark_rows(ingest.stream_topic_to_encoded_archive(spark, folder)) == spark_rows(encoded)


def test_archive_by_event_day_skips_earlier_days(spark):
    found = ingest.read_archive_since(spark, tables_dir("odd"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan
    assert found.where(F.col("dt").isNull()).count() > 0
