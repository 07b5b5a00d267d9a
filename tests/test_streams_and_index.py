"""Streaming sessions, lines that land again, the tag index, and graphs with hubs."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tagtide.operators import analytics, graph
from tagtide.session import scratch_path
from tagtide.sinks.archive import write_archive
from tagtide.sinks.tag_index import index_new_files, read_tagged
from tagtide.streaming.ingest import without_resent
from tagtide.streaming.runner import await_all
from tagtide.streaming.sessions import MERGE_FIRST, read_sessions, start_sessions_sink
from tests.compare import spark_rows

START = 1_704_067_200_000
MINUTE = 60_000
RECORDS_DDL = "timestamp bigint, hashtags array<string>"


def _land(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_streamed_sessions_equal_those_of_the_archive(spark):
    root = scratch_path(spark, "sessions")
    # Made-up minutes of mentions: a gap filled later, a silence of exactly the gap, a repeat, and odd rows.
    batches = [
        [(0, ["a", "a"]), (50, ["a"]), (7, ["b", None])],
        [(25, ["a"]), (80, ["a"]), (None, ["a"]), (9, None)],
        [(81, ["b"]), (81, ["a"])],
        [(900, ["end"])],
    ]
    before = spark.conf.get(MERGE_FIRST)
    for batch in batches:  # each run goes on from the checkpoint of the one before
        rows = [(None if m is None else START + m * MINUTE, tags) for m, tags in batch]
        _land(spark.createDataFrame(rows, RECORDS_DDL), f"{root}/landing")
        stream = spark.readStream.schema(RECORDS_DDL).parquet(f"{root}/landing")
        await_all([start_sessions_sink(stream, root, gap_ms=30 * MINUTE, delay_ms=90 * MINUTE)])
    assert spark.conf.get(MERGE_FIRST) == before
    everything = analytics.hashtag_sessions(spark.read.parquet(f"{root}/landing"), 30 * MINUTE)
    closed = spark_rows(everything.where("hashtag != 'end'"))
    assert spark_rows(read_sessions(spark, root)) == closed
    assert len(closed) == 4


def test_lines_that_land_again_pass_once_also_after_a_restart(spark):
    root = scratch_path(spark, "resent")
    ddl = "file_name string, landed_at timestamp, value string"

    def run(*lines):
        rows = [("f", dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day), value) for day, hour, value in lines]
        _land(spark.createDataFrame(rows, ddl), f"{root}/landing")
        stream = without_resent(spark.readStream.schema(ddl).parquet(f"{root}/landing"), "1 day")
        writer = stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/_checkpoint")
        await_all([writer.trigger(availableNow=True).start()])
        return sorted(row["value"] or "" for row in spark.read.parquet(f"{root}/out").collect())

    assert run((0, 1, "x"), (0, 1, "x"), (0, 2, "y"), (0, 2, None), (0, 3, None)) == ["", "x", "y"]
    assert run((0, 5, "x"), (0, 6, "z")) == ["", "x", "y", "z"]
    # State is bounded: a line that returns long after its first landing is new.
    assert run((9, 0, "w")) == ["", "w", "x", "y", "z"]
    assert run((9, 1, "x")) == ["", "w", "x", "x", "y", "z"]


def test_only_files_that_may_hold_a_tag_are_opened(spark):
    root = scratch_path(spark, "tag-index")
    archive, index = f"{root}/archive 1", f"{root}/index"
    day = 24 * 60 * MINUTE

    def add(*rows):
        records = spark.createDataFrame([(t, tags) for t, tags in rows], RECORDS_DDL)
        write_archive(records.selectExpr("*", "date(timestamp_millis(timestamp)) AS dt"), archive)

    def look_up(tag, from_ms=START, to_ms=START + 9 * day):
        found = read_tagged(spark, archive, index, tag, from_ms, to_ms)
        return sorted(row["timestamp"] for row in found.collect()), len(found.inputFiles())

    assert look_up("a") == ([], 0)
    add((START, ["a", "a"]), (START + 1, ["b"]), (START + day, ["b", None]), (START + 2 * day, ["a"]), (None, ["a"]), (START + 3 * day, None))
    assert index_new_files(spark, archive, index) == 5
    assert index_new_files(spark, archive, index) == 0
    assert look_up("a") == ([START, START + 2 * day], 2)
    assert look_up("a", START + 1) == ([START + 2 * day], 1)
    assert look_up("A") == ([], 0)
    # A file that is not indexed yet is read as well.
    add((START + 4 * day, ["a"]))
    assert look_up("b") == ([START + 1, START + day], 3)
    assert index_new_files(spark, archive, index) == 1
    assert look_up("b") == ([START + 1, START + day], 2)
    assert look_up("a") == ([START, START + 2 * day, START + 4 * day], 3)


def test_dealing_out_the_arcs_of_hubs_changes_no_result(spark, monkeypatch):
    # A made-up hub that meets every other tag, and a ring of those tags.
    baskets = [["hub", f"t{i}"] for i in range(12)] + [[f"t{i}", f"t{(i + 1) % 12}"] for i in range(0, 12, 2)] * 2
    records = spark.createDataFrame([(START, tags) for tags in baskets], RECORDS_DDL)
    ranks = {r["hashtag"]: r["pagerank"] for r in graph.pagerank(spark, records, 1).collect()}
    clusters = spark_rows(graph.topic_clusters(spark, records, 1))
    monkeypatch.setattr(graph, "ARCS_PER_TASK", 5)
    arcs, hubs = graph.deal_arcs(graph.both_directions(graph.cooccurrence_edges(records, 1)), spark)
    assert [tuple(r) for r in hubs.collect()] == [("hub", 3)]
    assert arcs.where("src = 'hub'").select("part").distinct().count() > 1
    assert {r["hashtag"]: r["pagerank"] for r in graph.pagerank(spark, records, 1).collect()} == pytest.approx(ranks, rel=1e-5)
    assert spark_rows(graph.topic_clusters(spark, records, 1)) == clusters


def test_frequent_tags_are_merged_in_levels(spark, monkeypatch):
    monkeypatch.setattr(analytics, "SKETCHES_PER_MERGE", 2)
    rows = [(START, ["often"])] * 90 + [(START, [f"rare{i}"]) for i in range(110)]
    records = spark.createDataFrame(rows, RECORDS_DDL).repartition(7)
    found = analytics.approx_heavy_hitters(records, phi=0.1)
    assert [tuple(r) for r in found.collect()] == [("often", 90.0)]
