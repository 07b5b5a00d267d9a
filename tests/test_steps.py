"""Behaviours the jobs promise beyond their result rows: pruning, reruns, restarts, compaction."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.operators.messages import resume_from_commits
from tagtide.plans import consumer
from tagtide.plans.store import recompute_into_store, trend_documents
from tagtide.session import scratch_path
from tagtide.sinks.archive import compact_archive, read_archive, write_archive
from tagtide.sinks.documents import upsert_documents
from tagtide.sinks.trend_store import read_store, seed_store
from tagtide.sources.tables import read_archive_records, read_consumer_offsets, read_stored_trends, read_topic_snapshot
from tagtide.streaming import trends as st
from tagtide.streaming.runner import table_stream
from tests.compare import _norm
from tests.conftest import tables_dir


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_archive_since_reads_only_later_partitions(spark, folder):
    path = scratch_path(spark, "pruning")
    write_archive(read_archive_records(spark, folder), path)
    since = read_archive(spark, path, from_ms=1_705_276_800_000)
    plan = since._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "dt" in plan.split("PartitionFilters: [")[1].split("]")[0]
    read_days = {r["dt"] for r in since.select("dt").distinct().collect()}
    assert all(d is None or d.isoformat() >= "2024-01-15" for d in read_days)


def test_resume_twice_adds_nothing(spark, folder):
    root = scratch_path(spark, "resume-twice")
    commits_path = os.path.join(root, "commits")
    read_consumer_offsets(spark, folder).write.parquet(commits_path)
    messages = read_topic_snapshot(spark, folder)
    first = consumer.resume_batch(spark, messages, consumer.read_commits(spark, commits_path), "archive",
                                  os.path.join(root, "archive"), commits_path)
    n_first = first.count()
    assert n_first > 0
    second = consumer.resume_batch(spark, messages, consumer.read_commits(spark, commits_path), "archive",
                                   os.path.join(root, "archive"), commits_path)
    assert second.count() == 0
    assert read_archive(spark, os.path.join(root, "archive")).count() == n_first


def test_resume_after_a_stop_before_the_commit(spark, folder):
    root = scratch_path(spark, "resume-stopped")
    commits_path, archive = os.path.join(root, "commits"), os.path.join(root, "archive")
    read_consumer_offsets(spark, folder).write.parquet(commits_path)
    messages = read_topic_snapshot(spark, folder)
    commits = consumer.read_commits(spark, commits_path)
    half = messages.where("offset % 2 = 0")
    consumer.write_pending(spark, half, commits, "archive", archive)  # stops here: part of the rows, no commit
    written = consumer.resume_batch(spark, messages, commits, "archive", archive, commits_path)
    whole = resume_from_commits(messages, commits, "archive").select("partition", "offset")
    assert rows(written.select("partition", "offset")) == rows(whole)
    assert read_archive(spark, archive).count() == whole.count()


def test_recompute_rerun_changes_nothing(spark, folder):
    path = scratch_path(spark, "recompute-twice")
    seed_store(read_stored_trends(spark, folder), path)
    archive = read_archive_records(spark, folder)
    recompute_into_store(spark, archive, path, 1_705_276_800_000)
    once = rows(read_store(spark, path))
    recompute_into_store(spark, archive, path, 1_705_276_800_000)
    assert rows(read_store(spark, path)) == once


def test_documents_upsert_twice_is_one_write(spark, folder):
    path = scratch_path(spark, "docs-twice")
    docs = trend_documents(read_archive_records(spark, folder))
    upsert_documents(docs, path)
    once = rows(spark.read.parquet(path))
    upsert_documents(docs, path)
    assert rows(spark.read.parquet(path)) == once
    assert spark.read.parquet(path).groupBy("_id").count().where("count > 1").count() == 0


def test_stream_trends_restart_emits_nothing_twice(spark, folder):
    root = scratch_path(spark, "stream-restart")

    def run():
        records = table_stream(spark, folder, "archive_records.parquet")
        return st.stream_trends(spark, records, root, 600_000, 300_000, 10, by_window=False)

    store = run()
    once = rows(spark.read.parquet(store))
    run()
    assert rows(spark.read.parquet(store)) == once


def test_running_counts_restart_counts_nothing_twice(spark, folder):
    root = scratch_path(spark, "counts-restart")
    out = st.running_counts(spark, table_stream(spark, folder, "archive_records.parquet"), root)
    once = rows(spark.read.parquet(out))
    st.running_counts(spark, table_stream(spark, folder, "archive_records.parquet"), root)
    assert rows(spark.read.parquet(out)) == once


def test_compaction_makes_fewer_files_and_keeps_rows(spark, folder):
    archive = read_archive_records(spark, folder)
    scattered = scratch_path(spark, "scattered")
    archive.repartition(24).write.partitionBy("dt").parquet(scattered)
    before = glob.glob(os.path.join(_local(scattered), "dt=*", "*.parquet"))
    target = scratch_path(spark, "compacted")
    compacted = compact_archive(spark, read_archive(spark, scattered), target)
    after = glob.glob(os.path.join(_local(target), "dt=*", "*.parquet"))
    assert len(after) < len(before)
    assert rows(compacted) == rows(archive)
    again = compact_archive(spark, compacted, scratch_path(spark, "compacted-again"))
    assert rows(again) == rows(archive)
    assert compacted.where(F.col("dt").isNull()).count() == archive.where(F.col("dt").isNull()).count()


def test_recompute_empties_windows_without_fresh_rows(spark):
    # Made-up store and archive: day 3 is stored but the archive holds nothing for it.
    day = 86_400_000
    stored = spark.createDataFrame(
        [(0, day, "a", 5, 1), (2 * day, 3 * day, "b", 7, 1), (3 * day, 4 * day, "c", 9, 1)],
        "window_start_ms bigint, window_end_ms bigint, hashtag string, mentions bigint, rank bigint",
    )
    archive = spark.createDataFrame([(2 * day + 5, ["x", "x", None])], "timestamp bigint, hashtags array<string>")
    path = scratch_path(spark, "recompute-tombstone")
    seed_store(stored, path)
    recompute_into_store(spark, archive, path, 2 * day)
    got = sorted(tuple(r) for r in read_store(spark, path).collect())
    assert got == [(0, day, "a", 5, 1), (2 * day, 3 * day, "x", 2, 1)]
