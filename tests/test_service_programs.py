"""The programs' options, withdrawals over several runs, and what the connectors are asked to write."""

from __future__ import annotations

import datetime as dt
import glob
import json
from unittest.mock import MagicMock

from pyspark.sql import functions as F

from tagtide.functions.json import decode_message
from tagtide.plans import apps, service
from tagtide.queries.streams import honour_withdrawals
from tagtide.session import scratch_path
from tagtide.sinks.documents import append_documents, upsert_documents
from tagtide.sinks.topic import write_topic
from tagtide.sources.tables import read_feed_lines
from tagtide.streaming.runner import await_all
from tagtide.streaming.withdrawals import ARCHIVE_DDL, merge_into_archive, read_post_archive, start_post_archive
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

LINES_DDL = "file_name string, landed_at timestamp, value string"


def test_numbers_in_messages_stay_as_written(spark):
    payloads = {
        '{"timestamp":"5","hashtags":["a\\"1.10",1.10,1e3,-0,12,null,"2.50 , 1e5"]}': (5, ['a"1.10', "1.10", "1e3", "-0", "12", None, "2.50 , 1e5"]),
        '{"timestamp": 17.0, "hashtags": ["\\\\",2E-2]}': (None, ["\\", "2E-2"]),
        '{"timestamp": 12, "hashtags": ["x"], "n": 1.0}': (12, ["x"]),
        '{"timestamp": 12, "hashtags": [1.}': (None, None),
    }
    rows = spark.createDataFrame([(text, text.encode()) for text in payloads], "text string, value binary")
    found = rows.select("text", decode_message("value").alias("m")).collect()
    assert {row["text"]: tuple(row["m"]) for row in found} == payloads


def test_landing_in_parts_equals_landing_at_once(spark):
    lines = read_feed_lines(spark, tables_dir("sf0.001"))
    whole = service.feed_to_trend_store(spark, lines, scratch_path(spark, "at-once"))
    root = scratch_path(spark, "in-parts")
    for part in (2, 0, 1, 0):
        found = service.feed_to_trend_store(spark, lines.where(F.pmod(F.xxhash64("value"), F.lit(3)) == part), root)
    assert_same_rows(spark_rows(found), spark_rows(whole))
    untouched = service.feed_to_trend_store(spark, lines.limit(0), root)
    assert_same_rows(spark_rows(untouched), spark_rows(whole))


def _line(day: int, value: dict) -> tuple:
    """A made-up feed line."""
    return ("f", dt.datetime(2024, 1, day), json.dumps(value))


def test_withdrawn_content_leaves_the_files_in_any_order(spark):
    root, landing = scratch_path(spark, "posts"), scratch_path(spark, "landing")
    post = [_line(1, {"id": n << 50, "text": f"secret {n}", "lang": "en"}) for n in range(4)]
    gone = [_line(2, {"delete": {"status": {"id": n << 50}}}) for n in (1, 2, 9)]
    for rows in ([post[0], post[1], gone[1]], [gone[0], post[2], post[3]], [gone[2], post[1]], [post[0]]):
        spark.createDataFrame(rows, LINES_DDL).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINES_DDL).parquet(landing)
        await_all([start_post_archive(stream, root)])
    found = {row["id"] >> 50: (row["state"], row["text"]) for row in read_post_archive(spark, root).collect()}
    assert found == {0: ("kept", "secret 0"), 1: ("erased", None), 2: ("erased", None), 3: ("kept", "secret 3"), 9: ("awaited", None)}
    for folder in ("posts", "aside"):
        held = spark.read.schema(ARCHIVE_DDL).parquet(f"{root}/{folder}").where("post is not null")
        assert {row["post"]["text"] for row in held.collect()} <= {"secret 0", "secret 3"}
    stored = [open(path, "rb").read() for path in glob.glob(f"{root.removeprefix('file:')}/**/*.parquet", recursive=True)]
    assert stored and not any(b"secret 1" in data or b"secret 2" in data for data in stored)


def test_a_batch_that_stopped_while_moving_in_is_finished(spark):
    root = scratch_path(spark, "posts")
    batch = spark.createDataFrame([_line(1, {"id": 1, "text": "a"})], LINES_DDL)
    merge_into_archive(batch, 0, root)
    merge_into_archive(batch.limit(0), 0, root)  # the same batch again: what was set aside is moved in
    assert [row["state"] for row in read_post_archive(spark, root).collect()] == ["kept"]


def test_archive_of_the_table_has_every_id_once(spark):
    found = honour_withdrawals(spark, tables_dir("odd"))
    assert found.count() == found.select("id").distinct().count()


def test_service_restarts_without_repeats(spark, capsys):
    folder, root = tables_dir("sf0.001"), scratch_path(spark, "service")

    def run():
        lines = spark.readStream.schema(LINES_DDL).option("pathGlobFilter", "feed_lines.parquet").parquet(folder)
        return spark_rows(apps.run_service(spark, lines, root))

    once = run()
    assert "hashtags" in capsys.readouterr().out
    assert once and run() == once


def test_recompute_stores_one_document_for_each_window(spark):
    root = scratch_path(spark, "recompute")
    records = spark.createDataFrame([(5, ["a", "a"], dt.date(1970, 1, 1))], "timestamp bigint, hashtags array<string>, dt date")
    records.write.partitionBy("dt").parquet(f"{root}/archive")
    records.limit(0).selectExpr("0L window_end_ms", "'' hashtag", "0L mentions", "0L rank", "0L window_start_ms").write.parquet(f"{root}/store")
    apps.run_recompute(spark, f"{root}/archive", f"{root}/store", 0, documents_format="parquet", documents_target=f"{root}/documents")
    (document,) = spark.read.parquet(f"{root}/documents").collect()
    assert document["_id"] == 0 and [tuple(t) for t in document["trends"]] == [("a", 2, 1)]


def _asked(call) -> dict[str, str]:
    """The format and options that a writer is given; the connectors themselves aren't needed."""
    rows = MagicMock()
    for name in ("select", "write", "mode", "format", "option", "options"):
        for step in (rows, rows.write):
            getattr(step, name).return_value = step
    rows.write.select.return_value = rows
    call(rows)
    found = {"format": rows.write.format.call_args.args[0]}
    found |= {c.args[0]: c.args[1] for c in rows.write.option.call_args_list}
    for c in rows.write.options.call_args_list:
        found |= c.kwargs
    assert rows.write.save.call_count == 1
    return found


def test_connectors_get_their_format_and_options():
    kafka = _asked(lambda rows: write_topic(rows, ["a:1", "b:2"], "tweets", retries=0))
    assert kafka == {"format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "topic": "tweets", "kafka.retries": "0"}
    server = {"connection.uri": "mongodb://db", "database": "tweets", "collection": "trends"}
    assert _asked(lambda rows: append_documents(rows, "", "mongodb", **server)) == {"format": "mongodb", **server}
    upsert = {"format": "mongodb", "operationType": "replace", "idFieldList": "_id", **server}
    assert _asked(lambda rows: upsert_documents(rows, "", "mongodb", **server)) == upsert
