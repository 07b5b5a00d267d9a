"""Hand-written rows that pin the producer's and consumer's semantics, and streaming time."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tagtide.operators.lateness import dropped_as_late
from tagtide.operators.messages import decode_records, quarantine_messages
from tagtide.operators.posts import feed_messages, parse_feed_lines
from tagtide.plans.store import trends_since
from tagtide.session import scratch_path
from tagtide.sources.feed import read_landed_lines
from tagtide.streaming import trends as st

# Made-up lines that look like publishable posts but are not one valid JSON object.
NOT_ONE_OBJECT = [
    '{"id":20,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}} {"id":21}',
    '{"id":22,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}} junk}',
    '{"id":23,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}}],[{}',
    "{'id':24,'lang':'en','text':'t','entities':{'hashtags':[{'text':'x'}]}}",
    '{"id":25,"lang":"en","text":"a\tb","entities":{"hashtags":[{"text":"x"}]}}',
]

# Made-up feed lines covering every kind of input the producer meets.
FEED = [
    ('{"id":1,"lang":"en","text":"t","timestamp_ms":"1704067200000","entities":{"hashtags":[{"text":"Spark"},{"text":"data"}]}}',
     ("1704067200000", ["Spark", "data"])),
    ('{"id":2,"lang":"en","text":"t","timestamp_ms":"2","entities":{"hashtags":[{"text":"a"},{"text":"a"},{"text":"A"}]}}',
     ("2", ["a", "a", "A"])),
    ('{"id":3,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}}', (None, ["x"])),
    ('{"id":4,"lang":"en","text":"t","timestamp_ms":"4","entities":{"hashtags":[{"text":"café","extra":1}]}}',
     ("4", ["café"])),
    ('{"id":9,"lang":"en","text":"t","timestamp_ms":1704067200001,"entities":{"hashtags":[{"text":null},{"text":"y"}]}}',
     ("1704067200001", [None, "y"])),
    ('{"id":5,"lang":"en","text":"#x","timestamp_ms":"5","entities":{"hashtags":[]}}', None),
    ('{"id":6,"lang":"fr","text":"t","timestamp_ms":"6","entities":{"hashtags":[{"text":"x"}]}}', None),
    ('{"id":10,"lang":"EN","text":"t","entities":{"hashtags":[{"text":"x"}]}}', None),
    ('{"delete":{"status":{"id":1}}}', None),
    ('{"delete":null,"id":8,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}}', None),
    ('{"notice":1}', None),
    ('{"id":11,"lang":"en","text":"no entities"}', None),
    ("not json", None),
    ('{"id":12,"lang":"en","text":"trunc', None),
    ('{"id":13,"lang":"en","text":"t","entities":{"hashtags":[{"text":"x"}]}} trailing', None),
    ("   ", None),
    ("", None),
    *((line, None) for line in NOT_ONE_OBJECT),
]

# Made-up topic payloads and the record each must decode to.
PAYLOADS = [
    (b'{"timestamp":"1704067200000","hashtags":["a","a","A"]}', 1704067200000, ["a", "a", "A"]),
    (b'{"timestamp":1704067200000,"hashtags":["b"]}', 1704067200000, ["b"]),
    (b'{"timestamp":null,"hashtags":["c"]}', None, ["c"]),
    (b'{"hashtags":["d"]}', None, ["d"]),
    (b'{"timestamp":"abc","hashtags":["e"]}', None, ["e"]),
    (b'{"timestamp":"12.7","hashtags":["f"]}', None, ["f"]),
    (b'{"timestamp":" 12 ","hashtags":["g"]}', 12, ["g"]),
    (b'{"timestamp":"-7","hashtags":["g2"]}', -7, ["g2"]),
    (b'{"timestamp":"99999999999999999999","hashtags":["h"]}', None, ["h"]),
    (b'{"timestamp":"1e12","hashtags":["h2"]}', None, ["h2"]),
    (b'{"timestamp":"5","hashtags":"x"}', 5, None),
    (b'{"timestamp":"6","hashtags":[1,null,"y"]}', 6, ["1", None, "y"]),
    (b'{"timestamp":"7","hashtags":[],"extra":1}', 7, []),
    (b'{"timestamp": "8", "hashtags": ["caf\\u00e9"]}', 8, ["café"]),
    (b"not json", None, None),
    (b'{"timestamp":"9","hashtags":["trunc', None, None),
    (b"[1,2]", None, None),
    (b"", None, None),
    (None, None, None),
    (b'\xff\xfe{"timestamp":"1","hashtags":["bad"]}', None, None),  # made-up invalid UTF-8
    (b'{"timestamp":"3","hashtags":["t"]} trailing', None, None),
    (b'{"timestamp":"3","hashtags":["t"]},{"timestamp":"4"}', None, None),
    (b"{'timestamp':'3','hashtags':['t']}", None, None),
    (b'{"timestamp":"3","hashtags":["a\tb"]}', None, None),
]


def test_producer_keeps_only_publishable_lines(spark):
    lines = spark.createDataFrame(
        [("f", None, line) for line, _ in FEED], "file_name string, landed_at timestamp, value string"
    )
    got = sorted((r["timestamp"] or "", tuple(r["hashtags"])) for r in feed_messages(lines).collect())
    want = sorted((ts or "", tuple(tags)) for _, out in FEED if out for ts, tags in [out])
    assert got == want


def test_line_kinds(spark):
    lines = spark.createDataFrame(
        [("f", None, line) for line, _ in FEED], "file_name string, landed_at timestamp, value string"
    )
    kinds = [r["kind"] for r in parse_feed_lines(lines).collect()]
    assert kinds.count("blank") == 2
    assert kinds.count("malformed") == 3 + len(NOT_ONE_OBJECT)
    assert kinds.count("delete") == 2
    assert kinds.count("notice") == 1
    assert kinds.count("post") == len(FEED) - 8 - len(NOT_ONE_OBJECT)


def test_every_payload_gives_exactly_one_record(spark):
    msgs = spark.createDataFrame(
        [(v, "tweets", 0, i) for i, (v, _, _) in enumerate(PAYLOADS)],
        "value binary, topic string, partition int, offset long",
    )
    got = decode_records(msgs, keep=("offset",)).orderBy("offset").collect()
    assert len(got) == len(PAYLOADS)
    for row, (_, ts, tags) in zip(got, PAYLOADS):
        assert (row["timestamp"], row["hashtags"]) == (ts, tags)
    assert got[0]["dt"].isoformat() == "2024-01-01"


def test_quarantine_reasons(spark):
    msgs = spark.createDataFrame(
        [(v, "tweets", 0, i, None) for i, (v, _, _) in enumerate(PAYLOADS)],
        "value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = {r["offset"]: r["reason"] for r in quarantine_messages(msgs).collect()}
    assert got == {
        4: "bad_timestamp", 5: "bad_timestamp", 8: "bad_timestamp", 9: "bad_timestamp",
        10: "bad_hashtags", 14: "malformed", 15: "malformed", 16: "malformed",
        17: "empty_value", 18: "null_value", 19: "bad_utf8", 20: "malformed", 21: "malformed", 22: "malformed", 23: "malformed",
    }


def test_landed_files_are_read_with_file_and_time(spark):
    root = scratch_path(spark, "landing-test")
    local = root.removeprefix("file:")
    os.makedirs(os.path.join(local, "dt=2024-01-01"), exist_ok=True)
    with open(os.path.join(local, "dt=2024-01-01", "feed-1.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(line for line, _ in FEED[:3]) + "\n")
    got = read_landed_lines(spark, root).collect()
    assert [r["value"] for r in got] == [line for line, _ in FEED[:3]]
    assert all(r["file_name"].endswith("feed-1.jsonl") and r["landed_at"] is not None for r in got)


def _land_batches(spark, folder, batches):
    for rows in batches:
        df = spark.createDataFrame(rows, "timestamp bigint, hashtags array<string>")
        df.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_counted_and_late_mentions_add_up_to_all(spark):
    # Made-up event minutes of what arrives for each run of the job; the last run only closes the windows.
    minutes = [[1], [30], [3], [60], [61], [2], [100], [5, 99], [500]]
    root = scratch_path(spark, "late-sum")
    landing = os.path.join(root, "landing")
    start, duration, delay = 1_704_067_200_000, 600_000, 300_000
    _land_batches(spark, landing, [[(start + m * 60_000, ["a"]) for m in batch] for batch in minutes])
    stream = spark.readStream.schema("timestamp bigint, hashtags array<string>").option("maxFilesPerTrigger", "1")
    store = st.stream_trends(spark, stream.parquet(landing), root, duration, delay, 10, by_window=False)
    counted = {r["window_start_ms"]: r["mentions"] for r in spark.read.parquet(store).collect()}

    arrived = [(dt.datetime.fromtimestamp(60 * run + 7, dt.timezone.utc), start + m * 60_000) for run, b in enumerate(minutes) for m in b]
    log = spark.createDataFrame(
        [(i, at, t, ["a"]) for i, (at, t) in enumerate(arrived)] + [(98, arrived[5][0], start, [None]), (99, arrived[5][0], None, ["a"])],
        "record_id bigint, arrived_at timestamp, timestamp bigint, hashtags array<string>",
    )
    dropped = [r["timestamp"] for r in dropped_as_late(log, duration, delay, interval_ms=60_000).collect()]
    closed = [start + m * 60_000 for batch in minutes[:-1] for m in batch]
    assert dropped and sum(counted.values()) + len(dropped) == len(closed)
    for window in {t - t % duration for t in closed}:
        inside = sum(t - t % duration == window for t in closed)
        assert counted.get(window, 0) + sum(t - t % duration == window for t in dropped) == inside


def test_streaming_windows_drop_late_rows_and_recompute_recovers_them(spark):
    minute = 60_000
    t0 = 1_704_067_200_000

    def at(m):
        return None if m is None else t0 + m * minute

    # Made-up micro-batches with out-of-order, late and untimed rows.
    batches = [
        [(at(1), ["a"]), (at(2), ["a", "b"])],
        [(at(12), ["b"]), (at(9), ["a"])],
        [(at(30), ["c"])],
        [(at(31), ["c"])],
        [(at(3), ["a"]), (None, ["z"])],
        [(at(60), ["end"])],
    ]
    root = scratch_path(spark, "late-data-test")
    landing = os.path.join(root, "landing")
    _land_batches(spark, landing, batches)
    stream = spark.readStream.schema("timestamp bigint, hashtags array<string>").option("maxFilesPerTrigger", "1").parquet(landing)
    store = st.stream_trends(spark, stream, root, duration_ms=10 * minute, delay_ms=5 * minute, k=10)
    got = {(r["window_start_ms"], r["hashtag"], r["mentions"]) for r in spark.read.parquet(store).collect()}
    assert got == {(at(0), "a", 3), (at(0), "b", 1), (at(10), "b", 1), (at(30), "c", 2)}

    archive = spark.read.parquet(landing)
    fresh = {(r["window_start_ms"], r["hashtag"], r["mentions"]) for r in trends_since(archive, 0, 10 * minute, 10).collect()}
    assert (at(0), "a", 4) in fresh and (at(60), "end", 1) in fresh


def test_wire_messages_are_json_with_nulls(spark):
    from tagtide.operators.messages import encode_records

    recs = spark.createDataFrame([(None, ["x", None]), ("5", [])], "timestamp string, hashtags array<string>")
    values = [json.loads(bytes(r["value"]).decode("utf-8")) for r in encode_records(recs).collect()]
    assert values == [{"timestamp": None, "hashtags": ["x", None]}, {"timestamp": "5", "hashtags": []}]
    assert encode_records(recs).where(F.col("key").isNotNull()).count() == 0


def test_session_boundaries(spark):
    from tagtide.operators.analytics import hashtag_sessions

    gap = 1_800_000
    base = 1_704_067_200_000
    # Made-up mention times: a run crossing bucket edges, a tie, and an exact-gap split.
    times = [base + 10, base + gap - 1, base + gap + 5, base + 2 * gap + 4, base + 2 * gap + 4, base + 3 * gap + 4]
    records = spark.createDataFrame([(t, ["x"]) for t in times] + [(base, ["y", None])], "timestamp long, hashtags array<string>")
    got = sorted(tuple(r) for r in hashtag_sessions(records, gap).collect())
    assert got == [
        ("x", base + 10, base + 2 * gap + 4 + gap, 5),
        ("x", base + 3 * gap + 4, base + 4 * gap + 4, 1),
        ("y", base, base + gap, 1),
    ]


def test_streaming_sliding_windows_match_batch(spark):
    from tagtide.operators.mentions import trends as batch_trends
    from tagtide.sources.tables import read_archive_records
    from tagtide.streaming.runner import table_stream
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.001")
    root = scratch_path(spark, "sliding-stream")
    hour, quarter, delay = 3_600_000, 900_000, 300_000
    stream = table_stream(spark, folder, "archive_records.parquet")
    store = st.stream_trends(spark, stream, root, hour, delay, 10, by_window=False, slide_ms=quarter)
    got = {(r["window_start_ms"], r["hashtag"], r["mentions"], r["rank"]) for r in spark.read.parquet(store).collect()}
    archive = read_archive_records(spark, folder)
    timed = archive.where(F.col("timestamp").between(0, 253402300799999))
    mark = timed.agg(F.max("timestamp")).first()[0] - delay
    want = {
        (r["window_start_ms"], r["hashtag"], r["mentions"], r["rank"])
        for r in batch_trends(archive, hour, 10, slide_ms=quarter).where(F.col("window_end_ms") <= mark).collect()
    }
    assert got == want and len(got) > 0
