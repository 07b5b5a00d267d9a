"""Consumer-side operators: topic messages to typed hashtag records.

Decoding is a projection: one row in, one row out, nothing filtered or
deduplicated, so an unreadable payload becomes a row of nulls.  Resume
points come from the sinks' commit log and are applied with a join against
a table of one row per (topic, partition), broadcast when its size is within
a checked bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.json import (
    decode_message,
    encode_message,
    has_key,
    integer_text_to_long,
    message_fields,
    message_payload_text,
    top_level_keys,
)
from tagtide.functions.time import archive_dt
from tagtide.operators.joins import join_small

def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def decode_payload(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value`` as text; null when null, empty or not valid UTF-8."""
    return messages.select(*keep, message_payload_text("value").alias("value"))


def parse_messages(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``record`` struct parsed permissively from the JSON text (nulls for anything but one JSON object)."""
    record = F.when(top_level_keys("value").isNotNull(), message_fields("value"))
    return df.select(*keep, record.alias("record"))


def flatten_record(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lifts the record's fields to columns and drops the envelope."""
    return df.select(*keep, "record.*")


def cast_timestamp(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``timestamp`` text to a 64-bit integer (null unless an optionally signed integer) and ``dt``."""
    ts = integer_text_to_long(F.col("timestamp"))
    return df.select(*keep, ts.alias("timestamp"), "hashtags").withColumn("dt", archive_dt("timestamp"))


def decode_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``timestamp long, hashtags array<string>, dt date`` for every message (plus ``keep`` columns).

    One row per message: payload to text, permissive JSON parse, flatten,
    integer timestamp.  All four steps are projections of one stage.
    """
    return cast_timestamp(flatten_record(parse_messages(decode_payload(messages, keep), keep), keep), keep)


def encode_records(records: DataFrame) -> DataFrame:
    """Keyless wire messages: one ``value binary`` JSON payload per record."""
    return records.select(F.lit(None).cast("binary").alias("key"), encode_message("timestamp", "hashtags").alias("value"))


def quarantine_messages(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """Messages whose payload does not fully decode, with the first reason that applies."""
    v = F.col("value")
    text = message_payload_text(v)
    keys = top_level_keys(text)
    raw = F.from_json(text, "timestamp string, hashtags string")
    as_list = F.from_json(text, "hashtags array<string>").getField("hashtags")
    ts_text = raw.getField("timestamp")
    hashtags_text = raw.getField("hashtags")
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("bad_utf8"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(
            has_key(keys, "timestamp") & ts_text.isNotNull() & integer_text_to_long(ts_text).isNull(),
            F.lit("bad_timestamp"),
        )
        .when(has_key(keys, "hashtags") & hashtags_text.isNotNull() & as_list.isNull(), F.lit("bad_hashtags"))
    )
    flagged = of_topic(messages, topic).select("partition", "offset", "value", "timestamp", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Per sink, topic and partition: the row of the largest batch id."""
    latest = offsets.groupBy("sink", "topic", "partition").agg(
        F.max_by(F.struct("next_offset", "committed_at"), "batch_id").alias("c")
    )
    return latest.select(
        "sink", "topic", "partition",
        F.col("c.next_offset").alias("committed_offset"),
        F.col("c.committed_at").alias("last_commit_at"),
    )


def resume_from_commits(
    messages: DataFrame, offsets: DataFrame, sink: str, topic: str = "tweets"
) -> DataFrame:
    """Messages of ``topic`` at or after ``sink``'s committed position in their partition.

    A partition without a commit row resumes from its first offset.
    """
    points = latest_commits(offsets.where((F.col("sink") == sink) & (F.col("topic") == topic))).select(
        "partition", "committed_offset"
    )
    msgs = of_topic(messages, topic)
    joined = join_small(msgs, points, ["partition"], "left")
    return joined.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))).drop(
        "committed_offset"
    )


# ------------------------------------------------------------- topic health


def event_lateness(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """``partition, event_ms, lateness_ms`` for messages whose payload carries a usable event time."""
    decoded = of_topic(messages, topic).select(
        "partition", F.unix_millis("timestamp").alias("append_ms"), decode_message("value").alias("r")
    )
    timed = decoded.select("partition", "append_ms", F.col("r.timestamp").alias("event_ms")).where(
        archive_dt("event_ms").isNotNull()
    )
    return timed.select("partition", "event_ms", (F.col("append_ms") - F.col("event_ms")).alias("lateness_ms"))


def late_arrivals(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """Per event hour: messages, those over five minutes and over an hour late, and the worst lateness."""
    late = event_lateness(messages, topic)
    hour = (F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(3_600_000))).alias("event_hour_ms")
    return late.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lateness_ms") > 300_000, F.lit(1))).alias("late_over_5m"),
        F.count(F.when(F.col("lateness_ms") > 3_600_000, F.lit(1))).alias("late_over_1h"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def ingest_lag_percentiles(messages: DataFrame, topic: str = "tweets", accuracy: int = 10_000) -> DataFrame:
    """Per partition: message count and approximate p50/p95/p99 of lateness."""
    late = event_lateness(messages, topic)
    q = F.percentile_approx("lateness_ms", [0.5, 0.95, 0.99], accuracy)
    return late.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "partition",
        "messages",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p95_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )


def duplicate_payloads(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """Byte-identical payloads published more than once."""
    msgs = of_topic(messages, topic).where(F.col("value").isNotNull() & (F.length("value") > 0))
    grouped = msgs.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_append"),
        F.max("timestamp").alias("last_append"),
    )
    return grouped.where(F.col("copies") >= 2)


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of absent offsets inside each topic partition.

    Offsets are cut into buckets so that no task sorts a whole partition:
    gaps inside a bucket come from a window over that bucket, and gaps that
    straddle buckets from a window over per-bucket minima and maxima.
    """
    keys = ("topic", "partition")
    o = messages.select(*keys, "offset", F.floor(F.col("offset") / F.lit(bucket_size)).alias("bucket"))
    w = Window.partitionBy(*keys, "bucket").orderBy("offset")
    inner = o.select(*keys, F.lag("offset").over(w).alias("prev"), F.col("offset").alias("next"))
    spans = o.groupBy(*keys, "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy(*keys).orderBy("bucket")
    across = spans.select(*keys, F.lag("hi").over(wb).alias("prev"), F.col("lo").alias("next"))
    gaps = inner.unionByName(across).where(F.col("next") - F.col("prev") > 1)
    return gaps.select(
        *keys,
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("prev") - 1).alias("missing"),
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per sink, topic and partition: committed position, partition end, and messages still waiting.

    Sink names are configuration (a handful), so they are read to the driver;
    one pass over the topic then counts the waiting messages of every sink.
    """
    sinks = sorted(r["sink"] for r in offsets.select("sink").distinct().collect())
    commits = latest_commits(offsets)
    # One row per topic partition, with every sink's position in a column of its own.
    reached = [F.max(F.when(F.col("sink") == s, F.col("committed_offset"))).alias(f"from_{i}") for i, s in enumerate(sinks)]
    points = commits.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("sinks"), *reached)
    placed = join_small(messages.select("topic", "partition", "offset"), points, ["topic", "partition"], "left")
    waiting = [
        F.count(F.when(F.col(f"from_{i}").isNull() | (F.col("offset") >= F.col(f"from_{i}")), F.lit(1))).alias(f"pending_{i}")
        for i in range(len(sinks))
    ]
    counted = placed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"), *waiting)
    by_sink = [F.struct(F.lit(s).alias("sink"), F.col(f"pending_{i}").alias("pending")) for i, s in enumerate(sinks)]
    per_sink = F.inline(F.array(*by_sink).cast("array<struct<sink: string, pending: bigint>>"))
    return counted.select("topic", "partition", "end_offset", per_sink).join(
        commits, ["sink", "topic", "partition"], "left"
    ).select("sink", "topic", "partition", "committed_offset", "last_commit_at", "end_offset", "pending")


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic partition and UTC hour of arrival."""
    ms = F.unix_millis("timestamp")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000))).alias("hour_start")
    return messages.groupBy("topic", "partition", hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
    )

