"""Streaming activity sessions: runs of a tag's mentions without a long silence.

Spark keeps the open sessions of every tag as state and merges those that a new
mention connects.  A session is emitted once, after the watermark passes its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.tags import mentions_of
from tagtide.functions.time import is_timed
from tagtide.sources.tables import read_or_empty
from tagtide.streaming.runner import with_trigger

SESSIONS_DDL = "hashtag string, session_start_ms bigint, session_end_ms bigint, mentions bigint"
#: Makes each task merge its mentions into sessions before the shuffle, so a hot tag sends few rows.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def closed_sessions(records: DataFrame, gap_ms: int, delay_ms: int) -> DataFrame:
    """``hashtag, session_start_ms, session_end_ms, mentions`` of sessions that no later record can extend.

    The watermark follows the largest event time less ``delay_ms``.  A session
    ends ``gap_ms`` after its last mention.
    """
    timed = records.where(is_timed("timestamp")).withColumn("event_time", F.timestamp_millis("timestamp"))
    mentions = timed.withWatermark("event_time", f"{delay_ms} milliseconds").select(
        "event_time", F.explode(mentions_of("hashtags")).alias("hashtag")
    )
    # Spark joins sessions that touch; a silence of exactly the gap must part them, so theirs end a microsecond early.
    session = F.session_window("event_time", f"{gap_ms * 1000 - 1} microseconds").alias("session")
    return mentions.groupBy(session, "hashtag").agg(F.count(F.lit(1)).alias("mentions")).select(
        "hashtag",
        F.unix_millis("session.start").alias("session_start_ms"),
        (F.unix_millis("session.end") + 1).alias("session_end_ms"),
        "mentions",
    )


def start_sessions_sink(
    records: DataFrame, root: str, gap_ms: int, delay_ms: int, available_now: bool = True
) -> StreamingQuery:
    """Append closed sessions to files under ``root/sessions`` (exactly-once through the file sink's log)."""
    conf = records.sparkSession.conf
    before = conf.get(MERGE_FIRST)
    writer = closed_sessions(records, gap_ms, delay_ms).writeStream.format("parquet")
    writer = writer.option("path", os.path.join(root, "sessions")).option(
        "checkpointLocation", os.path.join(root, "_checkpoints", "sessions")
    )
    conf.set(MERGE_FIRST, "true")  # a query keeps the settings that it was started with
    try:
        return with_trigger(writer, available_now).start()
    finally:
        conf.set(MERGE_FIRST, before)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(root, "sessions"), SESSIONS_DDL)
