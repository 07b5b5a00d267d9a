"""Streaming trends: event-time windows with a watermark, ranked once each window closes.

Windowed counts run in append mode, so Spark emits a window exactly once,
after the watermark (largest event time seen minus the delay) passes its
end, and drops its state then; rows for windows already closed are dropped
as late.  The counts of open windows lie on disk.

Ranking is not allowed on a stream, so each micro-batch of closed
windows is ranked inside ``foreachBatch``, where every window arrives whole,
and written to the trend store by replacing whole windows, which makes a
replayed batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import mentions_of
from tagtide.functions.time import is_timed
from tagtide.operators.mentions import top_trends_per_window
from tagtide.sinks.trend_store import TREND_COLUMNS, TREND_DDL, replace_windows
from tagtide.streaming.runner import await_all, state_on_disk, table_stream, with_trigger


def closed_window_counts(
    records: DataFrame, duration_ms: int, delay_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Mentions per tag and tumbling (or sliding) window, emitted once the watermark passes the window.

    The watermark follows the largest event time of timed records, whether
    or not they carry tags.  Other records get no event time, so no window
    holds them.  Spark would move a filter on their timestamps below the
    decoding of messages, and decode each message once for every use there.
    """
    event_time = F.when(is_timed("timestamp"), F.timestamp_millis("timestamp"))
    mentions = records.withColumn("event_time", event_time).withWatermark("event_time", f"{delay_ms} milliseconds").select(
        "event_time", F.explode(mentions_of("hashtags")).alias("hashtag")
    )
    slide = f"{slide_ms or duration_ms} milliseconds"
    counts = mentions.groupBy(F.window("event_time", f"{duration_ms} milliseconds", slide), "hashtag").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    return counts.select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        "hashtag",
        "mentions",
    )


def start_trend_store_sink(
    counts: DataFrame, store_path: str, checkpoint: str, k: int, available_now: bool = True, by_window: bool = True
):
    """Rank each micro-batch of closed windows and write it to the store.

    With ``by_window`` the store is partitioned by window and each batch
    replaces the windows it holds.  Otherwise the batch is written under its
    own ``batch_id`` partition, replacing only that partition: append mode
    emits a window once, so this is idempotent too, and suits short windows
    where one folder per window would mean many tiny files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_trends_per_window(batch, k)
        if by_window:
            replace_windows(ranked, store_path)
        else:
            (
                ranked.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(store_path)
            )

    writer = counts.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    with state_on_disk(counts.sparkSession):
        return with_trigger(writer, available_now).start()


def stream_trends(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    duration_ms: int,
    delay_ms: int,
    k: int,
    available_now: bool = True,
    by_window: bool = True,
    slide_ms: int | None = None,
) -> str:
    """Run streaming trends over ``records`` into the store at ``root/store``; returns that path."""
    store = os.path.join(root, "store")
    q = start_trend_store_sink(
        closed_window_counts(records, duration_ms, delay_ms, slide_ms),
        store,
        os.path.join(root, "_checkpoints", "trends"),
        k,
        available_now,
        by_window,
    )
    await_all([q])
    return store


def archive_stream_trends(spark: SparkSession, tables_dir: str, root: str, duration_ms: int, delay_ms: int, k: int) -> DataFrame:
    """Streaming trends over the archive table's files; returns the store's rows."""
    records = table_stream(spark, tables_dir, "archive_records.parquet")
    store = stream_trends(spark, records, root, duration_ms, delay_ms, k, by_window=False)
    return spark.read.schema(TREND_DDL + ", batch_id bigint").parquet(store).select(*TREND_COLUMNS)


def running_counts(spark: SparkSession, records: DataFrame, root: str, available_now: bool = True) -> str:
    """All-time mentions per tag; returns the path that ``read_running_counts`` reads.

    The checkpointed state holds one row per tag, so a restart continues the
    counts.  Each micro-batch appends the new counts of the tags it changed.
    """
    counts = records.select(F.explode(mentions_of("hashtags")).alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    out = os.path.join(root, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", os.path.join(root, "_checkpoints", "counts")
    )
    with state_on_disk(spark):
        query = with_trigger(writer, available_now).start()
    await_all([query])
    return out


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """``hashtag, mentions`` now: counts only grow, so the largest one of a tag is its latest."""
    stored = spark.read.schema("hashtag string, mentions bigint").parquet(path)
    return stored.groupBy("hashtag").agg(F.max("mentions").alias("mentions"))
