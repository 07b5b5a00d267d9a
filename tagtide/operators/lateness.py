"""Which records a streaming trend job discards because they arrive too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import mentions_of
from tagtide.functions.time import is_timed, window_start


def dropped_as_late(log: DataFrame, duration_ms: int, delay_ms: int, interval_ms: int) -> DataFrame:
    """Tagged records whose window was closed before they arrived, for a job that runs every ``interval_ms``.

    ``log`` has ``record_id, arrived_at, timestamp, hashtags``.  A window closes
    once the watermark, the largest event time so far less ``delay_ms``, reaches
    its end.  Spark drops the rows of a micro-batch by the watermark that the
    batch before it had, so the event times of that batch do not count yet.
    ``watermark_ms`` is the one that closed the window.
    """
    run = F.floor(F.unix_millis("arrived_at") / F.lit(interval_ms)).alias("run")
    timed = log.where(is_timed("timestamp")).select("record_id", "arrived_at", "timestamp", "hashtags", run)
    # One row for each run of the job, however many records it takes, so a single task can order them.
    latest = timed.groupBy("run").agg(F.max("timestamp").alias("latest"))
    earlier = Window.orderBy("run").rangeBetween(Window.unboundedPreceding, -2)
    marks = latest.select("run", (F.max("latest").over(earlier) - F.lit(delay_ms)).alias("watermark_ms"))
    tagged = timed.where(F.size(mentions_of("hashtags")) > 0)
    start = window_start("timestamp", duration_ms).alias("window_start_ms")
    late = tagged.join(marks, "run").select("record_id", "arrived_at", "timestamp", "hashtags", start, "watermark_ms")
    return late.where(F.col("window_start_ms") + F.lit(duration_ms) <= F.col("watermark_ms"))
