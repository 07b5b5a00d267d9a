"""Mentions, counts, event-time windows and top-k trends.

A mention is one non-null element of a record's tag list; repeats inside a
record and repeated records all count, and tags compare as exact strings.
Every count here is a hash aggregate, which Spark plans as a partial
(map-side) aggregate before the shuffle and a final one after it, so a tag
found in a third of all records still sends one partial row per map task.
Per-window top-k ranks through ``row_number() <= k`` directly over the
window, which Spark plans as a group limit on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import mentions_of
from tagtide.functions.time import is_timed, window_start


def explode_hashtags(records: DataFrame, keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """One row per mention: the kept record columns plus ``hashtag``."""
    return records.select(*keep, F.explode(mentions_of("hashtags")).alias("hashtag"))


def timed_records(records: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Records whose event time is usable (not null, years 1970-9999)."""
    return records.where(is_timed(ts))


def timed_mentions(records: DataFrame) -> DataFrame:
    """``timestamp, hashtag`` for every mention in a timed record."""
    return explode_hashtags(timed_records(records))


def hashtag_counts(records: DataFrame) -> DataFrame:
    """All-time mentions per tag, whatever the record's timestamp."""
    return explode_hashtags(records, keep=()).groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def _window_starts(ts: Column, duration_ms: int, slide_ms: int) -> Column:
    """Starts of every sliding window holding ``ts`` (multiples of the slide)."""
    last = window_start(ts, slide_ms)
    n = -(-duration_ms // slide_ms)  # ceil(duration / slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last - i.cast("long") * F.lit(slide_ms))
    if duration_ms % slide_ms == 0:
        return starts  # each of the n windows holds ts
    return F.filter(starts, lambda s: s > ts - F.lit(duration_ms))


def windowed_counts(records: DataFrame, duration_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Mentions per tag in tumbling (or sliding) UTC event-time windows.

    Columns ``window_start_ms, window_end_ms, hashtag, mentions``.  Untimed
    records fall in no window.
    """
    mentions = timed_mentions(records)
    if slide_ms is None or slide_ms == duration_ms:
        start = window_start(F.col("timestamp"), duration_ms)
    else:
        start = F.explode(_window_starts(F.col("timestamp"), duration_ms, slide_ms))
    return (
        mentions.select(start.alias("window_start_ms"), "hashtag")
        .groupBy("window_start_ms", "hashtag")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .select(
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(duration_ms)).alias("window_end_ms"),
            "hashtag",
            "mentions",
        )
    )


def rank_within(
    counts: DataFrame,
    k: int,
    partition_by: Sequence[str],
    score: str = "mentions",
    tie: str = "hashtag",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the k best rows per group: ``score`` descending, then ``tie`` ascending.

    The ``row_number() <= k`` filter sits directly on the window so the plan
    gets a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_trends_per_window(counts: DataFrame, k: int) -> DataFrame:
    """Top k tags of each window: ``window_start_ms, window_end_ms, hashtag, mentions, rank``."""
    return rank_within(counts, k, ["window_start_ms"]).select(
        "window_start_ms", "window_end_ms", "hashtag", "mentions", "rank"
    )


def top_trends_overall(counts: DataFrame, k: int) -> DataFrame:
    """Top k tags over all counts: ``hashtag, mentions, rank``.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k rows
    per partition, so no single task sees all tags.
    """
    top = counts.orderBy(F.col("mentions").desc(), F.col("hashtag").asc()).limit(k)
    w = Window.orderBy(F.col("mentions").desc(), F.col("hashtag").asc())
    return top.select("hashtag", "mentions", F.row_number().over(w).cast("long").alias("rank"))


def trends(records: DataFrame, duration_ms: int, k: int, slide_ms: int | None = None) -> DataFrame:
    """Windowed counts followed by per-window top k."""
    return top_trends_per_window(windowed_counts(records, duration_ms, slide_ms), k)
