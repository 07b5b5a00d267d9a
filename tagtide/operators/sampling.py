"""Trend estimates from a repeatable hash sample of the feed's posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.time import DAY_MS
from tagtide.operators.mentions import rank_within, windowed_counts
from tagtide.operators.posts import classify_lines, producer_selection, records_from_wire, sample_by_id


def sampled_daily_trends(lines: DataFrame, fraction: float, language: str = "en", k: int = 10) -> DataFrame:
    """Daily top k estimated from the posts whose id hash falls in the sample.

    Posts are sampled by id before the producer's filters, as the feed
    service would; each sampled mention stands for ``1 / fraction`` mentions.
    Columns ``window_start_ms, window_end_ms, hashtag, sampled_mentions,
    estimated_mentions, rank``.
    """
    classified = classify_lines(lines).withColumn("id", F.col("f.id"))
    sampled = sample_by_id(classified.where(F.col("kind") == "post"), fraction, "id")
    records = records_from_wire(producer_selection(sampled, language))
    counts = windowed_counts(records, DAY_MS).withColumnRenamed("mentions", "sampled_mentions")
    est = counts.withColumn("estimated_mentions", F.col("sampled_mentions") / F.lit(float(fraction)))
    return rank_within(est, k, ["window_start_ms"], score="sampled_mentions").select(
        "window_start_ms", "window_end_ms", "hashtag", "sampled_mentions", "estimated_mentions", "rank"
    )
