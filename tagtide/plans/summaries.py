"""Small stored summaries of each day, from which any range of days is answered.

A day has one sketch of its frequent tags and its number of mentions, and for each
tag the number of posts and a sketch of their authors.  Sketches of several days
are merged, so no question reads the posts again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import mentions_of
from tagtide.functions.time import archive_dt
from tagtide.operators.mentions import top_trends_overall
from tagtide.session import scratch_path

#: Tags that a day's sketch tracks; a count is off by a few parts in this number of all mentions.
TRACKED_TAGS = 100_000
#: Author sketches hold up to 2 ** 14 values, for a standard error of 0.8%.
SKETCH_BITS = 14


def summarise_days(spark: SparkSession, posts: DataFrame, root: str) -> None:
    """Write each day's summaries under ``root``, replacing those of the same days.

    ``posts`` has ``timestamp, author, hashtags``; posts without a usable timestamp are left out.
    """
    tags = F.posexplode(mentions_of("hashtags")).alias("place", "hashtag")
    mentions = posts.select(archive_dt("timestamp").alias("day"), "author", mentions_of("hashtags").alias("tags"), tags)
    # A post counts once for each tag, however often it repeats it.
    first = (F.array_position("tags", F.col("hashtag")) == F.col("place") + 1).alias("first")
    path = scratch_path(spark, "mentions")
    mentions.where("day is not null").select("day", "author", "hashtag", first).write.parquet(path)
    mentions = spark.read.parquet(path)

    frequent = F.expr(f"approx_top_k_accumulate(hashtag, {TRACKED_TAGS})").alias("frequent")
    days = mentions.groupBy("day").agg(F.count(F.lit(1)).alias("mentions"), frequent)
    by_tag = mentions.groupBy("day", "hashtag").agg(
        F.count_if("first").alias("posts"), F.theta_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors")
    )
    for name, rows in (("days", days), ("tags", by_tag)):
        writer = rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{root}/{name}")


def in_ranges(summaries: DataFrame, first_day: dt.date, last_day: dt.date, lengths: Sequence[int]) -> DataFrame:
    """Each day's rows once for every run of ``lengths`` days within the period that holds it: adds ``first_day, days``."""
    day = dt.timedelta(1)
    starts = [(first_day + i * day, n) for n in lengths for i in range((last_day - first_day).days + 2 - n)]
    ranges = [(start + i * day, start, n) for start, n in starts for i in range(n)]
    # A few rows for each day of the period, however many records there are.
    ranges = summaries.sparkSession.createDataFrame(ranges, "day date, first_day date, days bigint")
    return summaries.join(F.broadcast(ranges), "day")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def leading_tags(
    spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date, lengths: Sequence[int], share: float = 0.01
) -> DataFrame:
    """``first_day, days, hashtag, mentions_estimate, authors_estimate`` of tags with ``share`` of a range's mentions.

    Tags are reported from 0.95 times the share on, so that none is missed by an estimate that is a little low.
    """
    most = int(1 / (0.9 * share)) + 2
    merged = in_ranges(_read(spark, root, "days"), first_day, last_day, lengths).groupBy("first_day", "days").agg(
        F.sum("mentions").alias("total"), F.expr(f"approx_top_k_combine(frequent, {TRACKED_TAGS})").alias("frequent")
    )
    items = merged.select("first_day", "days", "total", F.explode(F.expr(f"approx_top_k_estimate(frequent, {most})")).alias("t"))
    leading = items.where(F.col("t.count") >= F.lit(0.95 * share) * F.col("total")).select(
        "first_day", "days", F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("mentions_estimate")
    )
    by_tag = _read(spark, root, "tags").join(leading.select("hashtag").distinct(), "hashtag", "left_semi")
    keys = ["first_day", "days", "hashtag"]
    authors = in_ranges(by_tag, first_day, last_day, lengths).groupBy(*keys).agg(F.theta_union_agg("authors", F.lit(SKETCH_BITS)).alias("authors"))
    estimate = F.theta_sketch_estimate("authors").cast("double").alias("authors_estimate")
    return leading.join(authors, keys).select(*keys, "mentions_estimate", estimate)


def shared_audiences(
    spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date, days: int = 7, leading: int = 50
) -> DataFrame:
    """For each run of ``days`` days and pair of the tags in most posts: estimates of their authors and of those in common."""
    by_tag = _read(spark, root, "tags").where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    top = top_trends_overall(by_tag.groupBy("hashtag").agg(F.sum("posts").alias("mentions")), leading).select("hashtag")
    ranged = in_ranges(by_tag.join(top, "hashtag", "left_semi"), first_day, last_day, [days])
    audiences = ranged.groupBy("first_day", "hashtag").agg(F.theta_union_agg("authors", F.lit(SKETCH_BITS)).alias("authors"))
    audiences = audiences.where(F.theta_sketch_estimate("authors") > 0)
    # A range has as many rows as there are leading tags, so its pairs are few.
    one = audiences.select("first_day", F.col("hashtag").alias("tag_a"), F.col("authors").alias("a"))
    other = audiences.select("first_day", F.col("hashtag").alias("tag_b"), F.col("authors").alias("b"))
    sizes = {"authors_a": F.col("a"), "authors_b": F.col("b"), "shared_authors": F.theta_intersection("a", "b")}
    estimates = [F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in sizes.items()]
    return one.join(other, "first_day").where("tag_a < tag_b").select("first_day", "tag_a", "tag_b", *estimates)
