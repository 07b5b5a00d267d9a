"""The whole service as one batch job: landed feed lines to stored daily top trends.

Each run keeps what its lines say of each post: the earliest line, and whether a
delete line withdraws it.  What the post counted for before the run is subtracted
from the kept totals, and what it counts for now is added.  So a withdrawn post's
mentions go away again, whichever line lands first, and only the windows that
changed are ranked anew.  Lines that land again change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json import integer_text_to_long
from tagtide.functions.time import DAY_MS, is_timed, window_start
from tagtide.operators.mentions import explode_hashtags, rank_within
from tagtide.operators.posts import classify_lines, tag_list_of
from tagtide.plans.totals import read_totals, revise_totals
from tagtide.sinks.trend_store import replace_folders
from tagtide.sources.tables import read_or_empty

LINE_DDL = (
    "landed_at timestamp, value string, "
    "post struct<lang: string, timestamp: bigint, author: bigint, hashtags: array<string>>"
)
LOG_DDL = f"id bigint, line struct<{LINE_DDL}>, withdrawn boolean, run bigint, id_day bigint"
STORE_DDL = "window_end_ms bigint, hashtag string, mentions bigint, authors bigint, rank bigint, window_start_ms bigint"
COUNT_KEYS = "hashtag string, author bigint"


def withdrawn_id(value: str | Column) -> Column:
    """``status.id`` of a delete line, if it is an integer of 64 bits."""
    named = F.from_json(value, "delete struct<status: struct<id: bigint>>")
    return named.getField("delete").getField("status").getField("id")


def day_of_id(post_id: str | Column) -> Column:
    """The day in which a post's id was given out: the bits from the 23rd on count milliseconds."""
    return F.floor(F.shiftright(post_id, 22) / DAY_MS)


def by_id(lines: DataFrame) -> DataFrame:
    """``id, line, withdrawn`` once for each id: its earliest line (ties: smallest text), and whether it is withdrawn."""
    earliest = F.min_by("line", F.when(F.col("line").isNotNull(), F.struct("line.landed_at", "line.value")))
    return lines.groupBy("id").agg(earliest.alias("line"), F.max("withdrawn").alias("withdrawn"))


def posts_and_withdrawals(classified: DataFrame) -> DataFrame:
    """``id, line, withdrawn`` of each post or delete line that names a post's id."""
    f = F.col("f")
    post = F.struct(
        f.getField("lang").alias("lang"),
        integer_text_to_long(f.getField("timestamp_ms")).alias("timestamp"),
        F.from_json("value", "user struct<id: bigint>").getField("user").getField("id").alias("author"),
        tag_list_of(f).alias("hashtags"),
    )
    is_post = F.col("kind") == "post"
    named = F.when(is_post, f.getField("id")).when(F.col("kind") == "delete", withdrawn_id("value"))
    line = F.when(is_post, F.struct("landed_at", "value", post.alias("post")))
    return classified.select(named.alias("id"), line.alias("line"), (~is_post).alias("withdrawn")).where("id is not null")


def mentions_by_author(states: DataFrame, sign: int, language: str, duration_ms: int) -> DataFrame:
    """``window_start_ms, hashtag, author, mentions``: what standing posts count for, times ``sign``."""
    posts = states.where("line is not null and not withdrawn").select("line.post.*")
    mentions = explode_hashtags(posts.where((F.col("lang") == language) & is_timed("timestamp")), keep=("timestamp", "author"))
    start = window_start("timestamp", duration_ms).alias("window_start_ms")
    return mentions.groupBy(start, "hashtag", "author").agg((F.lit(sign) * F.count(F.lit(1))).alias("mentions"))


def read_author_trends(spark: SparkSession, root: str) -> DataFrame:
    """The stored trends; windows that lost all their posts have a row without a tag, which is skipped."""
    store = read_or_empty(spark, os.path.join(root, "store"), STORE_DDL).where(F.col("hashtag").isNotNull())
    return store.select("window_start_ms", "window_end_ms", "hashtag", "mentions", "authors", "rank")


def feed_to_trend_store(
    spark: SparkSession, lines: DataFrame, root: str, language: str = "en", duration_ms: int = DAY_MS, k: int = 10
) -> DataFrame:
    """Add landed lines to what ``root`` keeps, replace the windows that change, and return the store.

    A run that fails is not marked as done; the next one takes its number and replaces what it wrote.
    """
    log_path, done_path = os.path.join(root, "posts"), os.path.join(root, "done")
    last = read_or_empty(spark, done_path, "run bigint").agg(F.max("run").alias("run")).first()["run"]
    run = 0 if last is None else last + 1
    fresh = by_id(posts_and_withdrawals(classify_lines(lines))).withColumn("id_day", day_of_id("id"))
    fresh.hint("rebalance", F.col("id_day")).write.mode("overwrite").partitionBy("id_day").parquet(f"{log_path}/run={run}")

    # Ids tell when they were given out, so only the days of this run's ids are read.
    log = read_or_empty(spark, log_path, LOG_DDL)
    fresh = log.where(F.col("run") == run)
    days = [row["id_day"] for row in fresh.select("id_day").distinct().collect()]
    known = log.where((F.col("run") < run) & F.col("id_day").isin(*days)).join(fresh.select("id"), "id", "left_semi")
    before = mentions_by_author(by_id(known), -1, language, duration_ms)
    now = mentions_by_author(by_id(known.unionByName(fresh)), 1, language, duration_ms)
    changes = before.unionByName(now).groupBy("window_start_ms", "hashtag", "author").agg(F.sum("mentions").alias("mentions"))
    touched = revise_totals(spark, changes.where("mentions != 0"), root, run, COUNT_KEYS)

    if touched:
        # Counted per author first, so that a tag used by many is spread over many tasks.
        totals = read_totals(spark, os.path.join(root, "totals"), touched, COUNT_KEYS)
        counts = totals.groupBy("window_start_ms", "hashtag").agg(F.sum("mentions").alias("mentions"), F.count("author").alias("authors"))
        ranked = rank_within(counts, k, ["window_start_ms"]).withColumn("window_end_ms", F.col("window_start_ms") + duration_ms)
        emptied = spark.createDataFrame([(start,) for start in touched], "window_start_ms bigint")
        replace_folders(ranked.unionByName(emptied, allowMissingColumns=True), os.path.join(root, "store"), "window_start_ms")
    spark.createDataFrame([(run,)], "run bigint").write.mode("append").parquet(done_path)
    return read_author_trends(spark, root)
