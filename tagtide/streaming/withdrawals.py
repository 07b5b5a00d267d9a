"""An archive of posts from which withdrawn ones are erased.

Post lines and delete lines arrive in one stream, in any order.  The archive
keeps one row for each id: its post, or a marker that it was withdrawn.  Rows lie
in one folder for each day in which ids were given out.  A micro-batch rewrites
only the folders that its ids belong to, so an erased text is gone from the files
too, and posts that land after their withdrawal stay out.

A batch's folders are first written aside and then moved in.  If a run stops in
between, the batch is taken up again from there; the copy set aside is replaced
by the next batch and never holds withdrawn content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.posts import classify_lines, tag_list_of
from tagtide.plans.service import day_of_id, withdrawn_id
from tagtide.sinks.trend_store import replace_folders
from tagtide.sources.tables import read_or_empty
from tagtide.streaming.runner import for_each_batch

ARCHIVE_DDL = (
    "id bigint, landed_at timestamp, withdrawn_at timestamp, "
    "post struct<value: string, lang: string, text: string, timestamp_ms: string, hashtags: array<string>>, id_day bigint"
)


def post_events(lines: DataFrame) -> DataFrame:
    """``id, landed_at, withdrawn_at, post, id_day`` of every line that holds a post or withdraws one."""
    f = F.col("f")
    fields = [f.getField(name).alias(name) for name in ("lang", "text", "timestamp_ms")]
    post = F.struct("value", *fields, tag_list_of(f).alias("hashtags"))
    is_post = F.col("kind") == "post"
    named = F.when(is_post, f.getField("id")).when(F.col("kind") == "delete", withdrawn_id("value")).alias("id")
    landed, withdrawn = F.when(is_post, F.col("landed_at")), F.when(~is_post, F.col("landed_at"))
    events = classify_lines(lines).select(
        named, landed.alias("landed_at"), withdrawn.alias("withdrawn_at"), F.when(is_post, post).alias("post")
    )
    return events.where("id is not null").withColumn("id_day", day_of_id("id"))


def settle_posts(events: DataFrame) -> DataFrame:
    """One row for each id: its earliest post line (ties: smallest text), without content if it is withdrawn."""
    earliest = F.min_by("post", F.when(F.col("post").isNotNull(), F.struct("landed_at", "post.value")))
    settled = events.groupBy("id", "id_day").agg(
        F.min("landed_at").alias("landed_at"), F.min("withdrawn_at").alias("withdrawn_at"), earliest.alias("post")
    )
    return settled.withColumn("post", F.when(F.col("withdrawn_at").isNull(), F.col("post")))


def merge_into_archive(batch: DataFrame, batch_id: int, root: str) -> None:
    """Bring the archive's folders up to date with one micro-batch of feed lines."""
    spark = batch.sparkSession
    archive, aside, marks = (os.path.join(root, name) for name in ("posts", "aside", "aside_batches"))
    if read_or_empty(spark, marks, "batch_id bigint").where(F.col("batch_id") == batch_id).isEmpty():
        events = post_events(batch)
        days = [row["id_day"] for row in events.select("id_day").distinct().collect()]
        stored = read_or_empty(spark, archive, ARCHIVE_DDL).where(F.col("id_day").isin(*days))
        settle_posts(stored.unionByName(events)).write.mode("overwrite").parquet(aside)
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(marks)
    replace_folders(read_or_empty(spark, aside, ARCHIVE_DDL), archive, "id_day")


def start_post_archive(lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the archive under ``root`` from a stream of feed lines; its checkpoint lies there too."""
    return for_each_batch(
        lines, lambda batch, batch_id: merge_into_archive(batch, batch_id, root), os.path.join(root, "_checkpoint"), available_now
    )


def read_post_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each id's ``state`` (kept, erased, or awaited if only its withdrawal landed), times, and content if kept."""
    state = F.when(F.col("withdrawn_at").isNull(), "kept").when(F.col("landed_at").isNull(), "awaited").otherwise("erased")
    stored = read_or_empty(spark, os.path.join(root, "posts"), ARCHIVE_DDL)
    content = [F.col(f"post.{name}") for name in ("lang", "text", "timestamp_ms", "hashtags")]
    return stored.select("id", state.alias("state"), "landed_at", "withdrawn_at", *content)
