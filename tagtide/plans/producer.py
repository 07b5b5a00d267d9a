"""Producer job: landed feed lines to hashtag messages, a post-text log and a quarantine.

Every line is classified and parsed once.  Each line is routed to the
outputs it belongs to (``message``, ``log``, ``quarantine``) and the routed
rows are written in a single pass, partitioned by route, so the feed is read
once whatever the number of outputs.  Unusable lines never fail the job;
they are kept, with their reason, under ``route=quarantine``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json import MESSAGE_DDL, encode_message, has_key
from tagtide.operators.posts import classify_lines, quarantine_reason, tag_list_of



@dataclass(frozen=True)
class ProducerOutputs:
    root: str

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "route=message")

    @property
    def log(self) -> str:
        return os.path.join(self.root, "route=log")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "route=quarantine")


def route_feed_lines(lines: DataFrame, language: str = "en") -> DataFrame:
    """One row per (line, output) pair, with the columns each output needs."""
    c = classify_lines(lines).withColumn("reason", quarantine_reason(F.col("kind"), F.col("f")))
    f = F.col("f")
    keys = F.col("keys")
    lang_ok = f.getField("lang") == F.lit(language)
    publish = keys.isNotNull() & ~has_key(keys, "delete") & lang_ok & (F.size(f.getField("entities").getField("hashtags")) > 0)
    log = (F.col("kind") == "post") & lang_ok
    routes = F.filter(
        F.array(
            F.when(publish, F.lit("message")),
            F.when(log, F.lit("log")),
            F.when(F.col("reason").isNotNull(), F.lit("quarantine")),
        ),
        lambda r: r.isNotNull(),
    )
    routed = c.select("*", F.explode(routes).alias("route"))
    is_msg = F.col("route") == "message"
    is_log = F.col("route") == "log"
    is_q = F.col("route") == "quarantine"
    return routed.select(
        F.lit(None).cast("binary").alias("key"),
        F.when(is_msg, encode_message(f.getField("timestamp_ms"), tag_list_of(f))).alias("value"),
        F.when(is_log, f.getField("id")).alias("id"),
        F.when(is_log, f.getField("text")).alias("text"),
        F.when(is_q, F.col("file_name")).alias("file_name"),
        F.when(is_q, F.col("landed_at")).alias("landed_at"),
        F.when(is_q, F.col("value")).alias("line"),
        F.when(is_q, F.col("reason")).alias("reason"),
        "route",
    )


def publish_feed(lines: DataFrame, out_root: str, language: str = "en") -> ProducerOutputs:
    """Run the producer over ``lines``; messages, log and quarantine land under ``out_root``."""
    route_feed_lines(lines, language).write.mode("append").partitionBy("route").parquet(out_root)
    return ProducerOutputs(out_root)


def read_published_messages(spark: SparkSession, outputs: ProducerOutputs) -> DataFrame:
    """Published ``key, value`` messages."""
    return spark.read.schema("key binary, value binary").parquet(outputs.messages)


def read_published_records(spark: SparkSession, outputs: ProducerOutputs) -> DataFrame:
    """Published messages decoded back to their wire fields ``timestamp string, hashtags``."""
    msgs = read_published_messages(spark, outputs)
    return msgs.select(F.from_json(F.col("value").cast("string"), MESSAGE_DDL).alias("m")).select("m.*")


def read_quarantine(spark: SparkSession, outputs: ProducerOutputs) -> DataFrame:
    q = spark.read.schema("file_name string, landed_at timestamp, line string, reason string").parquet(
        outputs.quarantine
    )
    return q.select("file_name", "landed_at", F.col("line").alias("value"), "reason")


def read_post_log(spark: SparkSession, outputs: ProducerOutputs) -> DataFrame:
    return spark.read.schema("id bigint, text string").parquet(outputs.log)
