"""Exactly-once post ingestion: one row per post id, skipping ids stored by earlier runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.posts import dedupe_posts
from tagtide.sources.tables import read_or_empty


def ingest_new_posts(spark: SparkSession, lines: DataFrame, root: str, run_id: str = "run-0") -> DataFrame:
    """Deduplicate ``lines`` by post id and store those whose id ``root/posts`` lacks; returns the run's posts.

    The stored posts are the only record of the ids seen, so there is one
    write and nothing to fall out of step: a run that failed is repeated under
    the same ``run_id`` and adds what is missing.  The anti-join on the id is a
    shuffle join, which balances because ids are unique.
    """
    posts = os.path.join(root, "posts")
    stored = read_or_empty(spark, posts, "id bigint").select("id")
    fresh = dedupe_posts(lines).join(stored, "id", "left_anti")
    out = os.path.join(posts, f"run={run_id}")
    fresh.write.mode("append").parquet(out)
    return spark.read.schema(fresh.schema).parquet(out)
