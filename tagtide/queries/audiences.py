"""Who uses which tags: jobs answered from stored summaries of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.posts import classify_lines
from tagtide.plans import summaries
from tagtide.plans.service import by_id, posts_and_withdrawals
from tagtide.queries.analytics import SERVICE_FIRST_DAY, SERVICE_LAST_DAY
from tagtide.session import scratch_path
from tagtide.sources.tables import read_feed_lines

PERIOD = (dt.date.fromisoformat(SERVICE_FIRST_DAY), dt.date.fromisoformat(SERVICE_LAST_DAY))
RANGE_DAYS = (1, 7, 30)


def _summarised_feed(spark: SparkSession, tables_dir: str) -> str:
    """Summaries of the English posts in the feed, each post counted once; returns their folder."""
    lines = by_id(posts_and_withdrawals(classify_lines(read_feed_lines(spark, tables_dir))))
    posts = lines.where("line is not null").select("line.post.*").where(F.col("lang") == "en")
    root = scratch_path(spark, "day-summaries")
    summaries.summarise_days(spark, posts, root)
    return root


def trend_reach_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags with a hundredth of all mentions and their authors, for all runs of 1, 7 and 30 days."""
    return summaries.leading_tags(spark, _summarised_feed(spark, tables_dir), *PERIOD, RANGE_DAYS)


def shared_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week and pair of the fifty leading tags, how many people used each and both."""
    return summaries.shared_audiences(spark, _summarised_feed(spark, tables_dir), *PERIOD, days=7, leading=50)
