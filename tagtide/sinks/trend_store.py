"""The trend store: ranked trends per window, replaced a whole window at a time.

Rows are partitioned by ``window_start_ms``.  A write uses dynamic partition
overwrite, so exactly the windows present in the new rows are replaced and
every other window is left as it was; writing the same trends twice leaves
the store as after one write.  A window is emptied by writing its tombstone,
a row with a null tag, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TREND_DDL = "window_end_ms bigint, hashtag string, mentions bigint, rank bigint, window_start_ms bigint"
TREND_COLUMNS = ("window_start_ms", "window_end_ms", "hashtag", "mentions", "rank")


def replace_folders(rows: DataFrame, path: str, *folders: str) -> None:
    """Write ``rows`` in one folder for each value of the columns ``folders``, replacing those folders only.

    The rebalance hint gives each folder few files, and splits one that holds much of the data.
    """
    writer = rows.hint("rebalance", *(F.col(name) for name in folders)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def replace_windows(trends: DataFrame, path: str) -> None:
    """Write ``trends``, replacing the stored rows of every window they contain."""
    replace_folders(trends.select(*TREND_COLUMNS), path, "window_start_ms")


def seed_store(stored: DataFrame, path: str) -> None:
    """Create a store from existing trend rows (repeats kept as they are)."""
    stored.select(*TREND_COLUMNS).write.mode("errorifexists").partitionBy("window_start_ms").parquet(path)


def tombstones(spark: SparkSession, windows: list[tuple[int, int]]) -> DataFrame:
    """One null-tag row per ``(window_start_ms, window_end_ms)``: writing it empties the window."""
    rows = [(start, end, None, None, None) for start, end in windows]
    return spark.createDataFrame(
        rows, "window_start_ms bigint, window_end_ms bigint, hashtag string, mentions bigint, rank bigint"
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's trend rows (tombstones of emptied windows are skipped)."""
    return spark.read.schema(TREND_DDL).parquet(path).where(F.col("hashtag").isNotNull()).select(*TREND_COLUMNS)
