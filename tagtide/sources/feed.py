"""Landed feed files as a source: one row per JSON line with its file and landing time.

The landing area holds ``.jsonl`` files (``landing/dt=YYYY-MM-DD/feed-*.jsonl``).
Lines are read as text, in batch or as a stream of newly landed files; the
file's path and modification time come from Spark's hidden ``_metadata``
column, so no listing is done by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.posts import classify_lines


def read_landed_lines(
    spark: SparkSession, path: str, streaming: bool = False, pattern: str = "*.jsonl", **options: str
) -> DataFrame:
    """``file_name, landed_at, value`` for every line of the landed files under ``path``."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )


def read_posts(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed lines classified and parsed (``keys``, ``kind``, parsed fields ``f``)."""
    return classify_lines(read_landed_lines(spark, path, streaming))
