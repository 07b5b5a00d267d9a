"""The hashtag archive: typed records in files partitioned by UTC date.

The default layout stores ``timestamp long, hashtags array<string>`` in
Parquet (or Avro, when asked) under ``dt=YYYY-MM-DD`` folders, with records
that have no usable event time under the null partition.  Readers pass the
schema, so partition values keep their ``date`` type.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.time import archive_dt, utc_date
from tagtide.operators.analytics import archive_since

ARCHIVE_DDL = "timestamp bigint, hashtags array<string>, dt date"

# Spark's built-in Avro file format, addressed by class name so it works
# without the short "avro" alias being registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_archive(records: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Append records to the archive, one folder per ``dt``, sorted by time within files."""
    (
        records.select("timestamp", "hashtags", "dt")
        # The hint gives each day few files, and splits a day that holds much of the data.
        .hint("rebalance", F.col("dt"))
        .sortWithinPartitions("dt", "timestamp")
        .write.mode(mode)
        .format(fmt)
        .partitionBy("dt")
        .save(path)
    )


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet", from_ms: int | None = None) -> DataFrame:
    """The archive with its ``dt`` partition column (a date, null for untimed rows).

    With ``from_ms``, only records with a usable event time at or after it
    are returned, and only the ``dt`` partitions that can hold them (plus
    the null partition) are listed and read.
    """
    archive = spark.read.format(fmt).schema(ARCHIVE_DDL).load(path).select("timestamp", "hashtags", "dt")
    if from_ms is None:
        return archive
    return archive_since(archive, from_ms)


def compact_archive(
    spark: SparkSession,
    records: DataFrame,
    target_path: str,
    rows_per_file: int = 5_000_000,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite an archive into few large files per ``dt`` at a new location.

    Rows are range-partitioned by ``(dt, timestamp)`` into tasks of about
    ``rows_per_file`` rows, so a large day spans several tasks while small
    days share one, and every file is sorted by time (tight min/max
    statistics for later pruning).  Output goes to a fresh folder that is
    complete only once the write commits, so readers switch from the old
    folder to the new one and never see a mix of both.  Rows, nulls, element
    order and repeats are kept; ``dt`` is copied, not recomputed.
    """
    total = records.count()
    tasks = max(1, math.ceil(total / rows_per_file))
    (
        records.select("timestamp", "hashtags", "dt")
        # The hash deals out the many rows without a timestamp, which are all equal before it.
        .repartitionByRange(tasks, F.col("dt").asc_nulls_first(), F.col("timestamp").asc_nulls_first(), F.xxhash64("hashtags"))
        .sortWithinPartitions("dt", "timestamp")
        .write.mode("errorifexists")
        .format(fmt)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("dt")
        .save(target_path)
    )
    return read_archive(spark, target_path, fmt)


def write_by_event_day(records: DataFrame, path: str) -> None:
    """Write records in one folder for each UTC day of ``timestamp``, whatever their ``dt`` says, which is kept."""
    dated = records.select("timestamp", "hashtags", "dt", archive_dt("timestamp").alias("event_day"))
    # The hint gives each day few files, and splits a day that holds much of the data.
    dated.hint("rebalance", F.col("event_day")).write.partitionBy("event_day").parquet(path)


def read_since(spark: SparkSession, path: str, from_ms: int) -> DataFrame:
    """Timed records at or after ``from_ms``, from an archive kept by event day; earlier days are not read."""
    archive = spark.read.schema(f"{ARCHIVE_DDL}, event_day date").parquet(path)
    recent = archive.where((F.col("event_day") >= utc_date(F.lit(from_ms))) & (F.col("timestamp") >= from_ms))
    return recent.select("timestamp", "hashtags", "dt")
