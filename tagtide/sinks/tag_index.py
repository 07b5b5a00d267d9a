"""An index from hashtags to the archive files that hold them.

A file has one index row for each of its tags, with the earliest and latest event
time of the tag's records there.  Rows are sorted by tag and have Bloom filters, so
looking up a tag reads a small part of the index, then only the files it names.
Files that the index does not know yet are read as well, so an answer is whole
even if the index lags behind the archive.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import mentions_of
from tagtide.sinks.archive import ARCHIVE_DDL
from tagtide.sources.tables import read_or_empty

TAGS_DDL = "hashtag string, file string, first_ms bigint, last_ms bigint"
FILES_DDL = "file string"
#: Index rows in one file, for tasks that hold many.
ROWS_PER_FILE = 20_000_000


def _archive_files(spark: SparkSession, archive: str) -> list[str]:
    """Names of the archive's files, which Spark lists on the driver to plan any read."""
    return read_or_empty(spark, archive, ARCHIVE_DDL).inputFiles()


def _known_files(spark: SparkSession, index: str) -> set[str]:
    return {row["file"] for row in read_or_empty(spark, f"{index}/files", FILES_DDL).collect()}


def _read_files(spark: SparkSession, archive: str, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], ARCHIVE_DDL)
    reader = spark.read.schema(ARCHIVE_DDL).option("basePath", archive)
    return reader.parquet(*[unquote(file) for file in files])


def index_new_files(spark: SparkSession, archive: str, index: str) -> int:
    """Index the archive files that ``index`` lacks; return their number.

    The files are noted as known only after their rows are written.  A run that
    stops in between is repeated by the next, and repeated rows do no harm.
    """
    known = _known_files(spark, index)
    new = [file for file in _archive_files(spark, archive) if file not in known]
    if not new:
        return 0
    records = _read_files(spark, archive, new).select(F.input_file_name().alias("file"), "timestamp", "hashtags")
    mentions = records.select("file", "timestamp", F.explode(mentions_of("hashtags")).alias("hashtag"))
    rows = mentions.groupBy("hashtag", "file").agg(F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"))
    writer = rows.repartitionByRange("hashtag", "file").sortWithinPartitions("hashtag", "file").write.mode("append")
    writer.option("parquet.bloom.filter.enabled#hashtag", "true").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{index}/tags")
    spark.createDataFrame([(file,) for file in new], FILES_DDL).coalesce(1).write.mode("append").parquet(f"{index}/files")
    return len(new)


def read_tagged(spark: SparkSession, archive: str, index: str, tag: str, from_ms: int, to_ms: int) -> DataFrame:
    """Archive rows with ``tag`` and an event time from ``from_ms`` on and before ``to_ms``.

    Only files that may hold such rows are opened.  Files that have left the
    archive since they were indexed are passed over.
    """
    tags = read_or_empty(spark, f"{index}/tags", TAGS_DDL)
    named = tags.where((F.col("hashtag") == tag) & (F.col("last_ms") >= from_ms) & (F.col("first_ms") < to_ms))
    holding = {row["file"] for row in named.select("file").collect()}
    known = _known_files(spark, index)
    files = [file for file in _archive_files(spark, archive) if file in holding or file not in known]
    between = (F.col("timestamp") >= from_ms) & (F.col("timestamp") < to_ms)
    return _read_files(spark, archive, files).where(between & F.array_contains("hashtags", tag))
