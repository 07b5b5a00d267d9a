"""Legacy archive layout: per-column encoded Avro datums, to and from typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.avro import decode_legacy_columns, encode_long_datum, encode_tag_list_datum
from tagtide.functions.time import archive_dt
from tagtide.sinks.archive import AVRO_FORMAT, write_archive


def decode_legacy(legacy: DataFrame) -> DataFrame:
    """Typed ``timestamp, hashtags, dt`` rows from legacy encoded rows, one for one."""
    typed = legacy.select(*decode_legacy_columns("timestamp", "hashtags"))
    return typed.withColumn("dt", archive_dt("timestamp"))


def encode_legacy(records: DataFrame) -> DataFrame:
    """Legacy encoded ``timestamp binary, hashtags binary`` rows, one for one."""
    return records.select(
        encode_long_datum("timestamp").alias("timestamp"), encode_tag_list_datum("hashtags").alias("hashtags")
    )


def migrate_legacy_archive(legacy: DataFrame, archive_path: str, fmt: str = "parquet") -> None:
    """Write decoded legacy rows into the typed archive, partitioned by ``dt``.  The source is only read."""
    write_archive(decode_legacy(legacy), archive_path, fmt=fmt)


def write_legacy_avro(records: DataFrame, path: str) -> None:
    """Write records in the legacy layout as Avro files (two binary columns)."""
    encode_legacy(records).write.mode("errorifexists").format(AVRO_FORMAT).save(path)


def read_legacy_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).schema("timestamp binary, hashtags binary").load(path)
