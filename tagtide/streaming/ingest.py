"""Streaming ingestion: feed files to the topic, and the topic to the archive and documents.

Every query has its own checkpoint under the job's root, so a restart
continues from the last committed batch and republishes nothing.  The
archive is a file sink (its commit log makes output exactly-once); the
document store is written from ``foreachBatch`` and is at-least-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.messages import decode_records, encode_records, latest_commits, of_topic
from tagtide.operators.posts import classify_lines, producer_selection
from tagtide.plans.legacy import encode_legacy
from tagtide.sinks.archive import AVRO_FORMAT
from tagtide.sinks.documents import append_documents
from tagtide.sinks.topic import write_topic
from tagtide.sources.topic import EARLIEST_OFFSET, read_topic, starting_offsets_json
from tagtide.streaming.runner import await_all, table_stream, with_trigger

METRICS_DDL = "batch_id bigint, status string, n_rows bigint, error string, written_at timestamp"


def decoded_topic_stream(topic_stream: DataFrame, topic: str = "tweets") -> DataFrame:
    """Typed records (``timestamp, hashtags, dt``) from a stream of topic messages."""
    return decode_records(of_topic(topic_stream, topic))


def start_archive_sink(
    records: DataFrame,
    archive_path: str,
    checkpoint: str,
    available_now: bool = True,
    fmt: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Append records to the dt-partitioned archive (exactly-once through the file sink's log)."""
    writer = (
        records.writeStream.format(fmt)
        .partitionBy("dt")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, available_now, interval).start()


def start_documents_sink(
    records: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    interval: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Append each micro-batch to the document store (at-least-once)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_documents(batch.select("timestamp", "hashtags"), target, fmt=fmt, **options)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def fan_out(
    records: DataFrame,
    root: str,
    available_now: bool = True,
    interval: str | None = None,
    archive_format: str = "parquet",
    documents_format: str = "json",
    documents_options: dict[str, str] | None = None,
    encoded_archive: bool = False,
) -> list[StreamingQuery]:
    """Start the archive and document sinks as separate queries over one decoded stream.

    With ``encoded_archive``, the archive is kept in the legacy layout.

    ``documents_format="mongodb"`` writes to the server and collection named in
    ``documents_options``; file formats write under ``root/documents``.
    """
    archive, documents = os.path.join(root, "archive"), os.path.join(root, "documents")
    checkpoints = os.path.join(root, "_checkpoints")
    archive_checkpoint = os.path.join(checkpoints, "archive")
    if encoded_archive:
        archive_query = start_encoded_archive_sink(records, archive, archive_checkpoint, available_now, interval)
    else:
        archive_query = start_archive_sink(records, archive, archive_checkpoint, available_now, archive_format, interval)
    return [
        archive_query,
        start_documents_sink(
            records, documents, os.path.join(checkpoints, "documents"), documents_format, available_now, interval,
            **(documents_options or {}),
        ),
    ]


def consume_topic_stream(spark: SparkSession, tables_dir: str, root: str, topic: str = "tweets") -> None:
    """Consumer over the topic table's files: archive and documents, stopping both if one fails."""
    stream = table_stream(spark, tables_dir, "topic_messages.parquet")
    await_all(fan_out(decoded_topic_stream(stream, topic), root))


def start_encoded_archive_sink(
    records: DataFrame, archive_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append records to Avro files in the legacy layout, each column encoded on its own (exactly-once)."""
    writer = encode_legacy(records).writeStream.format(AVRO_FORMAT).option("path", archive_path)
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def archive_encoded_topic(spark: SparkSession, tables_dir: str, root: str, topic: str = "tweets") -> None:
    """Consumer over the topic table's files that keeps its archive under ``root/archive`` in the legacy layout."""
    records = decoded_topic_stream(table_stream(spark, tables_dir, "topic_messages.parquet"), topic)
    await_all([start_encoded_archive_sink(records, os.path.join(root, "archive"), os.path.join(root, "_checkpoints", "archive"))])


# ------------------------------------------------------------------ producer


def without_resent(lines: DataFrame, within: str) -> DataFrame:
    """Feed lines without those that land again less than ``within`` (such as ``1 day``) after the first.

    State holds one digest for each distinct line and is dropped once the
    latest ``landed_at`` is ``within`` past it, so its size follows the feed's
    rate and not its age.  It lies in the checkpoint: a restarted stream still
    knows what has landed.  Lines older than the watermark are left out too,
    so ``within`` must cover the time by which files land late.
    """
    digest = F.unhex(F.sha2("value", 256))
    landed = lines.withWatermark("landed_at", within).withColumn("line_digest", digest)
    return landed.dropDuplicatesWithinWatermark(["line_digest"]).drop("line_digest")


def feed_message_stream(lines: DataFrame, language: str = "en") -> DataFrame:
    """Keyless JSON messages for every publishable line of a stream of feed lines."""
    return encode_records(producer_selection(classify_lines(lines), language))


def start_topic_files_sink(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep published messages as files (``key, value``); the checkpoint prevents republishing."""
    writer = messages.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def start_kafka_sink(
    messages: DataFrame,
    brokers,
    checkpoint: str,
    topic: str = "tweets",
    retries: int | None = None,
    available_now: bool = False,
    report_path: str | None = None,
) -> StreamingQuery:
    """Publish messages to Kafka (at-least-once), continuing from the checkpoint after a restart.

    With ``report_path``, every micro-batch leaves a delivery report row there.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(batch, brokers, topic, retries)

    writer = messages.writeStream.foreachBatch(reporting_writer(write, report_path) if report_path else write)
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def stream_feed_to_topic(
    spark: SparkSession, tables_dir: str, root: str, language: str = "en", resent_within: str | None = None
) -> str:
    """Stream landed feed files into the message files under ``root/topic``; returns that path.

    With ``resent_within``, lines that land again within that time are published once.
    """
    lines = table_stream(spark, tables_dir, "feed_lines.parquet")
    if resent_within:
        lines = without_resent(lines, resent_within)
    topic_path = os.path.join(root, "topic")
    q = start_topic_files_sink(feed_message_stream(lines, language), topic_path, os.path.join(root, "_checkpoints", "topic"))
    await_all([q])
    return topic_path


# ------------------------------------------------------------ delivery report


def reporting_writer(write, metrics_path: str):
    """Wrap a micro-batch writer so each batch leaves a delivery report row.

    The row count comes from an ``Observation`` on the write itself, so the
    batch is not computed twice.  A failed write is reported with its error
    and then raised, so the query stops and resumes from its checkpoint.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        obs = Observation(f"delivery_{batch_id}")
        observed = batch.observe(obs, F.count(F.lit(1)).alias("n_rows"))
        try:
            write(observed, batch_id)
            status, rows, error = "succeeded", int(obs.get.get("n_rows", 0)), None
        except Exception as exc:
            status, rows, error = "failed", 0, f"{type(exc).__name__}: {exc}"
            _append_report(spark, metrics_path, batch_id, status, rows, error)
            raise
        _append_report(spark, metrics_path, batch_id, status, rows, error)

    return run


def _append_report(spark: SparkSession, path: str, batch_id: int, status: str, rows: int, error: str | None) -> None:
    report = spark.createDataFrame([(batch_id, status, rows, error)], "batch_id bigint, status string, n_rows bigint, error string")
    report.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(path)


def publish_with_report(spark: SparkSession, lines: DataFrame, root: str, language: str = "en") -> tuple[str, str]:
    """Streaming producer whose message sink reports every micro-batch; returns (topic path, report path)."""
    topic_path = os.path.join(root, "topic")
    metrics_path = os.path.join(root, "delivery")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(topic_path)

    q = (
        feed_message_stream(lines, language)
        .writeStream.foreachBatch(reporting_writer(write, metrics_path))
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "delivery"))
        .trigger(availableNow=True)
        .start()
    )
    await_all([q])
    return topic_path, metrics_path


def resume_points(commits: DataFrame, sink: str, partitions: int, topic: str = "tweets") -> list[tuple[str, int, int]]:
    """``(topic, partition, offset)`` where the sink goes on in each of the topic's ``partitions``.

    Kafka's ``startingOffsets`` must name every partition; those without a
    commit get its mark for the earliest offset.  One row per partition is
    read to the driver.
    """
    latest = latest_commits(commits.where((F.col("sink") == sink) & (F.col("topic") == topic)))
    offsets = dict.fromkeys(range(partitions), EARLIEST_OFFSET)
    offsets |= {r["partition"]: r["committed_offset"] for r in latest.collect()}
    return [(topic, partition, offset) for partition, offset in offsets.items()]


def resume_kafka_archive(
    spark: SparkSession, brokers, commits: DataFrame, sink: str, root: str, partitions: int, topic: str = "tweets"
) -> StreamingQuery:
    """Start the archive sink on Kafka from the sink's committed offsets (earliest where none).

    Used when a consumer moves to a new checkpoint.
    """
    start = starting_offsets_json(resume_points(commits, sink, partitions, topic))
    stream = read_topic(spark, brokers, topic, streaming=True, starting_offsets=start)
    records = decoded_topic_stream(stream, topic)
    return start_archive_sink(records, os.path.join(root, "archive"), os.path.join(root, "_checkpoints", "archive"), available_now=False)
