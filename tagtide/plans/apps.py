"""The service's three programs as functions: producer, consumer and trend recompute.

Options are parameters; paths and broker lists are explicit.  The producer
and consumer return their running streaming queries (``available_now=True``
drains what has landed and stops, for scheduled runs); the recompute is a
batch job.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.time import DAY_MS
from tagtide.operators.analytics import daily_documents
from tagtide.operators.messages import encode_records
from tagtide.operators.posts import (
    classify_lines,
    extract_hashtags,
    filter_language,
    post_text_log,
    posts_only,
    producer_selection,
)
from tagtide.plans.legacy import decode_legacy, read_legacy_avro
from tagtide.plans.store import recompute_into_store, trend_documents
from tagtide.sinks.archive import read_archive
from tagtide.sinks.console import write_console
from tagtide.sinks.documents import DOCUMENT_DDL, upsert_documents
from tagtide.sources.feed import read_landed_lines
from tagtide.sources.tables import read_or_empty
from tagtide.sources.topic import read_topic
from tagtide.streaming.ingest import decoded_topic_stream, fan_out, start_kafka_sink, start_topic_files_sink, without_resent
from tagtide.streaming.runner import await_all, with_trigger


def run_producer(
    spark: SparkSession,
    landing: str | DataFrame,
    root: str,
    brokers: str | Sequence[str] | None = None,
    topic: str = "tweets",
    language: str = "en",
    retries: int | None = None,
    logs: bool = True,
    available_now: bool = False,
    resent_within: str | None = None,
) -> list[StreamingQuery]:
    """Stream landed feed files, or a stream of feed lines, to hashtag messages.

    Messages go to Kafka when ``brokers`` is given, with a report of every
    micro-batch in ``root/delivery``, else to ``root/topic`` as files.  With ``logs``, the text of every kept-language post is
    appended to ``root/post_log``, and texts and tag lists are printed.  Each output has its own checkpoint
    under ``root/_checkpoints``.  With ``resent_within`` (such as ``1 day``), lines that land again
    within that time pass once.
    """
    lines = read_landed_lines(spark, landing, streaming=True) if isinstance(landing, str) else landing
    if resent_within:
        lines = without_resent(lines, resent_within)
    classified = classify_lines(lines)
    messages = encode_records(producer_selection(classified, language))
    checkpoints = os.path.join(root, "_checkpoints")
    if brokers is not None:
        queries = [start_kafka_sink(
            messages, brokers, os.path.join(checkpoints, "topic"), topic, retries, available_now, os.path.join(root, "delivery")
        )]
    else:
        queries = [
            start_topic_files_sink(messages, os.path.join(root, "topic"), os.path.join(checkpoints, "topic"), available_now)
        ]
    if logs:
        writer = (
            post_text_log(classified, language)
            .writeStream.format("parquet")
            .option("path", os.path.join(root, "post_log"))
            .option("checkpointLocation", os.path.join(checkpoints, "post_log"))
        )
        queries.append(with_trigger(writer, available_now).start())
        printed = extract_hashtags(filter_language(posts_only(classified), language)).select("f.text", "hashtags")
        queries.append(write_console(printed, checkpoint=os.path.join(checkpoints, "console"), available_now=available_now))
    return queries


def run_consumer(
    spark: SparkSession,
    root: str,
    brokers: str | Sequence[str] | None = None,
    messages: DataFrame | None = None,
    topic: str = "tweets",
    logs: bool = False,
    available_now: bool = False,
    max_offsets: int | None = None,
    interval: str | None = None,
    archive_format: str = "parquet",
    documents_format: str = "json",
    documents_options: dict[str, str] | None = None,
    encoded_archive: bool = False,
) -> list[StreamingQuery]:
    """Decode the topic into records and fan them out to ``root/archive`` and ``root/documents``.

    The source is Kafka (from the earliest retained offset) when ``brokers``
    is given, else ``messages``, a streaming DataFrame with the topic's
    envelope columns.  With ``logs``, decoded records are also printed.

    ``max_offsets`` bounds the messages of one micro-batch from Kafka, and
    ``interval`` (such as ``"1 minute"``) spaces the batches.  The archive may
    be Avro (``tagtide.sinks.archive.AVRO_FORMAT``), and the document store
    MongoDB (``documents_format="mongodb"`` with its connection as options).
    With ``encoded_archive``, the archive is in the legacy layout instead: Avro
    files whose two columns are each encoded on their own.
    """
    if brokers is not None:
        limits = {} if max_offsets is None else {"maxOffsetsPerTrigger": str(max_offsets)}
        messages = read_topic(spark, brokers, topic, streaming=True, **limits)
    if messages is None:
        raise ValueError("give brokers or a stream of topic messages")
    records = decoded_topic_stream(messages, topic)
    queries = fan_out(
        records, root, available_now, interval, archive_format, documents_format, documents_options, encoded_archive
    )
    if logs:
        checkpoint = os.path.join(root, "_checkpoints", "console")
        queries.append(write_console(records, checkpoint=checkpoint, available_now=available_now))
    return queries


def run_recompute(
    spark: SparkSession,
    archive_path: str,
    store_path: str,
    from_ms: int,
    duration_ms: int = DAY_MS,
    k: int = 10,
    documents_format: str | None = None,
    documents_target: str = "",
    documents_options: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild every stored window ending after ``from_ms`` from the archive; returns the fresh trends.

    Only archive partitions from the first affected window's date onward are
    read.  With ``documents_format``, the fresh trends also go to a document store,
    one document for each window: ``mongodb`` with its connection as options, or a
    file format with a folder as ``documents_target``.
    """
    first_start = from_ms - from_ms % duration_ms
    archive = read_archive(spark, archive_path, from_ms=first_start)
    fresh = recompute_into_store(spark, archive, store_path, from_ms, duration_ms, k)
    if documents_format:
        upsert_documents(daily_documents(fresh), documents_target, documents_format, **(documents_options or {}))
    return fresh


def run_service(spark: SparkSession, lines: DataFrame, root: str, logs: bool = True) -> DataFrame:
    """All programs in a row over a stream of feed lines, until it is drained; returns the stored trend documents.

    Posts go to the topic, and the topic to the encoded archive, the document store and the console.
    Trends are computed from that archive and stored as one document for each day.  Running it again
    takes up only what has landed since.
    """
    producer, consumer, documents = (os.path.join(root, name) for name in ("producer", "consumer", "trend_documents"))
    await_all(run_producer(spark, lines, producer, logs=logs, available_now=True))
    messages = spark.readStream.schema("key binary, value binary").parquet(os.path.join(producer, "topic"))
    messages = messages.withColumn("topic", F.lit("tweets"))
    await_all(run_consumer(spark, consumer, messages=messages, logs=logs, available_now=True, encoded_archive=True))
    records = decode_legacy(read_legacy_avro(spark, os.path.join(consumer, "archive")))
    upsert_documents(trend_documents(records), documents)
    return read_or_empty(spark, documents, DOCUMENT_DDL).select("_id", "window_end_ms", "trends")
