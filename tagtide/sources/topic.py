"""The message topic as a source.

With a broker list, the topic is read through Spark's Kafka source (the
``spark-sql-kafka`` package must be on the classpath).  A topic kept as a
table of the source's envelope columns is read with ``read_topic_snapshot``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kafka's mark for a partition's earliest retained offset.
EARLIEST_OFFSET = -2


def broker_list(brokers: str | Sequence[str]) -> str:
    """Brokers as the comma-separated string Kafka expects; lists are joined."""
    if isinstance(brokers, str):
        parts = [b.strip() for b in brokers.split(",")]
    else:
        parts = [str(b).strip() for b in brokers]
    parts = [p for p in parts if p]
    if not parts:
        raise ValueError("at least one broker is required")
    return ",".join(parts)


def kafka_options(
    brokers: str | Sequence[str], topic: str = "tweets", starting_offsets: str = "earliest", **options: str
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic, from its earliest retained offset."""
    opts = {
        "kafka.bootstrap.servers": broker_list(brokers),
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def read_topic(
    spark: SparkSession,
    brokers: str | Sequence[str],
    topic: str = "tweets",
    streaming: bool = True,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Messages of ``topic`` with the envelope columns ``key, value, topic, partition, offset, timestamp, timestampType``."""
    opts = kafka_options(brokers, topic, starting_offsets, **options)
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**opts).load()


def read_topic_table(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """Messages of one topic from a table holding the envelope columns."""
    return messages.where(F.col("topic") == F.lit(topic))


def starting_offsets_json(points: list[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from ``(topic, partition, offset)`` resume points."""
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in points:
        spec.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(spec, sort_keys=True)
