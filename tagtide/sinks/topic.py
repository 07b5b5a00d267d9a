"""Publishing hashtag messages to the topic.

Messages are keyless UTF-8 JSON payloads that go to
Kafka through Spark's Kafka sink (at-least-once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tagtide.sources.topic import broker_list


def write_topic(
    messages: DataFrame,
    brokers: str | Sequence[str],
    topic: str = "tweets",
    retries: int | None = None,
) -> None:
    """Send ``key, value`` rows to a Kafka topic in one batch write."""
    writer = messages.select("key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", broker_list(brokers)).option("topic", topic)
    if retries is not None:
        writer = writer.option("kafka.retries", str(retries))
    writer.save()
