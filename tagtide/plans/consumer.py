"""Consumer jobs in batch form: topic messages to the archive and the document store.

The streaming forms live in ``tagtide.streaming.ingest``; these batch forms
resume from the sinks' own commit log (``sink, batch_id, topic, partition,
next_offset, committed_at``).  Each batch is written to a folder of its own,
named by its id, and committed afterwards.  A run that stops in between leaves
rows without a commit; the next run has the same batch id, finds them there
and adds only what is missing, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.messages import decode_records, resume_from_commits
from tagtide.sources.tables import read_or_empty

COMMIT_DDL = "sink string, batch_id bigint, topic string, partition int, next_offset bigint, committed_at timestamp"
BATCH_DDL = "partition int, offset bigint, timestamp bigint, hashtags array<string>, dt date"


def read_commits(spark: SparkSession, commits_path: str) -> DataFrame:
    """The commit log, or an empty one when nothing was committed yet."""
    return read_or_empty(spark, commits_path, COMMIT_DDL)


def write_pending(
    spark: SparkSession,
    messages: DataFrame,
    commits: DataFrame,
    sink: str,
    target: str,
    topic: str = "tweets",
    fmt: str = "parquet",
) -> tuple[int, DataFrame]:
    """Write the sink's unprocessed messages as its next batch; its id and all rows it holds now."""
    last = commits.where(F.col("sink") == sink).agg(F.max("batch_id").alias("b")).first()["b"]
    batch_id = 0 if last is None else last + 1
    path = f"{target.rstrip('/')}/batch_id={batch_id}"
    pending = decode_records(resume_from_commits(messages, commits, sink, topic), keep=("partition", "offset"))
    uncommitted = read_or_empty(spark, path, BATCH_DDL, fmt).select("partition", "offset")
    if not uncommitted.isEmpty():
        pending = pending.join(uncommitted, ["partition", "offset"], "left_anti")
    pending.write.mode("append").format(fmt).partitionBy("dt").save(path)
    return batch_id, read_or_empty(spark, path, BATCH_DDL, fmt)


def resume_batch(
    spark: SparkSession,
    messages: DataFrame,
    commits: DataFrame,
    sink: str,
    target: str,
    commits_path: str,
    topic: str = "tweets",
    fmt: str = "parquet",
) -> DataFrame:
    """Append the sink's unprocessed messages to ``target`` and commit the new positions.

    Returns the rows of the batch: ``partition, offset, timestamp, hashtags``.
    """
    batch_id, written = write_pending(spark, messages, commits, sink, target, topic, fmt)
    new_commits = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(sink).alias("sink"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
    )
    new_commits.write.mode("append").parquet(commits_path)
    return written.select("partition", "offset", "timestamp", "hashtags")


def resume_sinks(
    spark: SparkSession, messages: DataFrame, root: str, commits_path: str, formats: dict[str, str], topic: str = "tweets"
) -> DataFrame:
    """Resume each sink named in ``formats`` from its own commits, into ``root/<sink>`` in its format.

    Returns ``sink, partition, offset, timestamp, hashtags`` of all rows written.
    """
    written = None
    for sink, fmt in formats.items():
        commits = read_commits(spark, commits_path)
        rows = resume_batch(spark, messages, commits, sink, f"{root}/{sink}", commits_path, topic, fmt)
        rows = rows.select(F.lit(sink).alias("sink"), "*")
        written = rows if written is None else written.unionByName(rows)
    return written
