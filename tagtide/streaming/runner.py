"""Running several streaming queries as one job.

Each sink is its own query with its own checkpoint, so each recovers on its
own.  They are started together and awaited together; when one fails, the
others are stopped and the failure is raised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Keeps state in RocksDB on disk.  All state stores of an executor share one allowance of memory.
#: Space isn't set aside ahead of use, as there may be many partitions with little state.
#: Rows aren't counted for progress reports, as that would look up each key once more.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk, so it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield  # a query keeps the settings that it was started with
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table_stream(spark: SparkSession, folder: str, file_name: str, **options: str) -> DataFrame:
    """A stream over the table ``file_name`` in ``folder``, a file or a folder where files land, with its schema."""
    root = folder.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{root}/{file_name}").schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    # A stream's plain path must be a folder; a pattern, which the braces make of the name, may match a file as well.
    return reader.parquet(f"{root}/{{{file_name}}}")


def with_trigger(writer: DataStreamWriter, available_now: bool = True, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` drains what has landed and stops; otherwise run continuously every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait for every query to finish; on the first failure stop the rest and raise it.

    Queries are polled in turn, so a failing sink is noticed while the others
    are still running, not only after they end.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                finished = q.awaitTermination(None if len(pending) == 1 else poll_seconds)
                if finished is None or finished:
                    pending.remove(q)
                    error = q.exception()
                    if error is not None:
                        raise error
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def for_each_batch(stream: DataFrame, writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch, with its id, to ``writer(batch_df, batch_id)``; resumable from ``checkpoint``."""
    q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return with_trigger(q, available_now).start()
