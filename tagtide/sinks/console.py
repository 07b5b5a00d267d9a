"""Console output, for watching records and post texts while a job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtide.streaming.runner import with_trigger


def write_console(
    df: DataFrame, enabled: bool = True, rows: int = 20, checkpoint: str | None = None, available_now: bool = False
) -> StreamingQuery | None:
    """Print the first rows: of every micro-batch of a stream, or of a batch.  Nothing when disabled.

    With ``checkpoint``, a stream that starts again doesn't print rows twice.
    """
    if not enabled:
        return None
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.show(rows, truncate=False)

    writer = df.writeStream.foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
