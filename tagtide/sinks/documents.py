"""The document store: hashtag records appended, trend documents upserted.

The store is a Spark data source given by name (``mongodb`` with the
MongoDB Spark connector).  Appends are at-least-once: a retried micro-batch
may write its rows again.  Trend documents are keyed by ``_id`` (the window
start) and replaced whole, so writing the same trends twice leaves one copy.
A folder-backed store (JSON or Parquet) stands in where no connector is
installed; its upsert replaces the ``_id`` partitions it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Trend documents: one for each window, keyed by its start.
DOCUMENT_DDL = "window_end_ms bigint, trends array<struct<hashtag:string,mentions:bigint,rank:bigint>>, _id bigint"


def append_documents(records: DataFrame, target: str, fmt: str = "json", **options: str) -> None:
    """Append every row as one document.

    For ``fmt="mongodb"`` pass ``connection.uri``, ``database`` and
    ``collection`` as options; for a file format ``target`` is a folder.
    """
    writer = records.write.mode("append").format(fmt).options(**options)
    if fmt == "mongodb":
        writer.save()
    else:
        writer.save(target)


def upsert_documents(docs: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Replace documents by ``_id``: rewriting a window replaces it, never duplicates it."""
    if fmt == "mongodb":
        (
            docs.write.mode("append")
            .format("mongodb")
            .option("operationType", "replace")
            .option("idFieldList", "_id")
            .options(**options)
            .save()
        )
        return
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy("_id")
        .options(**options)
        .save(target)
    )
