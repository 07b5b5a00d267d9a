"""Exact deduplication of texts by a stream with disk-backed keyed state.

Texts are equal when they match after every run of ASCII white space is
replaced by one space; a null text counts as empty.  Arriving documents pass
as small fingerprints through a streaming aggregation whose state, kept in
RocksDB without expiry, holds for each digest the smallest doc_id seen, the
file that holds its text, and the number of rows.  Each document that hits a
known digest is then compared byte for byte with the retained text, and texts
that share a digest without being equal are grouped by their full text.

Rows that repeat a doc_id and its text count as copies of each other.  An
empty table gives an empty result.  Only ``doc_id`` and ``text`` are read;
other columns, whatever their names, pass through filters unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import scratch_path
from tagtide.streaming.runner import await_all, with_trigger

#: State lies on disk.  Space isn't set aside ahead of use, as there may be many partitions with little state.
#: All state stores of an executor share one allowance of memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def fingerprints(docs: DataFrame, digest=sha256) -> DataFrame:
    """What the stream carries of each document: ``doc_id, digest, locator`` (the file it was read from)."""
    return docs.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), F.input_file_name().alias("locator"))


def retained_state(arrivals: DataFrame, root: str) -> DataFrame:
    """Run a stream of fingerprints to its end; ``digest, keep_id, locator, group_size`` of all seen so far.

    The state survives in the checkpoint under ``root``: a later run with the
    same folder takes up only new arrivals.
    """
    spark = arrivals.sparkSession
    groups = arrivals.groupBy("digest").agg(
        F.min(F.struct("doc_id", "locator")).alias("first"), F.count(F.lit(1)).alias("group_size")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces what it wrote.
        batch.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        writer = groups.writeStream.outputMode("update").foreachBatch(store)
        query = with_trigger(writer.option("checkpointLocation", f"{root}/checkpoint")).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    await_all([query])
    states = spark.read.schema(groups.schema).parquet(f"{root}/state")
    # A digest is written again whenever it grows: the last state has the smallest id and the largest count.
    latest = states.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
    return latest.select("digest", F.col("first.doc_id").alias("keep_id"), "first.locator", "group_size")


def exact_duplicates(spark: SparkSession, docs: DataFrame, digest=sha256) -> DataFrame:
    """Per row of ``docs``: ``doc_id, digest, keep_id, group_size, kept``."""
    root = scratch_path(spark, "exact-dedup")
    fingerprints(docs, digest).write.parquet(f"{root}/arrivals")
    seen = spark.read.parquet(f"{root}/arrivals")
    stream = spark.readStream.schema(seen.schema).parquet(f"{root}/arrivals")
    state = retained_state(stream, root)
    seen.join(state.drop("locator"), "digest").write.parquet(f"{root}/decided")
    decided = spark.read.parquet(f"{root}/decided")

    # Only members of groups with several rows have their texts compared.
    members = decided.where("group_size > 1").select("doc_id", "digest", "keep_id").distinct()
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("full"), digest(text).alias("digest"))
    texts = texts.join(members, [texts.doc_id.eqNullSafe(members.doc_id), texts.digest == members.digest]).select(
        members.doc_id, members.digest, "keep_id", "full"
    )
    firsts = texts.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("full").alias("retained"))
    unequal = texts.join(firsts, "digest").where(F.col("full") != F.col("retained")).select("digest").distinct()
    unequal.write.parquet(f"{root}/unequal")
    unequal = spark.read.parquet(f"{root}/unequal")
    if not unequal.isEmpty():
        decided = _by_full_text(docs, decided, unequal, digest)
    return decided.select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def _by_full_text(docs: DataFrame, decided: DataFrame, unequal: DataFrame, digest) -> DataFrame:
    """Decide again, by their full texts, on the documents whose digest stands for several texts."""
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("full"), digest(text).alias("digest")).join(unequal, "digest", "left_semi")
    groups = texts.groupBy("full").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    again = texts.join(groups, "full").select("doc_id", "digest", "keep_id", "group_size")
    settled = decided.join(unequal, "digest", "left_anti").select("doc_id", "digest", "keep_id", "group_size")
    return settled.unionByName(again)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Ids may be missing or repeated: a row is known by its doc_id and its text's
    digest together, so different texts under one id are decided on apart.
    """
    decided = exact_duplicates(spark, docs)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", sha256(normalised(F.col("text"))).alias("digest"))

    def among(some: DataFrame) -> Column:
        return rows.doc_id.eqNullSafe(some.doc_id) & (rows.digest == some.digest)

    dropped = decided.where(~F.col("kept")).select("doc_id", "digest").distinct()
    kept = rows.join(dropped, among(dropped), "left_anti")
    # Rows that repeat an id with its text are alike here, so the join above leaves all of them.
    repeated = decided.where("kept").groupBy("doc_id", "digest").count().where("count > 1").select("doc_id", "digest")
    if repeated.isEmpty():
        return kept.select("doc.*")
    once = kept.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "digest"])
    return kept.join(repeated, among(repeated), "left_anti").unionByName(once).select("doc.*")
