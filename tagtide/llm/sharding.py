"""Shard a corpus by vector bin packing: bytes, words and rows balanced together.

Documents with equal texts form a group and share a shard.  Groups are dealt
by a hash into a fixed number of parcels, and the parcels, largest first, go
each to the shard whose remaining capacity has the largest dot product with
the parcel's size.  Only the parcels' sums reach the driver, as many for any
corpus.  A group larger than a shard's capacity is split into smaller pieces
by doc_id, since no placing could balance it whole.

A null text has no bytes and words and forms a group with empty texts.
Repeated rows each have a place.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.session import scratch_path

PARCELS_PER_SHARD = 512
#: Groups over this share of a shard's capacity are split, into pieces of a sixteenth of it at most.
LARGEST_GROUP = 1.0
PIECE = 1 / 16
#: Rows of a shard are numbered in so many parts, side by side.
_NUMBERING_PARTS = 1024
ROW_OVERHEAD_BYTES = 8


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel; ``sizes`` has a row for each parcel and a column for each measure."""
    scaled = sizes * (shards / np.maximum(sizes.sum(axis=0), 1))
    residual = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-scaled.sum(axis=1), kind="stable"):
        placed[i] = shard = int(np.argmax(residual @ scaled[i]))
        residual[shard] -= scaled[i]
    return placed


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, size, words, text_crc32, text_hash``: what the packing needs of each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``; slots number a shard's rows from 0 without gaps."""
    path = scratch_path(spark, "sharding")
    measured(docs).write.parquet(f"{path}/measured")
    rows = spark.read.parquet(f"{path}/measured")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    totals = rows.agg(*sums).first()
    # Shares of one shard's capacity; at most 3 * shards / LARGEST_GROUP groups can be so large.
    share = F.greatest(*(F.col(name) * F.lit(shards / max(1, totals[name] or 0)) for name in ("size", "words", "rows")))
    large = rows.groupBy("text_hash").agg(*sums).where((F.col("rows") > 1) & (share > LARGEST_GROUP))
    large = large.select("text_hash", F.ceil(share / PIECE).cast("long").alias("pieces"))

    dealt = F.pmod("text_hash", F.lit(shards * PARCELS_PER_SHARD))
    piece = F.pmod(F.xxhash64("doc_id"), "pieces")
    parcel = F.struct(dealt.alias("bin"), F.when(F.col("pieces").isNotNull(), F.struct("text_hash", piece.alias("piece"))).alias("part"))
    rows.join(F.broadcast(large), "text_hash", "left").select(
        "doc_id", "size", "words", "text_crc32", F.xxhash64(parcel).alias("parcel")
    ).write.parquet(f"{path}/parcels")
    rows = spark.read.parquet(f"{path}/parcels")

    parcels = rows.groupBy("parcel").agg(*sums).orderBy("parcel").toPandas()
    if parcels.empty:
        placed = spark.createDataFrame([], "parcel long, shard int")
    else:
        parcels["shard"] = pack(parcels[["size", "words", "rows"]].to_numpy(float), shards)
        placed = spark.createDataFrame(parcels[["parcel", "shard"]], "parcel long, shard int")
    rows = rows.join(F.broadcast(placed), "parcel").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_NUMBERING_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").count()  # shards * _NUMBERING_PARTS rows at most
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    numbered = rows.select("doc_id", "size", "text_crc32", "shard", "part", place.alias("place"))
    return numbered.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot")
    )
