"""Mix sources to target weights by Poisson replication.

Each source has a rate, the number of times its documents should occur on
average for the source to reach its share of the mixture's bytes.  Every
document occurs a Poisson-distributed number of times with that mean, found
by inverting the distribution at a uniform number hashed from its doc_id, its
text and a seed, so runs repeat exactly and need no count per document.  The copies
are then shuffled globally by a hash.

A null source is a source of its own, and null texts have no bytes.  Sources
without a weight or without bytes take no part.  Rows that repeat a doc_id with
its text occur equally often; different texts without a doc_id are drawn apart.  An empty table gives an empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import scratch_path

#: Larger rates are drawn as sums of several Poisson numbers, whose probabilities stay above the smallest double.
_LARGEST_RATE = 64


def source_bytes(docs: DataFrame) -> DataFrame:
    """``source, bytes``: UTF-8 bytes of all texts of each source."""
    return docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("bytes")).where("bytes > 0")


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """``source, weight``: bytes to the power of ``exponent``; below 1, small sources gain on large ones."""
    return sizes.select("source", F.pow("bytes", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: mean repetitions for each source to get its share of ``epochs`` times all bytes."""
    named = weights.select(F.col("source").alias("_named"), "weight").where("weight > 0")
    both = sizes.join(named, F.col("source").eqNullSafe(F.col("_named"))).select("source", "bytes", "weight")
    whole = both.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(whole["weight"] or 1)
    return both.select("source", (F.lit(epochs * float(whole["bytes"] or 0)) * share / F.col("bytes")).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """``parts`` Poisson numbers are to be added, each with the cumulative probabilities ``cdf``."""
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / _LARGEST_RATE)).cast("int")
    each = rates.select("source", parts.alias("parts"), (F.col("rate") / parts).alias("mean"))
    steps = F.sequence(F.lit(1), (F.col("mean") + 12 * F.sqrt("mean") + 16).cast("int"))
    first = F.exp(-F.col("mean"))
    start = F.struct(first.alias("p"), F.array(first).alias("cdf"))

    def add(found: Column, k: Column) -> Column:
        p = found["p"] * F.col("mean") / k
        return F.struct(p.alias("p"), F.concat(found["cdf"], F.array(F.element_at(found["cdf"], -1) + p)).alias("cdf"))

    return each.select("source", "parts", F.aggregate(steps, start, add)["cdf"].alias("cdf"))


def mix_sources(spark: SparkSession, docs: DataFrame, rates: DataFrame, seed: int = 17, copy_column: str | None = None) -> DataFrame:
    """The mixture: each document as often as drawn for its source's rate, in globally shuffled order.

    Columns are those of ``docs``, and the number of the copy from 1 if
    ``copy_column`` names a column for it.
    """
    # One short row for each source.  Read back from a table, its size is known to Spark, which broadcasts it only if small.
    path = scratch_path(spark, "mixing-rates")
    _with_distribution(rates).select(F.struct("source", "parts", "cdf").alias("_rate")).write.parquet(path)
    table = spark.read.parquet(path)
    # The document's own columns stay in a struct, so none can clash with those added here.
    own = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", "text").alias("_own"))
    joined = own.join(table, F.col("_doc.source").eqNullSafe(F.col("_rate.source")))

    def draw(part: Column) -> Column:
        bits = F.xxhash64("_own", F.lit(seed), part).bitwiseAND(F.lit((1 << 53) - 1))
        uniform = bits / F.lit(float(1 << 53))
        return F.size(F.filter("_rate.cdf", lambda reached: reached <= uniform))

    draws = F.transform(F.sequence(F.lit(1), F.col("_rate.parts")), draw)
    times = F.aggregate(draws, F.lit(0), lambda total, n: total + n)
    copies = F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))
    repeated = joined.select("_doc", "_own", copies.alias("_copy"))
    repeated = repeated.withColumn("_place", F.xxhash64("_own", F.lit(seed + 1), "_copy"))
    shuffled = repeated.repartition("_place").sortWithinPartitions("_place")
    names = [F.col("_doc").getField(name).alias(name) for name in docs.columns if name != copy_column]
    return shuffled.select(*names, *([F.col("_copy").alias(copy_column)] if copy_column else []))
