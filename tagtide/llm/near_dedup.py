"""Near-duplicate texts by bottom-k sketches of their five-word shingles.

Every text's distinct shingles are hashed by one hash function, and the smallest
values are retained.  Inverted lists of retained values find texts that
overlap, the sketch of a pair's union estimates their similarity, and pairs that may
reach the threshold are confirmed on their full sets.

A text is listed by its rarest retained values only, as many as it takes for
similar texts to have one of them in common.  Values that no other text has come first and need no
list, so a text with enough words of its own is in none, and a passage that
thousands of texts share makes no long list.  Texts with equal sets count as one.
Within a list, each text is first held against the most central one only.  After
that, only texts that are still in different components are compared, so that
thousands of near copies cost a few comparisons each and no link between listed
texts of different components is left out, save for the shares of pairs given at
``SPREAD`` and ``LEAST_ESTIMATE``.

A text of one to four words has its word sequence as its only shingle.  Null
texts and texts without words have none and stay alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm.words import shingle_set, slices
from tagtide.operators.components import components_of
from tagtide.session import scratch_path

SIMILAR_PERCENT = 75
#: Smallest shingle hashes from which the lists are made, and how many of them estimate similarity.
RETAINED, SKETCH = 128, 64
#: If a text has more shingles than are retained, the share that similar texts have in common varies by chance.  So
#: many standard deviations are allowed for, which fewer than one pair in a million exceeds.
SPREAD = 5
#: Pairs estimated below this share are dropped: with a similarity of 0.75, fewer than one in ten thousand million.
LEAST_ESTIMATE = 0.375
#: The comparisons of a list are dealt out in shares of about so many texts, each held against the whole list.
SHARE = 4096
#: So many texts of a list are its most central ones.
CENTRAL = 16


def prefix_length(size: Column, retained: Column) -> Column:
    """By how many of its rarest ``retained`` values a text of ``size`` shingles is listed.

    Two sets that share m values each, ranked in one order, have one in common among the first
    n - m + 1 of n.  Similar texts share three quarters of their values, or a little less by chance
    if not all of them are retained in both.
    """
    share = SIMILAR_PERCENT / 100
    chance = F.when(size * 100 > retained * SIMILAR_PERCENT, SPREAD * F.sqrt(retained * share * (1 - share))).otherwise(0)
    return retained - F.ceil(retained * share - chance - 1e-9) + 1


def rarest_lists(texts: DataFrame, needed: Column) -> DataFrame:
    """``key, id, place``: the texts listed by each value, and how many of their values are as rare or rarer.

    ``texts`` has ``doc_id, values``, and ``needed`` is their prefix length.
    """
    held = texts.select(F.explode("values").alias("key"), F.col("doc_id").alias("id"), F.size("values").alias("n"), needed.alias("needed"))
    lengths = held.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # Values of one text alone come before all others.
    of_text = Window.partitionBy("id")
    place = F.col("n") - F.count(F.lit(1)).over(of_text) + F.row_number().over(of_text.orderBy("length", "key"))
    listed = held.join(lengths, "key").select("key", "id", "needed", place.alias("place"))
    return listed.where("place <= needed").select("key", "id", "place")


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, retained`` of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:RETAINED].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType([docs.schema["doc_id"]]).add("n_shingles", "long").add("set_hash", "binary")
    schema = schema.add("retained", T.ArrayType(T.LongType()))
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def estimated_similarity(one: Column, other: Column) -> Column:
    """Share of the union's smallest values that both sketches hold; sketches are arrays of longs."""
    # Hashes are unsigned; as signed numbers the lower half sorts last, so the order is restored before the cut.
    union = F.array_sort(F.transform(F.array_union(one, other), lambda v: v.bitwiseXOR(F.lit(-(1 << 63)))))
    least = F.transform(F.slice(union, 1, SKETCH), lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    return F.size(F.array_intersect(least, F.array_intersect(one, other))) / F.size(least)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full set of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text).view(np.int64) for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingles"])

    schema = T.StructType([docs.schema["doc_id"]]).add("shingles", T.ArrayType(T.LongType()))
    return docs.select("doc_id", "text").mapInArrow(collect, schema)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    linked = 100 * shared >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - shared)
    return pairs.select("a", "b").join(one, "a").join(other, "b").where(linked).select("a", "b")


def partner_sizes(sizes: DataFrame) -> DataFrame:
    """``id, size, least, most``: how many shingles a text linked with this one can have."""
    size = F.col("n_shingles")
    least, most = F.ceil(size * SIMILAR_PERCENT / 100), F.floor(size * 100 / SIMILAR_PERCENT)
    return sizes.select(F.col("doc_id").alias("id"), size.alias("size"), least.alias("least"), most.alias("most"))


def size_band(size: Column) -> Column:
    """Number of the size's band; the largest size of a band is about 4 / 3 of its smallest."""
    return F.floor(F.log(size) / F.log(F.lit(4 / 3)))


def apart_pairs(lists: DataFrame, towards: DataFrame | None = None, ranked: bool = False) -> DataFrame:
    """``a, b``: texts of one list that are in different components and whose sizes allow a link.

    With ``towards`` (``key, id``), only pairs with one of its texts.  If ``ranked``, the lists are made
    from full sets and have each value's ``place``.  Where two texts have their first value in common, they
    can share that one and those after it only; pairs for which that is too little are left out.

    Texts meet only those in the bands of sizes that allow a link, and the
    comparisons of a long list are dealt out over several shares.
    """
    shares = F.ceil(F.count(F.lit(1)) / SHARE).alias("shares")
    bounds = lists.groupBy("key").agg(F.min("size").alias("smallest"), F.max("size").alias("largest"), shares)
    able = lists.join(bounds, "key").where("most >= smallest and least <= largest")
    columns = ["id", "part", "size", "least", "most", *(["place"] if ranked else [])]
    first = able.join(towards, ["key", "id"], "left_semi") if towards else able
    share = F.pmod(F.xxhash64("id"), F.col("shares")).alias("share")
    one = first.select("key", size_band(F.col("size")).alias("band"), share, F.struct(*columns).alias("x"))
    bands = F.explode(F.sequence(size_band(F.col("least")), size_band(F.col("most")))).alias("band")
    other = able.select("key", bands, "shares", F.struct(*columns).alias("y"))
    other = other.select("key", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "y")
    fits = "x.part != y.part and y.size between x.least and x.most and x.size between y.least and y.most"
    if ranked:
        # Similar sets share this part of their sizes' sum: with a threshold t, t / (1 + t).
        shared = f"{SIMILAR_PERCENT} * (x.size + y.size) <= {100 + SIMILAR_PERCENT} *"
        fits += f" and {shared} (least(x.size - x.place, y.size - y.place) + 1)"
    pairs = one.join(other, ["key", "band", "share"]).where(fits if towards else f"x.id < y.id and {fits}")
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest doc_id linked to each document, directly or through others."""
    root = scratch_path(spark, "near-dedup")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    every = written(sketches(docs), "sketches")
    # One document stands for all with its set.
    groups = every.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    members = written(every.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash", "left").drop("set_hash"), "members")
    own = every.join(members.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    lists = written(rarest_lists(own.withColumnRenamed("retained", "values"), prefix_length(F.col("n_shingles"), F.size("values"))), "prefixes")
    lengths = lists.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    lists = written(lists.join(lengths, "key"), "lists")
    sizes = own.select(F.col("doc_id"), "n_shingles", F.slice("retained", 1, SKETCH).alias("sketch"))
    sizes = written(sizes.join(lists.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "listed")
    texts = docs.select("doc_id", "text").join(sizes.select("doc_id"), "doc_id", "left_semi")
    sets = written(shingle_sets(texts), "sets")

    def promising(pairs: DataFrame) -> DataFrame:
        """``a, b, estimate`` of the pairs that may be similar enough by their sizes and sketches."""
        one = sizes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("sketch").alias("sketch_a"))
        other = sizes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("sketch").alias("sketch_b"))
        fits = 100 * F.least("size_a", "size_b") >= SIMILAR_PERCENT * F.greatest("size_a", "size_b")
        both = pairs.distinct().join(one, "a").join(other, "b").where(fits)
        estimate = estimated_similarity(F.col("sketch_a"), F.col("sketch_b"))
        return both.select("a", "b", estimate.alias("estimate")).where(F.col("estimate") >= LEAST_ESTIMATE)

    # Each text against the centres of its lists, and of those the likeliest one only.  A text with few changes
    # of its own has the longest lists, and so many near copies have one text in common that is close to all.
    reach = lists.groupBy("id").agg(F.sum("length").alias("reach"))
    centres = lists.join(reach, "id").groupBy("key").agg(F.min(F.struct(-F.col("reach"), F.col("id").alias("a"))).alias("first"))
    centres = written(centres.select("key", "first.a"), "centres")
    to_centre = lists.select("key", F.col("id").alias("b")).join(centres, "key").where("a != b").select("a", "b")
    best = promising(to_centre).groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("best"))
    links = written(confirmed(best.select("best.a", "b"), sets), "first-links")
    parts = components_of(spark, links)

    ranges = partner_sizes(sizes)

    def unsettled(some: DataFrame, name: str) -> DataFrame:
        """Of the lists whose texts are in different components: ``key, id, place, part``."""
        placed = some.join(parts.withColumnRenamed("node", "id"), "id", "left")
        placed = written(placed.select("key", "id", "place", F.coalesce("component", "id").alias("part")), name)
        mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        return placed.join(mixed.select("key"), "key")

    def link(apart: DataFrame, name: str) -> None:
        nonlocal links, parts
        more = written(confirmed(promising(written(apart, f"{name}-apart")), sets), f"{name}-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            parts = components_of(spark, links)

    # What is left are pairs of one list in different components.  Their texts are listed anew by their full sets, where
    # chance plays no part: a text with too many changes of its own is then held against none of a group's near copies.
    left = unsettled(lists, "placed").select(F.col("id").alias("doc_id")).distinct()
    full = sets.join(left, "doc_id", "left_semi").withColumnRenamed("shingles", "values")
    exact = written(rarest_lists(full, prefix_length(F.lit(0), F.size("values"))), "exact-lists")
    # Most of them are linked through a central text, and so the others are few.
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("reach"), "id"))
    central = exact.join(reach, "id").select("key", "id", place.alias("place")).where(F.col("place") <= CENTRAL)
    link(apart_pairs(unsettled(exact, "exact-placed").join(ranges, "id"), central, ranked=True), "central")
    link(apart_pairs(unsettled(exact, "exact-placed-again").join(ranges, "id"), ranked=True), "exact")

    found = members.join(parts.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    If ids are missing or repeated, a document is known by its doc_id and its
    text's digest together, so different texts under one id are decided on apart.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        dropped = near_duplicates(spark, docs).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("digest")
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", digest).alias("doc_id")).dropDuplicates(["doc_id"])
    found = near_duplicates(spark, rows.select("doc_id", "doc.text"))
    return rows.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select("doc.*")
