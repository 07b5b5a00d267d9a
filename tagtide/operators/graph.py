"""The hashtag co-occurrence graph: components, PageRank and topic clusters.

Vertices are tags; an undirected edge joins two tags found together in at
least ``min_records`` records, weighted by that count.  Every algorithm is
an iteration of DataFrame joins and aggregations (one shuffle per round),
with each round's state written under the session's checkpoint
directory every round or every few rounds, so a lost executor recomputes at
most a few rounds.  The driver only reads one number per convergence check.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import explode_pairs
from tagtide.operators.components import components_of
from tagtide.operators.mentions import explode_hashtags
from tagtide.session import checkpoint_root, scratch_path

CHECKPOINT_EVERY = 5
#: Arcs leaving one tag that may share a task; those of a hub are dealt out over several.
ARCS_PER_TASK = 1_000_000
#: Rounds of label propagation before a tag's own label gains weight.
PATIENCE = 25


def _cut(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Reliable checkpoint, for inputs written once; keeps their partitioning."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _write_round(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Write one round's state as a table under the checkpoint root and read it back.

    Iterated state goes through a written table rather than ``checkpoint()``:
    a checkpointed relation carries facts about the plan it came from, and
    over many rounds planning time grew steeply; a table read back starts
    every round from a plain scan.
    """
    path = scratch_path(spark, "graph-round")
    df.write.parquet(path)
    return spark.read.parquet(path)


def cooccurrence_edges(records: DataFrame, min_records: int) -> DataFrame:
    """Undirected edges ``a < b`` with weight ``w`` = records holding both, kept when ``w >= min_records``."""
    counts = explode_pairs(records).groupBy(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")).agg(
        F.count(F.lit(1)).alias("w")
    )
    return counts.where(F.col("w") >= min_records)


def both_directions(edges: DataFrame) -> DataFrame:
    """``src, dst, w`` for each direction of every undirected edge."""
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )


def deal_arcs(arcs: DataFrame, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Written arcs, hash-partitioned by ``src, part``, and the hubs whose arcs have several parts.

    The checkpoint keeps the partitioning, so a round's join shuffles only
    the values of the tags.  There are few hubs: at most one for every
    ``ARCS_PER_TASK`` arcs.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(ARCS_PER_TASK)).alias("parts")
    hubs = _cut(arcs.groupBy("src").agg(parts).where(F.col("parts") > 1), spark)
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = arcs.join(hubs, "src", "left").select(*arcs.columns, part)
    return _cut(dealt.repartition("src", "part"), spark), hubs


def along_arcs(arcs: DataFrame, hubs: DataFrame, values: DataFrame) -> DataFrame:
    """Every arc with the values of its source tag; a hub's values are copied to each part of its arcs."""
    values = values.withColumnRenamed("hashtag", "src").join(hubs, "src", "left")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    return arcs.join(values.select("*", part).drop("parts"), ["src", "part"])


def connected_components(spark: SparkSession, records: DataFrame, min_records: int) -> DataFrame:
    """``hashtag, component``: the smallest tag (by code point) of each tag's component.

    Runs until every component is settled, in few rounds for chains of any
    order; tags without edges take no part in the rounds.
    """
    vertices = explode_hashtags(records, keep=()).select("hashtag").distinct()
    found = components_of(spark, cooccurrence_edges(records, min_records).select("a", "b"))
    return vertices.join(found.withColumnRenamed("node", "hashtag"), "hashtag", "left").select(
        "hashtag", F.coalesce("component", "hashtag").alias("component")
    )


def pagerank(
    spark: SparkSession,
    records: DataFrame,
    min_records: int,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 300,
) -> DataFrame:
    """``hashtag, pagerank`` on the weighted graph: PR(v) = (1-d)/V + d * sum PR(u) w(u,v)/W(u).

    Every vertex has an edge, so no rank is lost to dangling vertices and the
    values keep summing to 1.  Iteration starts from the weighted-degree
    distribution (the walk's stationary distribution without teleports,
    close to the answer) and stops once the largest change of any value in
    one round, relative to the value, falls below ``tolerance``; the
    distance left to the fixed point is then at most about d / (1 - d) times
    that change.
    """
    arcs = both_directions(cooccurrence_edges(records, min_records))
    out_weight = _cut(arcs.groupBy("src").agg(F.sum("w").alias("out_w")), spark)
    shares = arcs.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    arcs, hubs = deal_arcs(shares, spark)
    total_w = out_weight.agg(F.sum("out_w").alias("t"), F.count(F.lit(1)).alias("v")).first()
    if total_w is None or not total_w["v"]:
        return spark.createDataFrame([], "hashtag string, pagerank double")
    n_vertices, weight_sum = int(total_w["v"]), float(total_w["t"])
    base = (1.0 - damping) / n_vertices
    ranks = _write_round(
        out_weight.select(
            F.col("src").alias("hashtag"),
            (F.lit(base) + F.lit(damping) * F.col("out_w") / F.lit(weight_sum)).alias("pagerank"),
        ),
        spark,
    )
    previous = ranks
    for round_no in range(1, max_rounds + 1):
        incoming = along_arcs(arcs, hubs, ranks).groupBy(F.col("dst").alias("hashtag")).agg(
            F.sum(F.col("share") * F.col("pagerank")).alias("inflow")
        )
        ranks = incoming.select("hashtag", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("pagerank"))
        phase = round_no % CHECKPOINT_EVERY
        if phase == CHECKPOINT_EVERY - 1:
            # Cut the round before a check too, so the check compares two
            # written rounds and recomputes no lineage.
            ranks = previous = _write_round(ranks, spark)
        if phase:
            continue
        ranks = _write_round(ranks, spark)
        delta = ranks.join(previous.withColumnRenamed("pagerank", "old"), "hashtag").agg(
            F.max(F.abs(F.col("pagerank") - F.col("old")) / F.col("pagerank")).alias("d")
        ).first()["d"]
        if delta is not None and delta < tolerance:
            return ranks
    raise RuntimeError(f"ranks still changed by more than {tolerance} after {max_rounds} rounds")


def topic_clusters(spark: SparkSession, records: DataFrame, min_records: int = 5) -> DataFrame:
    """``hashtag, cluster, cluster_size``: topics by weighted label propagation.

    Edge strength is the cosine of the two tags' record sets,
    n(a,b) / sqrt(n(a) n(b)), so a tag present everywhere links weakly to
    each tag and does not pull every topic into one.  Each round a tag takes
    the label with the largest total strength among its neighbours and
    itself (its own label counting as its strongest edge), ties going to
    the smallest label; a cluster is named by that label.  Tags without
    edges are their own cluster.

    Rounds go on until no label changes.  Tags that would swap labels for
    ever are settled by the weight of a tag's own label, which doubles every
    ``PATIENCE`` rounds until it outweighs all neighbours.
    """
    baskets = records.select(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())).alias("b"))
    counts = baskets.select(F.explode("b").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    edges = cooccurrence_edges(records, min_records)
    na = counts.select(F.col("tag").alias("a"), F.col("n").alias("na"))
    nb = counts.select(F.col("tag").alias("b"), F.col("n").alias("nb"))
    strength = edges.join(na, "a").join(nb, "b").select(
        "a", "b", (F.col("w") / F.sqrt(F.col("na").cast("double") * F.col("nb"))).alias("w")
    )
    arcs, hubs = deal_arcs(both_directions(strength), spark)
    self_weight = arcs.groupBy(F.col("src").alias("hashtag")).agg(F.max("w").alias("self_w"))
    labels = _cut(counts.select(F.col("tag").alias("hashtag"), F.col("tag").alias("cluster")), spark)
    self_weight = _cut(self_weight, spark)
    for round_no in itertools.count():
        own_weight = F.col("self_w") * F.lit(2.0 ** (round_no // PATIENCE))
        votes = along_arcs(arcs, hubs, labels).select(F.col("dst").alias("hashtag"), "cluster", "w")
        own = labels.join(self_weight, "hashtag").select("hashtag", "cluster", own_weight.alias("w"))
        tally = votes.unionByName(own).groupBy("hashtag", "cluster").agg(F.sum("w").alias("score"))
        best = F.min(F.struct((-F.col("score")).alias("score"), "cluster"))
        chosen = tally.groupBy("hashtag").agg(best["cluster"].alias("new_cluster"))
        updated = labels.join(chosen, "hashtag", "left").select(
            "hashtag",
            F.coalesce("new_cluster", "cluster").alias("cluster"),
            (F.coalesce("new_cluster", "cluster") != F.col("cluster")).alias("changed"),
        )
        updated = _write_round(updated, spark)
        labels = updated.select("hashtag", "cluster")
        if updated.where(F.col("changed")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("hashtag", "cluster", "cluster_size")
