"""Connected components of a graph given by its links.

Alternates two steps, as in the large-star and small-star algorithm: every
node's larger neighbours are linked to the smallest node around it, then its
smaller ones.  Both keep the components as they are, and long chains fold up
in a number of rounds that grows with the logarithm of their length, whatever
the order of the nodes' names.  It ends when a round changes no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import scratch_path


def _written(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder, so that a lost executor costs one step at most."""
    path = scratch_path(spark, "components")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    arcs = both.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = arcs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return arcs.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components_of(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``links`` has two columns of one orderable type; links of a node to
    itself and links with a null are ignored, and so are repeats.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = _written(spark, links)
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))]
    before, now = None, links.agg(*mark).first()
    while now != before:
        links = _written(spark, _small_star(_written(spark, _large_star(links))))
        before, now = now, links.agg(*mark).first()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
