"""Judge web captures by the block list as it stood when each was fetched.

A list's history is a set of dated entries that add or remove a domain.  Each
entry holds until the domain's next one, which makes validity intervals, and
every capture is joined with the intervals that contain its fetch time, for
its host and for each parent domain.

Of entries for one domain at one time, an addition counts.  Captures with a
null time or without a host match nothing and are kept.  Repeated captures are
judged alike, each in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.session import scratch_path


#: Top-level domains that a list may name for captures to be held against those alone; there are fewer in use.
MOST_TOPS = 5_000


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and final dot; empty if the URL has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+?)\.?(?:[:/?#]|$)", 1))


def domains_of(host: Column) -> Column:
    """The host and its parent domains; an address has none."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host.rlike(r"^\[|^[0-9]+(\.[0-9]+){3}$"), F.array(host)).otherwise(domains)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_until``: when each domain was listed; the end is open or null.

    ``entries`` has ``domain, listed`` (true for an addition) and ``entered_at``.
    """
    dated = entries.where("domain is not null and entered_at is not null and listed is not null")
    dated = dated.groupBy(F.lower("domain").alias("domain"), "entered_at").agg(F.max("listed").alias("listed"))
    following = F.lead("entered_at").over(Window.partitionBy("domain").orderBy("entered_at"))
    return dated.select("domain", "listed", F.col("entered_at").alias("valid_from"), following.alias("valid_until")).where(
        "listed"
    ).drop("listed")


def judge_captures(spark: SparkSession, captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, domain, listed_since``: the most specific listed domain of each capture."""
    # Read back from a table, the intervals' size is known to Spark, which broadcasts them only if they are few.
    path = scratch_path(spark, "block-list")
    validity_intervals(entries).write.parquet(path)
    intervals = spark.read.parquet(path)
    found = captures.select("page_id", "url", "fetched_at")
    asked = found.distinct().select("*", F.explode(domains_of(host_of(F.col("url")))).alias("domain"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until"))
    )
    # Nearly every capture lies below one of a few top-level domains, so these rows meet only those that are listed.
    is_top = ~F.col("domain").contains(".")
    listed_tops = [row["domain"] for row in intervals.where(is_top).select("domain").distinct().limit(MOST_TOPS).collect()]
    if len(listed_tops) < MOST_TOPS:
        asked = asked.where(~is_top | F.col("domain").isin(listed_tops))
    hits = asked.join(intervals, "domain").where(active)
    likeliest = F.max(F.struct(F.length("domain").alias("length"), "domain", F.col("valid_from").alias("since")))
    hits = hits.groupBy("page_id", "url", "fetched_at").agg(likeliest.alias("hit"))
    hits = hits.select(*(F.col(name).alias(f"hit_{name}") for name in found.columns), "hit")
    same = [F.col(name).eqNullSafe(F.col(f"hit_{name}")) for name in found.columns]
    return found.join(hits, same, "left").select(
        *found.columns,
        F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.domain").alias("domain"),
        F.col("hit.since").alias("listed_since"),
    )
