"""Analytics over archived hashtag records.

Each function takes the archive DataFrame (``timestamp, hashtags[, dt]``)
and returns a lazy result.  The common shape is: explode mentions, reduce
them with a hash aggregate (partial before the shuffle), and only then run
window functions or joins over the much smaller aggregated rows.  Window
functions never partition raw mentions by tag alone, since one tag may hold
a large share of all mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import explode_pairs, fold_tag, mention_count, mentions_of, size_or_zero, tag_set
from tagtide.functions.time import DAY_MS, HOUR_MS, MAX_EVENT_MS, utc_date, utc_hour, window_start
from tagtide.operators.mentions import (
    explode_hashtags,
    hashtag_counts,
    rank_within,
    timed_mentions,
    timed_records,
    top_trends_per_window,
    windowed_counts,
)

#: Sketches of frequent tags that one task merges before the last merge.
SKETCHES_PER_MERGE = 256


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- per day


def daily_counts(records: DataFrame) -> DataFrame:
    """``day_start_ms, hashtag, mentions`` for every UTC day and tag."""
    return windowed_counts(records, DAY_MS).select(
        F.col("window_start_ms").alias("day_start_ms"), "hashtag", "mentions"
    )


def rising_hashtags(records: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k tags whose mentions grew most over the day before."""
    today = daily_counts(records)
    yesterday = today.select(
        (F.col("day_start_ms") + F.lit(DAY_MS)).alias("day_start_ms"),
        "hashtag",
        F.col("mentions").alias("prev_mentions"),
    )
    joined = today.join(yesterday, ["day_start_ms", "hashtag"], "left").select(
        "day_start_ms",
        "hashtag",
        "mentions",
        F.coalesce("prev_mentions", F.lit(0)).cast("long").alias("prev_mentions"),
    )
    withdelta = joined.withColumn("delta", F.col("mentions") - F.col("prev_mentions"))
    return rank_within(withdelta, k, ["day_start_ms"], score="delta").select(
        "day_start_ms", "hashtag", "mentions", "prev_mentions", "delta", "rank"
    )


def distinct_hashtags_per_day(records: DataFrame) -> DataFrame:
    """Per UTC day: timed records, their mentions, and distinct tags."""
    timed = timed_records(records).select(utc_date("timestamp").alias("day"), "hashtags")
    per_day = timed.groupBy("day").agg(
        _count("records"), F.sum(mention_count("hashtags")).cast("long").alias("mentions")
    )
    tags = (
        timed.select("day", F.explode(mentions_of("hashtags")).alias("hashtag"))
        .groupBy("day")
        .agg(F.countDistinct("hashtag").alias("distinct_tags"))
    )
    return per_day.join(tags, "day", "left").select(
        "day", "records", "mentions", F.coalesce("distinct_tags", F.lit(0)).cast("long").alias("distinct_tags")
    )


def approx_distinct_hashtags_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct tags (relative std. error ``rsd``)."""
    timed = timed_records(records).select(
        utc_date("timestamp").alias("day"), F.explode_outer(mentions_of("hashtags")).alias("hashtag")
    )
    return timed.groupBy("day").agg(
        F.approx_count_distinct("hashtag", rsd).cast("double").alias("distinct_estimate")
    )


def approx_heavy_hitters(records: DataFrame, phi: float = 0.01, max_items_tracked: int = 100_000) -> DataFrame:
    """Tags holding at least ``phi`` of all mentions, from one frequent-items sketch pass.

    Every task keeps a bounded frequent-items sketch of its mentions.  The
    sketches of ``SKETCHES_PER_MERGE`` tasks at a time are merged side by
    side before the last merge, so no task reads those of all others.  The count error is a
    few parts in ``max_items_tracked`` of all mentions.  A tag is reported when its estimate reaches 0.95 phi N,
    which keeps every tag at phi N and none below 0.9 phi N.
    """
    k = int(1 / (0.9 * phi)) + 2
    group = F.floor(F.spark_partition_id() / F.lit(SKETCHES_PER_MERGE)).alias("task_group")
    merged = explode_hashtags(records, keep=()).select("hashtag", group).groupBy("task_group").agg(
        F.expr(f"approx_top_k_accumulate(hashtag, {max_items_tracked})").alias("frequent"), _count("mentions")
    )
    summary = merged.agg(
        F.expr(f"approx_top_k_combine(frequent, {max_items_tracked})").alias("frequent"), F.sum("mentions").alias("total")
    ).select("total", F.expr(f"approx_top_k_estimate(frequent, {k})").alias("top"))
    items = summary.select("total", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.95 * phi) * F.col("total")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("mentions_estimate")
    )


def approx_mention_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day, approximate p50/p90/p99 of mentions per tag, and the tag count."""
    per_tag = (
        timed_mentions(records)
        .select(utc_date("timestamp").alias("day"), "hashtag")
        .groupBy("day", "hashtag")
        .agg(_count("mentions"))
    )
    q = F.percentile_approx("mentions", [0.5, 0.9, 0.99], accuracy)
    return per_tag.groupBy("day").agg(_count("tags"), q.alias("q")).select(
        "day",
        "tags",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def mention_share_daily(records: DataFrame) -> DataFrame:
    """Each tag's share of all timed mentions of its UTC day."""
    per_tag = (
        timed_mentions(records)
        .select(utc_date("timestamp").alias("day"), "hashtag")
        .groupBy("day", "hashtag")
        .agg(_count("mentions"))
    )
    totals = per_tag.groupBy("day").agg(F.sum("mentions").alias("day_total"))
    return per_tag.join(totals, "day").select(
        "day", "hashtag", "mentions", (F.col("mentions") / F.col("day_total")).alias("share")
    )


def new_hashtags_daily(records: DataFrame) -> DataFrame:
    """First timed sighting of every tag and its mentions on that UTC day."""
    per_day = (
        timed_mentions(records)
        .select("timestamp", utc_date("timestamp").alias("day"), "hashtag")
        .groupBy("hashtag", "day")
        .agg(_count("mentions"), F.min("timestamp").alias("first_ms"))
    )
    first = per_day.groupBy("hashtag").agg(
        F.min_by(F.struct("first_ms", "day", "mentions"), "day").alias("f")
    )
    return first.select(
        "hashtag",
        F.col("f.first_ms").alias("first_seen_ms"),
        F.col("f.day").alias("first_day"),
        F.col("f.mentions").alias("first_day_mentions"),
    )


def hashtag_daily_timeseries(
    records: DataFrame, first_day: str, last_day: str, n: int = 100
) -> DataFrame:
    """Gap-free daily series, ``first_day``..``last_day``, for the n most mentioned tags.

    The top tags are a bounded set of n rows, so they are broadcast; the day
    grid is generated per tag with ``sequence`` rather than by a join.
    """
    mentions = timed_mentions(records).select(utc_date("timestamp").alias("day"), "hashtag")
    totals = mentions.groupBy("hashtag").agg(_count("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("hashtag").asc()).limit(n).select("hashtag")
    grid = top.select(
        "hashtag", F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day")
    )
    in_range = mentions.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    daily = in_range.join(F.broadcast(top), "hashtag", "left_semi").groupBy("hashtag", "day").agg(_count("mentions"))
    return grid.join(daily, ["hashtag", "day"], "left").select(
        "hashtag", "day", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions")
    )


def rank_changes(records: DataFrame, k: int = 10) -> DataFrame:
    """How each day's top k differs from the day before: entered, left, up, down or same."""
    daily = timed_mentions(records).select(utc_date("timestamp").alias("day"), "hashtag")
    counts = daily.groupBy("day", "hashtag").agg(_count("mentions"))
    tops = rank_within(counts, k, ["day"]).select("day", "hashtag", "rank")
    prev = tops.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("rank").alias("prev_rank"))
    active = tops.select("day").distinct()
    both = active.join(active.select(F.date_add("day", 1).alias("day")), "day")
    pairs = tops.join(prev, ["day", "hashtag"], "full").join(both, "day", "left_semi")
    change = (
        F.when(F.col("prev_rank").isNull(), F.lit("entered"))
        .when(F.col("rank").isNull(), F.lit("left"))
        .when(F.col("rank") < F.col("prev_rank"), F.lit("up"))
        .when(F.col("rank") > F.col("prev_rank"), F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return pairs.select("day", "hashtag", "prev_rank", "rank", change.alias("change"))


def mentions_rollup(records: DataFrame) -> DataFrame:
    """Timed records and mentions by (day, hour), with day subtotals and a grand total."""
    timed = timed_records(records).select(
        utc_date("timestamp").alias("day"), utc_hour("timestamp").alias("hour"), mention_count("hashtags").alias("m")
    )
    return timed.rollup("day", "hour").agg(_count("records"), F.sum("m").cast("long").alias("mentions"))


# ------------------------------------------------------------ time series


def hashtag_bursts(
    records: DataFrame, min_mentions: int = 20, z: float = 3.0, lookback_hours: int = 24
) -> DataFrame:
    """Hours where a tag's mentions exceed its previous-day mean by ``z`` standard deviations.

    Hourly counts are aggregated first; the baseline is a range window over
    the tag's own hourly rows (absent hours count as zero), so each window
    partition holds at most one row per hour of the tag's history.  The test
    runs in exact integer arithmetic: c > mean + z*std  <=>
    L*c - S > 0 and (L*c - S)^2 > z^2 (L*Q - S^2), with S and Q the sum and
    sum of squares over the L lookback hours.
    """
    hourly = (
        timed_mentions(records)
        .select(window_start("timestamp", HOUR_MS).alias("hour_start_ms"), "hashtag")
        .groupBy("hashtag", "hour_start_ms")
        .agg(_count("mentions"))
        .withColumn("hour_index", (F.col("hour_start_ms") / F.lit(HOUR_MS)).cast("long"))
    )
    w = Window.partitionBy("hashtag").orderBy("hour_index").rangeBetween(-lookback_hours, -1)
    dec = "decimal(38,0)"
    L = F.lit(lookback_hours).cast(dec)
    with_base = hourly.select(
        "hashtag",
        "hour_start_ms",
        "mentions",
        F.coalesce(F.sum("mentions").over(w), F.lit(0)).cast(dec).alias("s"),
        F.coalesce(F.sum(F.col("mentions") * F.col("mentions")).over(w), F.lit(0)).cast(dec).alias("q"),
    )
    c = F.col("mentions").cast(dec)
    lead = L * c - F.col("s")
    spread = L * F.col("q") - F.col("s") * F.col("s")
    z2 = F.lit(z * z).cast("decimal(20,6)")
    bursting = (F.col("mentions") >= min_mentions) & (lead > 0) & (lead * lead > z2 * spread)
    mean = F.col("s").cast("double") / lookback_hours
    var = F.col("q").cast("double") / lookback_hours - mean * mean
    return with_base.where(bursting).select(
        "hashtag",
        "hour_start_ms",
        "mentions",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"),
    )


def hashtag_sessions(records: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int | None = None) -> DataFrame:
    """Runs of a tag's mentions in which each follows the previous by less than ``gap_ms``.

    Time is cut into buckets no longer than the gap, so any two mentions of a
    tag in the same bucket are less than a gap apart and belong to one
    session.  Each (tag, bucket) therefore reduces to one fragment (first
    time, last time, count) with an ordinary hash aggregate, partially
    aggregated before the shuffle however hot the tag is.  Fragments (at most
    one per bucket of a tag's history) are then stitched in time order: a
    fragment opens a new session when it starts a gap or more after the
    previous fragment's last mention.
    """
    bucket_ms = gap_ms if bucket_ms is None else min(bucket_ms, gap_ms)
    fragments = (
        timed_mentions(records)
        .groupBy("hashtag", F.floor(F.col("timestamp") / F.lit(bucket_ms)).alias("bucket"))
        .agg(F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"), _count("n"))
    )
    w = Window.partitionBy("hashtag").orderBy("first_ms")
    opens = F.coalesce((F.col("first_ms") - F.lag("last_ms").over(w)) >= gap_ms, F.lit(True)).cast("int")
    sessions = (
        fragments.withColumn("opens", opens)
        .withColumn("session", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("hashtag", "session")
        .agg(F.min("first_ms").alias("session_start_ms"), F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"))
    )
    return sessions.select(
        "hashtag",
        "session_start_ms",
        (F.col("last_ms") + F.lit(gap_ms)).alias("session_end_ms"),
        F.col("n").cast("long").alias("mentions"),
    )


# -------------------------------------------------------------- co-occurrence


def hashtag_cooccurrence(records: DataFrame) -> DataFrame:
    """Records mentioning each unordered pair of distinct tags (``tag_a < tag_b``)."""
    return explode_pairs(records).groupBy("tag_a", "tag_b").agg(_count("records"))


def related_hashtags(records: DataFrame, tag: str, k: int = 20) -> DataFrame:
    """The k tags found in most records together with ``tag`` (exact match)."""
    selected = records.where(F.array_contains("hashtags", F.lit(tag)))
    others = selected.select(F.explode(F.array_remove(tag_set("hashtags"), F.lit(tag))).alias("hashtag"))
    counts = others.groupBy("hashtag").agg(_count("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("hashtag").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("hashtag").asc())
    return top.select("hashtag", "records", F.row_number().over(w).cast("long").alias("rank"))


def hashtag_association_rules(records: DataFrame, min_support: int = 100) -> DataFrame:
    """Rules a -> b between tags with support, confidence and lift over per-record baskets."""
    baskets = records.select(tag_set("hashtags").alias("basket")).where(F.size("basket") > 0)
    n_baskets = baskets.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    singles = baskets.select(F.explode("basket").alias("tag")).groupBy("tag").agg(_count("n_tag"))
    pairs = (
        explode_pairs(baskets, "basket")
        .groupBy(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
        .agg(_count("support"))
        .where(F.col("support") >= min_support)
    )
    ordered = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "support"))
    na = singles.select(F.col("tag").alias("a"), F.col("n_tag").alias("n_a"))
    nb = singles.select(F.col("tag").alias("b"), F.col("n_tag").alias("n_b"))
    rules = ordered.join(na, "a").join(nb, "b")
    return rules.select(
        F.col("a").alias("antecedent"),
        F.col("b").alias("consequent"),
        "support",
        (F.col("support") / F.col("n_a")).alias("confidence"),
        (F.col("support").cast("double") * F.lit(float(n_baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


# ----------------------------------------------------------------- spelling


def tag_spelling_variants(records: DataFrame) -> DataFrame:
    """Folded forms spelt in several exact ways, with mentions per spelling."""
    counts = hashtag_counts(records).withColumn("folded", fold_tag("hashtag"))
    w = Window.partitionBy("folded")
    return (
        counts.withColumn("spellings", F.count(F.lit(1)).over(w))
        .where(F.col("spellings") >= 2)
        .select("folded", F.col("hashtag").alias("spelling"), "mentions")
    )


def case_folded_trends(records: DataFrame, duration_ms: int = DAY_MS, k: int = 10) -> DataFrame:
    """Top k per window after folding case and Unicode composition.

    Counting by exact tag first means the folding UDF sees each (window, tag)
    once, not each mention.
    """
    exact = windowed_counts(records, duration_ms)
    folded = (
        exact.withColumn("hashtag", fold_tag("hashtag"))
        .groupBy("window_start_ms", "window_end_ms", "hashtag")
        .agg(F.sum("mentions").cast("long").alias("mentions"))
    )
    return top_trends_per_window(folded, k)


def tags_per_record_histogram(records: DataFrame) -> DataFrame:
    """Records per tag-list length (null elements counted, a null list its own row)."""
    n = F.when(F.col("hashtags").isNull(), F.lit(None)).otherwise(F.size("hashtags")).cast("long")
    return records.select(n.alias("tags")).groupBy("tags").agg(_count("records"))


# ------------------------------------------------------------------ lookups


def records_with_hashtag(records: DataFrame, tag: str, from_ms: int, to_ms: int) -> DataFrame:
    """Archived records holding ``tag`` with event time in ``[from_ms, to_ms)``."""
    return records.where(
        F.col("timestamp").isNotNull()
        & (F.col("timestamp") >= from_ms)
        & (F.col("timestamp") < to_ms)
        & F.array_contains("hashtags", F.lit(tag))
    ).select("timestamp", "hashtags")


def archive_since(records: DataFrame, from_ms: int) -> DataFrame:
    """Records with a usable event time at or after ``from_ms``.

    The ``dt`` bound lets Spark skip whole date partitions of a partitioned
    archive (and row groups of a single file) before reading any row.  The
    null-``dt`` partition is always read: it holds rows whose timestamp did
    not yield a date when they were written.
    """
    first_day = utc_date(F.lit(from_ms))
    return records.where(
        ((F.col("dt") >= first_day) | F.col("dt").isNull())
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") >= from_ms)
        & (F.col("timestamp") <= MAX_EVENT_MS)
    )


def daily_documents(trends: DataFrame) -> DataFrame:
    """One document per window: ``_id`` (window start), ``window_end_ms``, ranked ``trends``."""
    docs = trends.groupBy("window_start_ms", "window_end_ms").agg(
        F.array_sort(F.collect_list(F.struct("rank", "hashtag", "mentions"))).alias("ranked")
    )
    return docs.select(
        F.col("window_start_ms").alias("_id"),
        "window_end_ms",
        F.transform("ranked", lambda t: F.struct(t["hashtag"].alias("hashtag"), t["mentions"].alias("mentions"), t["rank"].alias("rank"))).alias("trends"),
    )



# ------------------------------------------------------------------ quality


def archive_quality_report(records: DataFrame) -> DataFrame:
    """Per ``dt`` partition: rows, nulls, empty lists, null elements, repeats and date mismatches.

    Rows are first grouped by their full content ``(dt, timestamp, hashtags)``;
    every per-row measure is a function of that key, so one partial-aggregated
    shuffle yields both the repeat count and the other measures, and a second,
    tiny aggregation rolls the groups up per ``dt``.
    """
    ts = F.col("timestamp")
    timed = ts.isNotNull() & ts.between(F.lit(0), F.lit(MAX_EVENT_MS))
    mismatch = F.when(timed, ~F.col("dt").eqNullSafe(utc_date(ts))).otherwise(F.col("dt").isNotNull())
    groups = records.groupBy("dt", "timestamp", "hashtags").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    per_group = groups.select(
        "dt",
        n,
        F.when(ts.isNull(), n).otherwise(0).alias("null_ts"),
        F.when(F.col("hashtags").isNull(), n).otherwise(0).alias("null_list"),
        F.when(F.size("hashtags") == 0, n).otherwise(0).alias("empty_list"),
        (size_or_zero(F.filter("hashtags", lambda t: t.isNull())) * n).alias("null_items"),
        F.when(mismatch, n).otherwise(0).alias("mismatch"),
    )
    return per_group.groupBy("dt").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("null_ts").cast("long").alias("null_timestamps"),
        F.sum("null_list").cast("long").alias("null_lists"),
        F.sum("empty_list").cast("long").alias("empty_lists"),
        F.sum("null_items").cast("long").alias("null_elements"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("mismatch").cast("long").alias("dt_mismatches"),
    )


# ------------------------------------------------------------- trend history


def trend_lifetimes(records: DataFrame, k: int = 10) -> DataFrame:
    """How long each tag held a place in the daily top k.

    ``hashtag, days_in_top, first_top_day, last_top_day, best_rank,
    peak_mentions``; computed from the ranked daily tops (at most k rows per
    day), so the final aggregation is small whatever the archive size.
    """
    tops = top_trends_per_window(windowed_counts(records, DAY_MS), k)
    day = utc_date("window_start_ms")
    return tops.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("days_in_top"),
        F.min(day).alias("first_top_day"),
        F.max(day).alias("last_top_day"),
        F.min("rank").alias("best_rank"),
        F.max("mentions").alias("peak_mentions"),
    )


def hourly_activity_profile(records: DataFrame) -> DataFrame:
    """Daily rhythm: timed records, mentions and distinct tags per UTC hour of day (0-23)."""
    timed = timed_records(records).select(utc_hour("timestamp").alias("hour"), "hashtags")
    per_hour = timed.groupBy("hour").agg(
        _count("records"), F.sum(mention_count("hashtags")).cast("long").alias("mentions")
    )
    tags = (
        timed.select("hour", F.explode(mentions_of("hashtags")).alias("hashtag"))
        .groupBy("hour")
        .agg(F.countDistinct("hashtag").alias("distinct_tags"))
    )
    return per_hour.join(tags, "hour", "left").select(
        "hour", "records", "mentions", F.coalesce("distinct_tags", F.lit(0)).cast("long").alias("distinct_tags")
    )
