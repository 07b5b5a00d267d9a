"""How rankings develop: scores that fade with age, and lists that settle as records arrive.

Both rest on one fact.  A tag without new mentions never gains on another one, so
a tag that is among the best k at some moment was so already when it was last
mentioned.  Of each hour's mentioned tags, only the best k can therefore matter
later, and everything after that works on k rows an hour, however many tags there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.time import DAY_MS, HOUR_MS, window_start
from tagtide.operators.joins import join_small
from tagtide.operators.mentions import explode_hashtags, rank_within, timed_mentions, timed_records

#: Scores that differ by less may end up equal once they are rounded.
CLOSE = 1e-3
#: After so many half-lives a mention no longer shows in a rounded score.
FORGOTTEN_HALF_LIVES = 150


def hourly_weights(records: DataFrame, half_life_ms: int, from_ms: int, to_ms: int) -> DataFrame:
    """``moment_ms, hashtag, weight``: what each hour's mentions weigh at its end.

    Weights of several batches of records may be added up.
    """
    recent = records.where((F.col("timestamp") >= from_ms - FORGOTTEN_HALF_LIVES * half_life_ms) & (F.col("timestamp") < to_ms))
    moment = (window_start("timestamp", HOUR_MS) + HOUR_MS).alias("moment_ms")
    mentions = timed_mentions(recent).select(moment, "timestamp", "hashtag")
    weight = F.pow(F.lit(2.0), (F.col("timestamp") - F.col("moment_ms")) / half_life_ms)
    return mentions.groupBy("moment_ms", "hashtag").agg(F.sum(weight).alias("weight"))


def _valid_until(keys: list[str], step: str) -> Column:
    """The step of the next row of the same keys, or null."""
    return F.lead(step).over(Window.partitionBy(*keys).orderBy(step))


def fading_trends(weights: DataFrame, half_life_ms: int, from_ms: int, to_ms: int, k: int = 10) -> DataFrame:
    """``moment_ms, hashtag, score, rank``: the best k tags at each full hour, from the ``hourly_weights`` of all records.

    Sums over more than 800 half-lives don't fit into a number, so a longer period has to be ranked in parts.
    """
    if to_ms - from_ms > 800 * half_life_ms:
        raise ValueError("the period is longer than 800 half-lives")
    # The difference is taken first, between whole numbers, so no digits are lost.
    growth = F.pow(F.lit(2.0), (F.col("moment_ms") - from_ms) / half_life_ms)
    # Measured in units that shrink as fast as scores fade, sums only grow.
    summed = weights.groupBy("moment_ms", "hashtag").agg(F.sum("weight").alias("weight"))
    so_far = F.sum(F.col("weight") * growth).over(Window.partitionBy("hashtag").orderBy("moment_ms"))
    scored = summed.select("moment_ms", "hashtag", so_far.alias("sum"), (so_far / growth).alias("score"))
    last = rank_within(scored, k, ["moment_ms"], score="score").groupBy("moment_ms").agg(F.min("score").alias("last"))
    likely = join_small(scored, last, ["moment_ms"]).where(F.col("score") >= F.col("last") - CLOSE)

    until = F.coalesce(_valid_until(["hashtag"], "moment_ms"), F.lit(to_ms + HOUR_MS))
    start = F.greatest("moment_ms", F.lit(from_ms))
    spans = likely.select("hashtag", "sum", start.alias("start"), (until - HOUR_MS).alias("end")).where("start <= end")
    moments = spans.select("hashtag", "sum", F.explode(F.sequence("start", "end", F.lit(HOUR_MS))).alias("moment_ms"))
    scores = moments.select("moment_ms", "hashtag", F.round(F.col("sum") / growth, 6).alias("score"))
    return rank_within(scores.where("score > 0"), k, ["moment_ms"], score="score")


def settling_times(log: DataFrame, k: int = 10, duration_ms: int = DAY_MS) -> DataFrame:
    """How often each window's best k tags changed as records arrived hour by hour, and when last.

    ``log`` has ``arrived_at, timestamp, hashtags``.  Columns: ``window_start_ms, mentions, changes,
    settled_ms, settled_after_ms``.
    """
    step = (window_start(F.unix_millis("arrived_at"), HOUR_MS) + HOUR_MS).alias("step")
    arrivals = timed_records(log.select(step, "timestamp", "hashtags"))
    start = window_start("timestamp", duration_ms).alias("window_start_ms")
    counted = explode_hashtags(arrivals, keep=("timestamp", "step")).groupBy(start, "step", "hashtag").agg(F.count(F.lit(1)).alias("new"))
    so_far = F.sum("new").over(Window.partitionBy("window_start_ms", "hashtag").orderBy("step"))
    likely = rank_within(counted.select("window_start_ms", "step", "hashtag", so_far.alias("mentions")), k, ["window_start_ms", "step"])

    steps = likely.groupBy("window_start_ms").agg(F.sort_array(F.collect_set("step")).alias("steps"))
    until = _valid_until(["window_start_ms", "hashtag"], "step")
    spans = likely.select("window_start_ms", "hashtag", "mentions", F.col("step").alias("since"), until.alias("until"))
    during = F.filter("steps", lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    standing = spans.join(steps, "window_start_ms").select("window_start_ms", "hashtag", "mentions", F.explode(during).alias("step"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("mentions")).alias("less"), "hashtag"))), 1, k)["hashtag"]
    lists = standing.groupBy("window_start_ms", "step").agg(best.alias("list"))
    before = F.lag("list").over(Window.partitionBy("window_start_ms").orderBy("step"))
    changed = lists.select("window_start_ms", "step", before.eqNullSafe(F.col("list")).alias("same")).where("not same")
    settled = changed.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("changes"), F.max("step").alias("settled_ms"))
    totals = counted.groupBy("window_start_ms").agg(F.sum("new").alias("mentions"))
    after = (F.col("settled_ms") - F.col("window_start_ms") - duration_ms).alias("settled_after_ms")
    return totals.join(settled, "window_start_ms").select("window_start_ms", "mentions", "changes", "settled_ms", after)


def frequent_tag_sets(records: DataFrame, least_records: int = 3, least_share: float = 1 / 5000, least_size: int = 3) -> DataFrame:
    """``hashtags, size, records``: sets of tags that enough records hold in full, by FP-growth.

    Enough is ``least_records`` or ``least_share`` of the records with tags, whichever is more.
    """
    baskets = records.select(tag_set("hashtags").alias("items")).where(F.size("items") > 0)
    total = baskets.count()
    enough = max(least_records, total * least_share)
    # A little less support than needed, as FP-growth rounds the number of records up; the exact number decides.
    found = FPGrowth(minSupport=min(1.0, (enough - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    large = found.where((F.size("items") >= least_size) & (F.col("freq") >= enough))
    return large.select(F.array_sort("items").alias("hashtags"), F.size("items").cast("long").alias("size"), F.col("freq").alias("records"))
