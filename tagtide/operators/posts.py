"""Producer-side operators: landed feed lines to posts, records and messages.

A feed line is classified once (``line_kind``) and parsed once
(``post_fields``); every later step is a projection or filter, so the whole
producer is one narrow stage with no shuffle.  The same functions serve the
batch job and the streaming producer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.json import (
    has_key,
    integer_text_to_long,
    line_kind,
    post_fields,
    tag_texts,
    top_level_keys,
)
from tagtide.functions.tags import size_or_zero
from tagtide.functions.time import archive_dt, utc_date

# Unsigned 32-bit range of the hash used for repeatable sampling.
HASH_SPACE = 4_294_967_296


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``keys`` (top-level keys or null), ``kind`` and the parsed ``f`` struct."""
    keys = top_level_keys("value")
    return lines.withColumn("keys", keys).withColumn("kind", line_kind("value", F.col("keys"))).withColumn(
        "f", F.when(F.col("keys").isNotNull(), post_fields("value"))
    )


def tag_list_of(f: Column) -> Column:
    return tag_texts(f.getField("entities").getField("hashtags"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per line: kind, and for posts the fields the jobs use."""
    c = classify_lines(lines)
    is_post = F.col("kind") == "post"
    f = F.col("f")
    return c.select(
        "file_name",
        "landed_at",
        "kind",
        F.when(is_post, f.getField("id")).alias("id"),
        F.when(is_post, f.getField("lang")).alias("lang"),
        F.when(is_post, f.getField("text")).alias("text"),
        F.when(is_post, f.getField("timestamp_ms")).alias("timestamp_ms"),
        F.when(is_post, tag_list_of(f)).alias("hashtags"),
    )


def quarantine_reason(kind: Column, f: Column) -> Column:
    """Why the producer cannot use a line, or null when it can."""
    tag_list_ok = f.getField("entities").getField("hashtags").isNotNull()
    return (
        F.when(kind.isin("blank", "malformed", "notice"), kind)
        .when((kind == "post") & ~tag_list_ok, F.lit("no_tag_list"))
    )


def split_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, quarantined)``: the same classification feeds both sides.

    Quarantined rows keep ``file_name, landed_at, value`` and gain ``reason``.
    """
    c = classify_lines(lines).withColumn("reason", quarantine_reason(F.col("kind"), F.col("f")))
    quarantined = c.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "value", "reason")
    usable = c.where(F.col("reason").isNull())
    return usable, quarantined


def quarantine_feed_lines(lines: DataFrame) -> DataFrame:
    return split_feed_lines(lines)[1]


def posts_only(classified: DataFrame) -> DataFrame:
    """Lines that are posts: JSON objects with a text key and no delete key."""
    return classified.where(F.col("kind") == "post")


def sample_by_id(posts: DataFrame, fraction: float, key: str = "id") -> DataFrame:
    """Repeatable sample: keep a post when the first 32 bits of md5(id) fall below the fraction.

    Whether a post is kept depends on its id only, and a smaller fraction's
    sample is contained in a larger one's.
    """
    if fraction >= 1.0:
        return posts
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long")
    # h < 2^32 is exact as a double, so the comparison is exact for any fraction.
    return posts.where(F.col(key).isNotNull() & (h.cast("double") < F.lit(float(fraction) * HASH_SPACE)))


def sample_posts(lines: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Sampled posts: ``id, lang, text``."""
    posts = posts_only(classify_lines(lines)).select(
        F.col("f.id").alias("id"), F.col("f.lang").alias("lang"), F.col("f.text").alias("text")
    )
    return sample_by_id(posts, fraction)


def drop_deletes(classified: DataFrame) -> DataFrame:
    """JSON objects without a top-level ``delete`` key (a null value still counts as a delete)."""
    return classified.where(F.col("keys").isNotNull() & ~has_key(F.col("keys"), "delete"))


def filter_language(classified: DataFrame, language: str = "en") -> DataFrame:
    """Lines whose ``lang`` equals ``language`` exactly (case-sensitive; missing fails)."""
    return classified.where(F.col("f").getField("lang") == F.lit(language))


def extract_hashtags(classified: DataFrame) -> DataFrame:
    """Adds ``hashtags``: the ``text`` of each ``entities.hashtags`` entry, in order, nulls kept."""
    return classified.withColumn("hashtags", tag_list_of(F.col("f")))


def require_hashtags(df: DataFrame) -> DataFrame:
    """Lines whose ``entities.hashtags`` is an array with at least one entry."""
    return df.where(F.size(F.col("f").getField("entities").getField("hashtags")) > 0)


def to_records(df: DataFrame) -> DataFrame:
    """The two-field wire record: ``timestamp`` (text, null when missing) and ``hashtags``."""
    return df.select(F.col("f").getField("timestamp_ms").alias("timestamp"), "hashtags")


def post_text(classified: DataFrame) -> DataFrame:
    """``id, text`` of posts, for the producer's log."""
    return posts_only(classified).select(F.col("f.id").alias("id"), F.col("f.text").alias("text"))


def producer_selection(classified: DataFrame, language: str = "en") -> DataFrame:
    """Lines the producer publishes: JSON objects, not deletes, in ``language``, with tags.

    Output ``timestamp`` (text, as sent on the wire) and ``hashtags``.  Tags
    come from the entity list only, never from the post text.
    """
    return to_records(extract_hashtags(require_hashtags(filter_language(drop_deletes(classified), language))))


def post_text_log(classified: DataFrame, language: str = "en") -> DataFrame:
    """``id, text`` of every post in ``language`` that is not a delete, tagged or not."""
    return post_text(filter_language(classified, language))


def feed_messages(lines: DataFrame, language: str = "en") -> DataFrame:
    """Wire records ``timestamp string, hashtags`` for every publishable line."""
    return producer_selection(classify_lines(lines), language)


def records_from_wire(messages: DataFrame) -> DataFrame:
    """Typed archive records from wire fields: ``timestamp long, hashtags, dt``."""
    ts = integer_text_to_long(F.col("timestamp"))
    return messages.select(ts.alias("timestamp"), "hashtags").withColumn("dt", archive_dt("timestamp"))


def feed_to_archive_records(lines: DataFrame, language: str = "en") -> DataFrame:
    """What the archive holds once producer and consumer have handled these lines."""
    return records_from_wire(feed_messages(lines, language))


def dedupe_posts(lines: DataFrame) -> DataFrame:
    """One row per post id, taken from its earliest landed line (ties: smallest line text).

    A hash aggregate by id: copies of a post are few, so no group is large.
    """
    c = posts_only(classify_lines(lines)).where(F.col("f.id").isNotNull())
    f = F.col("f")
    fields = F.struct(
        f.getField("lang").alias("lang"),
        f.getField("text").alias("text"),
        f.getField("timestamp_ms").alias("timestamp_ms"),
        tag_list_of(f).alias("hashtags"),
    )
    grouped = c.groupBy(F.col("f.id").alias("id")).agg(
        F.min_by(fields, F.struct("landed_at", "value")).alias("p"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select("id", "p.lang", "p.text", "p.timestamp_ms", "p.hashtags", "first_landed_at", "copies")


def feed_daily_profile(lines: DataFrame, language: str = "en") -> DataFrame:
    """Per landing day: lines by kind, posts in ``language``, tagged ones and distinct ids."""
    c = classify_lines(lines)
    kind = F.col("kind")
    f = F.col("f")
    is_post = kind == "post"
    is_lang = is_post & (f.getField("lang") == F.lit(language))
    tagged = is_lang & (size_or_zero(f.getField("entities").getField("hashtags")) > 0)

    def n(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, F.lit(1))).alias(name)

    day = utc_date(F.unix_millis("landed_at")).alias("day")
    return c.groupBy(day).agg(
        F.count(F.lit(1)).alias("lines"),
        n(kind == "blank", "blank"),
        n(kind == "malformed", "malformed"),
        n(kind == "delete", "deletes"),
        n(kind == "notice", "notices"),
        n(is_post, "posts"),
        n(is_lang, "en_posts"),
        n(tagged, "tagged_en_posts"),
        F.countDistinct(F.when(is_post, f.getField("id"))).alias("distinct_post_ids"),
    )
