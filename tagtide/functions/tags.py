"""Hashtag column helpers: mentions, per-record tag sets, pairs and folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions import ship_by_value


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_of(hashtags: str | Column) -> Column:
    """The non-null elements of a tag list, order and repeats kept."""
    return F.filter(_col(hashtags), lambda t: t.isNotNull())


def size_or_zero(arr: str | Column) -> Column:
    """Array length, 0 for a null array, whatever the session's legacy ``size(null)`` setting."""
    arr = _col(arr)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def mention_count(hashtags: str | Column) -> Column:
    """Number of non-null elements; 0 for a null list."""
    return size_or_zero(mentions_of(hashtags)).cast("long")


def tag_set(hashtags: str | Column) -> Column:
    """Distinct non-null elements of one record, sorted by code point."""
    return F.array_sort(F.array_distinct(mentions_of(hashtags)))


def explode_pairs(df: DataFrame, hashtags: str = "hashtags", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row ``tag_a, tag_b`` (``tag_a < tag_b``) per unordered pair of distinct tags in each record.

    Two generators over the record's distinct tag set: each tag, then every
    larger tag of the same set.  A record holds a few dozen tags at most, so
    its pairs are bounded; no join or cross product is involved.
    """
    s = df.select(*keep, tag_set(hashtags).alias("_set"))
    firsts = s.select(*keep, "_set", F.explode("_set").alias("tag_a"))
    return firsts.select(*keep, "tag_a", F.explode(F.filter("_set", lambda t: t > F.col("tag_a"))).alias("tag_b"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).lower()


@F.pandas_udf(T.StringType())
def _fold_udf(tags: pd.Series) -> pd.Series:
    return tags.map(_fold, na_action="ignore")


def fold_tag(tag: str | Column) -> Column:
    """Case- and composition-insensitive form: NFC, then full lower-casing.

    Spark has no Unicode normalisation function, so tags go through a
    vectorised pandas UDF (Arrow batches).  Apply it after aggregating by exact
    tag, so it runs once per distinct tag and group rather than per mention.
    """
    return _fold_udf(_col(tag))


ship_by_value(__name__)
