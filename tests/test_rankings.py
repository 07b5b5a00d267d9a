"""Fading and settling rankings, tag sets and day summaries against plain recounts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagtide.operators import rankings
from tagtide.functions.time import HOUR_MS
from tagtide.plans import summaries
from tagtide.queries import audiences
from tagtide.queries.graphs import frequent_hashtag_sets
from tagtide.queries.trends import HALF_LIFE_MS, TRENDING_HOURS_MS, trending_now
from tagtide.session import scratch_path
from tagtide.sources.tables import read_archive_records, read_arrival_log
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duckdb_views, tables_dir

RECORDS_DDL = "timestamp bigint, hashtags array<string>"


def test_weights_of_batches_add_up(spark):
    folder = tables_dir("sf0.001")
    records = read_archive_records(spark, folder)
    halves = [records.where(F.pmod(F.xxhash64("timestamp"), F.lit(2)) == half) for half in (0, 1)]
    kept = [rankings.hourly_weights(half, HALF_LIFE_MS, *TRENDING_HOURS_MS) for half in halves]
    timeless = records.where("timestamp is null")
    assert rankings.hourly_weights(timeless, HALF_LIFE_MS, *TRENDING_HOURS_MS).count() == 0
    ranked = rankings.fading_trends(kept[0].unionByName(kept[1]), HALF_LIFE_MS, *TRENDING_HOURS_MS)
    assert_same_rows(spark_rows(ranked), spark_rows(trending_now(spark, folder)))


def test_a_tag_that_is_no_longer_used_fades_but_stays_ranked(spark):
    records = spark.createDataFrame([(0, ["a"] * 8), (HOUR_MS, ["b"]), (None, ["b"] * 99)], RECORDS_DDL)
    weights = rankings.hourly_weights(records, HOUR_MS, HOUR_MS, 5 * HOUR_MS)
    found = rankings.fading_trends(weights, HOUR_MS, HOUR_MS, 5 * HOUR_MS, k=1).collect()
    assert [(r["moment_ms"] // HOUR_MS, r["hashtag"], r["score"]) for r in sorted(found)] == [(i, "a", 8 / 2**i) for i in range(1, 6)]
    with pytest.raises(ValueError):
        rankings.fading_trends(weights, HOUR_MS, 0, 801 * HOUR_MS)


def test_tag_sets_equal_brute_force(spark):
    folder = tables_dir("sf0.001")
    baskets = [set(r["hashtags"] or []) - {None} for r in read_arrival_log(spark, folder).select("hashtags").collect()]
    baskets = [basket for basket in baskets if basket]
    enough = max(3, len(baskets) / 5000)
    counts: dict[tuple, int] = defaultdict(int)
    level = {(): len(baskets)}
    for size in range(1, 31):
        found: dict[tuple, int] = defaultdict(int)
        for basket in baskets:
            for tags in combinations(sorted(basket), size) if size < 4 else ():
                found[tags] += 1
            if size >= 4:
                for start in level:
                    if basket.issuperset(start):
                        for tag in basket:
                            if tag > start[-1]:
                                found[(*start, tag)] += 1
        level = {tags: n for tags, n in found.items() if n >= enough}
        if size >= 3:
            counts |= level
        if not level:
            break
    got = {tuple(r["hashtags"]): (r["size"], r["records"]) for r in frequent_hashtag_sets(spark, folder).collect()}
    assert got == {tags: (len(tags), n) for tags, n in counts.items()} and got
    none = spark.createDataFrame([(1, []), (2, None), (3, [None])], RECORDS_DDL)
    assert rankings.frequent_tag_sets(none).count() == 0


POSTS_SQL = """
WITH p AS (
  SELECT try_cast(value ->> '$.id' AS BIGINT) AS id, value ->> '$.lang' AS lang, value ->> '$.timestamp_ms' AS t,
         CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN CAST(value ->> '$.user.id' AS BIGINT) END AS author,
         list_transform(json_extract(value, '$.entities.hashtags[*]'), lambda x: x ->> '$.text') AS tags, landed_at, value
  FROM feed_lines WHERE json_valid(value) AND json_exists(CASE WHEN json_valid(value) THEN value END, '$.text')
   AND NOT json_exists(CASE WHEN json_valid(value) THEN value END, '$.delete')
), chosen AS (
  SELECT * FROM p WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, value) = 1
)
SELECT id, author, CAST(make_timestamp(try_cast(trim(t) AS BIGINT) * 1000) AS DATE) AS day, unnest(tags) AS tag
FROM chosen WHERE lang = 'en' AND try_cast(trim(t) AS BIGINT) IS NOT NULL
"""


@pytest.fixture(scope="module")
def mentions():
    """``id, author, day, tag`` of every mention in the service period."""
    rows = duckdb_views(tables_dir("sf0.1")).execute(POSTS_SQL).fetchall()
    return [row for row in rows if row[3] is not None and dt.date(2024, 1, 1) <= row[2] <= dt.date(2024, 1, 30)]


def test_reach_of_any_range_is_within_its_error(spark, mentions):
    found = defaultdict(dict)
    for row in audiences.trend_reach_any_range(spark, tables_dir("sf0.1")).collect():
        found[row["first_day"], row["days"]][row["hashtag"]] = (row["mentions_estimate"], row["authors_estimate"])
    assert len(found) == 30 + 24 + 1
    for (first, days), tags in found.items():
        counts, authors = defaultdict(int), defaultdict(set)
        for _, author, day, tag in mentions:
            if first <= day < first + dt.timedelta(days):
                counts[tag] += 1
                authors[tag] |= {author} - {None}
        total = sum(counts.values())
        assert {tag for tag, n in counts.items() if n >= 0.01 * total} <= set(tags)
        for tag, (n, people) in tags.items():
            assert counts[tag] >= 0.009 * total
            assert abs(n - counts[tag]) <= 0.02 * counts[tag]
            assert abs(people - len(authors[tag])) <= 0.05 * len(authors[tag])


def test_shared_audiences_are_within_their_error(spark, mentions):
    posts = defaultdict(set)
    for post, _, _, tag in mentions:
        posts[tag].add(post)
    leading = sorted(posts, key=lambda tag: (-len(posts[tag]), tag.encode()))[:50]
    authors = defaultdict(set)
    for _, author, day, tag in mentions:
        if author is not None:
            for back in range(7):
                authors[day - dt.timedelta(back), tag].add(author)
    expected = {}
    for first in (dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(24)):
        for a, b in combinations(sorted(leading, key=str.encode), 2):
            if authors[first, a] and authors[first, b]:
                expected[first, a, b] = (authors[first, a], authors[first, b])
    found = {tuple(row)[:3]: tuple(row)[3:] for row in audiences.shared_audiences(spark, tables_dir("sf0.1")).collect()}
    assert set(found) == set(expected)
    for key, (a, b) in expected.items():
        assert abs(found[key][0] - len(a)) <= 0.05 * len(a) and abs(found[key][1] - len(b)) <= 0.05 * len(b)
        assert abs(found[key][2] - len(a & b)) <= 0.05 * len(a | b)


def test_summarising_a_day_again_replaces_it(spark):
    root, day = scratch_path(spark, "summaries"), 1_704_067_200_000
    posts = spark.createDataFrame([(day, 1, ["a", "a", None]), (day, None, ["b"]), (None, 2, ["a"])], "timestamp bigint, author bigint, hashtags array<string>")
    for _ in range(2):
        summaries.summarise_days(spark, posts, root)
    found = summaries.leading_tags(spark, root, dt.date(2024, 1, 1), dt.date(2024, 1, 2), [1, 2, 9]).collect()
    assert {(r["first_day"].day, r["days"], r["hashtag"], r["mentions_estimate"], r["authors_estimate"]) for r in found} == {
        (1, n, tag, count, people) for n in (1, 2) for tag, count, people in (("a", 2.0, 1.0), ("b", 1.0, 0.0))
    }
