"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tagtide.queries import analytics
from tests.conftest import duckdb_views, tables_dir

TIMED_MENTIONS = """
  SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, hashtag
  FROM (SELECT timestamp AS ts, unnest(hashtags) AS hashtag
        FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_distinct_estimate_within_five_percent(spark, folder):
    con = duckdb_views(folder)
    exact = dict(
        con.execute(
            "SELECT DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS day,"
            " count(DISTINCT h) FROM (SELECT timestamp, unnest(hashtags) AS h FROM archive_records"
            " WHERE timestamp BETWEEN 0 AND 253402300799999) GROUP BY 1"
        ).fetchall()
    )
    days = {r[0] for r in con.execute(
        "SELECT DISTINCT DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER)"
        " FROM archive_records WHERE timestamp BETWEEN 0 AND 253402300799999").fetchall()}
    got = {r["day"]: r["distinct_estimate"] for r in analytics.approx_distinct_hashtags_per_day(spark, folder).collect()}
    assert set(got) == days
    for day, est in got.items():
        true = exact.get(day, 0)
        assert abs(est - true) <= 0.05 * true, (day, est, true)


def test_heavy_hitters_bounds(spark, folder):
    con = duckdb_views(folder)
    counts = dict(con.execute(
        "SELECT h, count(*) FROM (SELECT unnest(hashtags) AS h FROM archive_records) WHERE h IS NOT NULL GROUP BY h"
    ).fetchall())
    total = sum(counts.values())
    got = {r["hashtag"]: r["mentions_estimate"] for r in analytics.approx_heavy_hitters(spark, folder).collect()}
    must = {t for t, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    for tag, est in got.items():
        assert counts[tag] >= 0.9 * 0.01 * total
        assert abs(est - counts[tag]) <= 0.02 * counts[tag]


def _exact_quantile(values: list[int], q: float) -> int:
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


def test_mention_quantiles_rank_error(spark, folder):
    con = duckdb_views(folder)
    per_day: dict = {}
    for day, _tag, n in con.execute(f"SELECT day, hashtag, count(*) FROM ({TIMED_MENTIONS}) GROUP BY 1, 2").fetchall():
        per_day.setdefault(day, []).append(n)
    rows = analytics.approx_mention_quantiles(spark, folder).collect()
    assert {r["day"] for r in rows} == set(per_day)
    for r in rows:
        values = sorted(per_day[r["day"]])
        n = len(values)
        assert r["tags"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            exact_rank = values.index(_exact_quantile(values, q))
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            # Some position holding the reported value lies within 1% of n of the exact rank.
            assert min(abs(p - exact_rank) for p in (lo, hi, min(max(exact_rank, lo), hi))) <= 0.01 * n + 1


def test_case_folding_matches_python(spark):
    import unicodedata

    from tagtide.functions.tags import fold_tag

    # Made-up spellings: composed and decomposed accents, and case variants.
    tags = ["Café", "café", "CAFÉ", "straße", "İstanbul", None]
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    got = [r[0] for r in df.select(fold_tag("t")).collect()]
    want = [None if t is None else unicodedata.normalize("NFC", t).lower() for t in tags]
    assert got == want
    assert len(Counter(got[:3])) == 1
