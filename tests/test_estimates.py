"""Forecasts and sampled estimates: brute-force fits, held-out accuracy and sampling laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.functions.time import DAY_MS
from tagtide.operators.analytics import hashtag_daily_timeseries
from tagtide.operators.forecast import forecast_next_day
from tagtide.operators.mentions import windowed_counts
from tagtide.operators.posts import feed_to_archive_records
from tagtide.operators.sampling import sampled_daily_trends
from tagtide.sources.tables import read_archive_records, read_feed_lines
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def archive(spark):
    return read_archive_records(spark, tables_dir("sf0.01"))


def test_forecast_is_the_least_squares_line(spark, archive):
    got = {r["hashtag"]: r for r in forecast_next_day(archive, "2024-01-01", "2024-01-30", n=20, window=14).collect()}
    series = {}
    for r in hashtag_daily_timeseries(archive, "2024-01-01", "2024-01-30", n=20).collect():
        series.setdefault(r["hashtag"], {})[r["day"].isoformat()] = r["mentions"]
    assert set(got) == set(series)
    for tag, days in series.items():
        ys = np.array([days[d] for d in sorted(days)][-14:], dtype=float)
        xs = np.arange(-13, 1, dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        assert got[tag]["forecast"] == pytest.approx(max(0.0, intercept + slope), rel=1e-6, abs=1e-6)
        assert got[tag]["last_day_mentions"] == days["2024-01-30"]


def test_forecast_beats_nothing_on_a_held_out_day(spark, archive):
    pred = {r["hashtag"]: r["forecast"] for r in forecast_next_day(archive, "2024-01-01", "2024-01-29", n=10).collect()}
    actual = {
        r["hashtag"]: r["mentions"]
        for r in hashtag_daily_timeseries(archive, "2024-01-30", "2024-01-30", n=10**6).collect()
        if r["hashtag"] in pred
    }
    total_actual = sum(actual.values())
    error = sum(abs(pred[t] - actual.get(t, 0)) for t in pred)
    assert error < 0.5 * total_actual  # within half of the day's volume for the leading tags


def test_full_sample_estimates_equal_exact_counts(spark):
    lines = read_feed_lines(spark, tables_dir("sf0.01"))
    est = sampled_daily_trends(lines, 1.0, k=10).select("window_start_ms", "hashtag", "estimated_mentions")
    exact = windowed_counts(feed_to_archive_records(lines), DAY_MS)
    joined = est.join(exact, ["window_start_ms", "hashtag"])
    assert joined.where(F.col("estimated_mentions") != F.col("mentions")).count() == 0
    assert joined.count() == est.count() > 0


def test_smaller_samples_are_nested(spark):
    from tagtide.operators.posts import sample_posts

    lines = read_feed_lines(spark, tables_dir("sf0.01"))
    small = sample_posts(lines, 0.1).select("id")
    large = sample_posts(lines, 0.5).select("id")
    assert small.count() > 0
    assert small.join(large, "id", "left_anti").count() == 0
