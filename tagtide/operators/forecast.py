"""Next-day mention forecasts for the leading tags.

Each tag's gap-free daily series is reduced with Spark's regression
aggregates (``regr_slope``, ``regr_intercept``) over the last ``window``
days, so a forecast is one grouped aggregation, not a model per tag on the
driver.  The forecast is the least-squares trend line extended one day,
floored at zero; the last day's count and the trailing weekly mean are
reported beside it for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.analytics import hashtag_daily_timeseries


def forecast_next_day(
    records: DataFrame, first_day: str, last_day: str, n: int = 100, window: int = 14
) -> DataFrame:
    """``hashtag, forecast_day, forecast, last_day_mentions, mean_7d, slope_per_day``.

    The series covers ``first_day``..``last_day`` for the ``n`` most mentioned
    tags; the fit uses its last ``window`` days and predicts the day after.
    """
    series = hashtag_daily_timeseries(records, first_day, last_day, n)
    last = F.to_date(F.lit(last_day))
    idx = F.datediff(F.col("day"), last)  # 0 on the last day, negative before it
    recent = series.withColumn("x", idx.cast("double")).where(F.col("x") > -window)
    fit = recent.groupBy("hashtag").agg(
        F.regr_slope(F.col("mentions").cast("double"), F.col("x")).alias("slope"),
        F.regr_intercept(F.col("mentions").cast("double"), F.col("x")).alias("intercept"),
        F.avg(F.when(F.col("x") > -7, F.col("mentions"))).alias("mean_7d"),
        F.max(F.when(F.col("x") == 0, F.col("mentions"))).alias("last_day_mentions"),
    )
    return fit.select(
        "hashtag",
        F.date_add(last, 1).alias("forecast_day"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope")).alias("forecast"),
        F.col("last_day_mentions").cast("long").alias("last_day_mentions"),
        "mean_7d",
        F.col("slope").alias("slope_per_day"),
    )
