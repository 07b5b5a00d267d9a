"""Joins against small dimension-like tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which the small side of a join is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` when it has at most ``max_rows`` rows.

    Used where the join keys have few distinct values (topic partitions,
    sinks), so a shuffle join would send every row of a key to one task.
    The row count is measured first; past the bound the join falls back to
    a regular shuffle join, which adaptive execution can still split when a
    key is skewed.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, list(on), how)
