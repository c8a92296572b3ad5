"""Size checks before a broadcast.

A side is broadcast only when its row count is known to be small; otherwise
the join is left to the planner (shuffle join, with adaptive execution and
its skew handling).  The check runs a count, which is cheap on the small
lookup tables (models, quotas, runs) this is used for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
"""Largest lookup table broadcast to every executor."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, cache: bool = True) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    With ``cache`` the checked side is kept in memory, so the count that
    proves its size is not computed a second time by the join.
    """
    if cache:
        df = df.cache()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def require_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect ``df`` to the driver, refusing when it holds more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session can run at once.

    A table stored as a single large file (one row group) scans as one task;
    a round-robin repartition puts the per-row work on every core.  Scans that
    already have enough partitions are returned unchanged, so large tables pay
    no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
