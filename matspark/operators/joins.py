"""Join helpers: broadcasting only sides whose size has been checked."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup table that jobs broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def broadcast_lookup(df: DataFrame, name: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` after checking that it has at most ``max_rows`` rows.

    Larger tables are returned as they are, so the planner falls back to a
    shuffled join instead of shipping an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        return df
    return F.broadcast(df)


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small result, failing if it is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


#: Property and composition rows that one task joins or pivots.
TASK_ROWS = 200_000


def spread_by_id(*tables: DataFrame, task_rows: int = TASK_ROWS, rows: int | None = None) -> tuple[DataFrame, ...]:
    """``tables`` dealt by id to equally many partitions, so that joining and
    grouping them by id moves no row again.

    The number of partitions follows the number of rows. A task's share of the
    wide table therefore stays the same however many materials there are; sizes in
    bytes say little about it, as sparse rows compress far better than wide ones.
    ``rows`` is their number, where it is known.
    """
    parts = max(1, math.ceil((sum(t.count() for t in tables) if rows is None else rows) / task_rows))
    return tuple(t.repartition(parts, "id") for t in tables)
