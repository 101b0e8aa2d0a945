"""Window specifications over one instrument's series.

Every period counts rows, not calendar days.  All windows partition by the
series key, so Spark shuffles on the key once and evaluates every window
column of a ``select`` in the same sort.  A deduplicated daily series holds at
most one row per calendar day, so a partition stays small however many
instruments or fetches the input holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "symbol"
ORDER = "date"
#: About how many rows of series one task sorts: some 50 MB of bars, or 250 MB of the feature table.
TASK_ROWS = 250_000


def whole_series_partitions(rows: DataFrame, n_rows: int, key: str = KEY) -> DataFrame:
    """``rows`` (``n_rows`` at most) with every series whole in one partition, and about ``TASK_ROWS`` rows in each.

    The number of partitions follows the rows, so a task's memory does not grow with the table.  Windows over ``key`` need no
    further shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(n_rows / TASK_ROWS)), key)


def by_symbol(key: str | list[str] = KEY, order: str = ORDER) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, key=KEY, order: str = ORDER) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return by_symbol(key, order).rowsBetween(1 - n, 0)


def running(key=KEY, order: str = ORDER) -> WindowSpec:
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole_series(key=KEY, order: str = ORDER) -> WindowSpec:
    """Every row of the series, in date order (one evaluation per partition)."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def newest_first(key=KEY, order: str = ORDER) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(F.col(order).desc())


def full(agg, col, n: int, key=KEY, order: str = ORDER) -> Column:
    """``agg(col)`` over the last ``n`` rows, only where all ``n`` values are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    w = trailing(n, key, order)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))
