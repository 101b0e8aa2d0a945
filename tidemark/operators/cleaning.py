"""Missing and extreme values, filled per series.

Forward fill is a running ``last(ignorenulls)``; backward fill after it only
touches leading nulls, so it is the series' first non-null value (a
whole-series frame, evaluated once per partition).  Never use a
``rowsBetween(0, unboundedFollowing)`` frame: Spark re-scans it per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div, is_infinite
from tidemark.functions.windows import by_symbol, running, whole_series

KEY_COLS = ("symbol", "date")
CLIP_BOUND = 1e10


def forward_filled(c: str, key="symbol") -> Column:
    return F.last(c, ignorenulls=True).over(running(key))


def backward_filled(c: str, key="symbol") -> Column:
    """Forward fill, then the series' first known value for leading nulls."""
    return F.coalesce(forward_filled(c, key), F.first(c, ignorenulls=True).over(whole_series(key)))


def gap_filled(c: str, zero, key="symbol") -> Column:
    """Forward, then backward, then ``zero`` for a column with no value in the series."""
    return F.coalesce(backward_filled(c, key), zero)


def _zero_like(df: DataFrame, c: str) -> Column:
    return F.lit(0).cast(df.schema[c].dataType)


def forward_fill(df: DataFrame, columns: Sequence[str], key="symbol") -> DataFrame:
    filled = {c: forward_filled(c, key).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def backward_fill(df: DataFrame, columns: Sequence[str], key="symbol") -> DataFrame:
    filled = {c: backward_filled(c, key).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def fill_gaps(df: DataFrame, columns: Sequence[str], key="symbol") -> DataFrame:
    """Fill forward, then backward, then with zero (typed like the column)."""
    filled = {c: gap_filled(c, _zero_like(df, c), key).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def mean_fill(df: DataFrame, columns: Sequence[str], key="symbol") -> DataFrame:
    """Replace nulls with the mean of the whole series (uses future rows)."""
    w = whole_series(key)
    filled = {c: F.coalesce(F.col(c), F.avg(c).over(w)).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def null_infinite(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_infinite(c), c)


def train_flag(fraction: float = 0.7, key="symbol") -> Column:
    """True on the first ``floor(fraction * n)`` rows of each series (double arithmetic)."""
    n = F.count(F.lit(1)).over(whole_series(key))
    return F.row_number().over(by_symbol(key)) <= F.floor(n.cast("double") * F.lit(float(fraction)))


def volume_change(volume: str = "volume") -> Column:
    """Percent change of volume with infinities turned into nulls."""
    prev = F.lag(volume, 1).over(by_symbol())
    return null_infinite(F.lit(100.0) * (div(F.col(volume), prev) - F.lit(1.0)))


def median_impute(df: DataFrame, value: str, train: str = "_train", key="symbol") -> DataFrame:
    """Add ``median`` (exact, over training rows) and ``{value}_imputed``.

    The median is a per-series aggregate over an unordered window, so no
    join is needed; a series is bounded by the calendar, so its values fit a
    task.
    """
    m = F.median(F.when(F.col(train), F.col(value))).over(Window.partitionBy(key))
    return df.withColumn("median", m).withColumn(f"{value}_imputed", F.coalesce(F.col(value), F.col("median")))


def clip_extremes(df: DataFrame, value: str, train: str = "_train", bound: float = CLIP_BOUND, key="symbol") -> DataFrame:
    """Clip ``value`` to +-``bound`` on every row of a series whose training range exceeds it."""
    w = Window.partitionBy(key)
    t = F.when(F.col(train), F.col(value))
    clipped = (F.min(t).over(w) < -bound) | (F.max(t).over(w) > bound)
    limited = F.least(F.greatest(F.col(value), F.lit(-bound)), F.lit(bound))
    return df.withColumn("clipped", F.coalesce(clipped, F.lit(False))).withColumn(
        "value", F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(F.col("clipped"), limited).otherwise(F.col(value))
    )
