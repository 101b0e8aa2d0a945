"""Arithmetic with the IEEE behaviour the feature formulas rely on.

Spark's ANSI mode raises on a zero divisor.  Market formulas instead need a
zero divisor to give plus or minus infinity (a non-zero numerator) or null
(0/0), because later steps treat infinity and missing values differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(num, den) -> Column:
    """``num / den`` as a double; ``x/0`` is +-infinity and ``0/0`` is null."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.when(
        den == 0,
        F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF)),
    ).otherwise(F.try_divide(num, den))


def pct_change_from(current, previous) -> Column:
    """Percent change ``100 * (current / previous - 1)`` with :func:`div` semantics."""
    return F.lit(100.0) * (div(current, previous) - F.lit(1.0))


def is_infinite(c) -> Column:
    c = _col(c)
    return (c == F.lit(INF)) | (c == F.lit(-INF))


def finite_or_null(c) -> Column:
    """The value unless it is infinite or NaN, else null."""
    c = _col(c)
    return F.when(~is_infinite(c) & ~F.isnan(c), c)
