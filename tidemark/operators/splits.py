"""Share splits in unadjusted bars: found from the closes, and taken out of earlier prices and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.windows import by_symbol

#: New shares for one old share; the reciprocals are reverse splits.
RATIOS = (2, 3, 4, 5, 10, 20)
FACTORS = tuple(float(r) for r in RATIOS) + tuple(1.0 / r for r in RATIOS)
#: How far the fall of the close may be from the factor, as a share of it.
TOLERANCE = 0.1
#: A longer gap says nothing about a split.
MAX_GAP_DAYS = 10


def find_splits(bars: DataFrame) -> DataFrame:
    """Bars with ``split_factor``: the factor by which the close fell overnight if it is a split's, else 1."""
    before = F.lag("close").over(by_symbol())
    near = F.datediff("date", F.lag("date").over(by_symbol())) <= MAX_GAP_DAYS
    fall = bars.withColumn("_fall", F.when(near & (before > 0) & (F.col("close") > 0), before / F.col("close")))
    factors = [F.when(F.abs(F.col("_fall") / f - 1) <= TOLERANCE, F.lit(f)) for f in FACTORS]
    return fall.withColumn("split_factor", F.coalesce(*factors, F.lit(1.0))).drop("_fall")


def adjust_splits(marked: DataFrame) -> DataFrame:
    """Restate bars marked by :func:`find_splits` in the shares of each symbol's last bar.

    Prices are divided, and volumes multiplied, by the product of all later factors.  The product runs from the newest
    bar back, so each row costs one multiplication.
    """
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    restated = marked.withColumn("_shares", F.coalesce(F.product("split_factor").over(later), F.lit(1.0)))
    return restated.select(
        "symbol",
        "date",
        "split_factor",
        *[(F.col(c) / F.col("_shares")).alias(f"adj_{c}") for c in ("open", "high", "low", "close")],
        (F.col("volume") * F.col("_shares")).alias("adj_volume"),
    )
