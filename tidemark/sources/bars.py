"""Current bars from repeated fetches.

Every fetch re-delivers history, so a ``(symbol, date)`` arrives many times
and later fetches may revise it.  The current bar of a key is the row with
the greatest ``fetched_at``; rows equal in ``(symbol, date, fetched_at)`` are
copies, so the choice is deterministic.

The reduction is a hash aggregate on ``(symbol, date)`` with one ``max_by``
per column.  Each buffer is fixed-width, so Spark combines map-side before
the shuffle, and hashing on both keys spreads a heavily re-fetched symbol
over all reducers instead of sending its fetches to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "volume")


def dedupe_fetches(
    fetches: DataFrame,
    keys: tuple[str, ...] = ("symbol", "date"),
    values: tuple[str, ...] = BAR_VALUES,
    newest: str = "fetched_at",
) -> DataFrame:
    """One row per key holding the newest fetch's values and ``n_fetches``.

    Nulls are values: a newer fetch with a null field yields null.
    """
    aggs = [F.max_by(v, newest).alias(v) for v in values]
    aggs += [F.max(newest).alias(newest), F.count(F.lit(1)).alias("n_fetches")]
    return fetches.groupBy(*keys).agg(*aggs).select(*keys, *values, newest, "n_fetches")


def current_bars(fetches: DataFrame, keep_null_close: bool = False) -> DataFrame:
    """Deduplicated bars ``symbol, date, open, high, low, close, volume, fetched_at``.

    By default a key whose newest fetch has no close is dropped, since every
    price feature needs it; history views keep such rows.
    """
    bars = dedupe_fetches(fetches).drop("n_fetches")
    if not keep_null_close:
        bars = bars.where(F.col("close").isNotNull())
    return bars


def bar_revisions(fetches: DataFrame) -> DataFrame:
    """Every delivery of a bar that differs from the delivery before it, with old and new values.

    Nulls are values.  The window partitions by symbol and date, so a heavily
    fetched symbol spreads over all tasks.
    """
    order = Window.partitionBy("symbol", "date").orderBy("fetched_at")
    deliveries = fetches.dropDuplicates(["symbol", "date", "fetched_at"])
    paired = deliveries.select("*", F.lag(F.struct("fetched_at", *BAR_VALUES)).over(order).alias("old"))
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in BAR_VALUES]
    changed = paired.where(F.col("old").isNotNull()).withColumn("changed", F.array_compact(F.array(*names)))
    return changed.where(F.size("changed") > 0).select(
        "symbol",
        "date",
        "fetched_at",
        F.col("old.fetched_at").alias("previous_fetched_at"),
        "changed",
        F.col("old.close").alias("old_close"),
        F.col("close").alias("new_close"),
        F.col("old.volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
    )


def reconcile_bars(fetched: DataFrame, decoded: DataFrame) -> DataFrame:
    """Compare two sources of daily bars, each with one row per symbol and date.

    ``status`` is ``only_fetched``, ``only_payload``, ``equal`` or
    ``differs``; ``differing`` names the columns that disagree.
    """
    left = fetched.select("symbol", "date", F.struct(*BAR_VALUES).alias("f"))
    right = decoded.select("symbol", "date", F.struct(*BAR_VALUES).alias("p"))
    names = [F.when(~F.col(f"f.{c}").eqNullSafe(F.col(f"p.{c}")), F.lit(c)) for c in BAR_VALUES]
    both = F.col("f").isNotNull() & F.col("p").isNotNull()
    joined = left.join(right, ["symbol", "date"], "full").withColumn("differing", F.when(both, F.array_compact(F.array(*names))))
    status = (
        F.when(F.col("p").isNull(), F.lit("only_fetched"))
        .when(F.col("f").isNull(), F.lit("only_payload"))
        .when(F.size("differing") == 0, F.lit("equal"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "symbol", "date", status.alias("status"), "differing",
        F.col("f.close").alias("fetched_close"), F.col("p.close").alias("payload_close"),
    )


# Reference SQL (DuckDB) for the current bars, shared by the query oracles:
# ``current_bars`` keeps null closes, ``b`` drops them.
CURRENT_BARS_SQL = """
current_bars AS (
  SELECT symbol, date, open, high, low, close, volume, fetched_at
  FROM bar_fetches
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
),
b AS (SELECT * FROM current_bars WHERE close IS NOT NULL)"""


def with_bars(select: str, *ctes: str) -> str:
    """A query over ``b`` / ``current_bars`` (and further ``ctes``) with their definitions."""
    parts = [CURRENT_BARS_SQL.strip(), *[c.strip() for c in ctes]]
    return "WITH " + ",\n".join(parts) + "\n" + select.strip()
