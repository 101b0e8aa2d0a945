"""Aligning instruments with the market indicator panel.

The panel holds one row per date, so it is bounded by the calendar (about
250 rows a year) whatever the number of instruments: it is the one table
windowed without a key and the one side broadcast to the bars (behind a
size check, with a shuffle join beyond it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.operators.cleaning import fill_gaps, forward_fill

PANEL_INDICATORS = ("spy", "europe", "eurusd", "crude_oil_etf", "treasury_etf")
MACRO_INDICATORS = ("gdp", "inflation")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def pivot_indicators(quotes: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per date with any quote of ``names``; the greatest value per indicator."""
    return (
        quotes.where(F.col("indicator").isin(*names))
        .groupBy("date")
        .pivot("indicator", list(names))
        .agg(F.max("value"))
    )


def unfilled_panel(quotes: DataFrame, names: Sequence[str] = PANEL_INDICATORS) -> DataFrame:
    """Wide panel with its gaps as delivered and ``is_trading_day = 1``."""
    return pivot_indicators(quotes, names).withColumn("is_trading_day", F.lit(1))


def indicator_panel(quotes: DataFrame, names: Sequence[str] = PANEL_INDICATORS, causal: bool = False) -> DataFrame:
    """Wide panel filled forward then backward in date order, with ``is_trading_day = 1``.

    A column with no value at all stays null.  With ``causal``, dates before a
    column's first value stay null too: nothing is taken from a later date.
    """
    wide = pivot_indicators(quotes, names)
    # One row per calendar date: a single ordered partition stays small.
    ordered = Window.orderBy("date")
    run = ordered.rowsBetween(Window.unboundedPreceding, 0)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = []
    for c in names:
        known = F.last(c, ignorenulls=True).over(run)
        filled.append((known if causal else F.coalesce(known, F.first(c, ignorenulls=True).over(everything))).alias(c))
    return wide.select("date", *filled, F.lit(1).alias("is_trading_day"))


def join_panel(bars: DataFrame, panel: DataFrame, fill: bool = True, causal: bool = False) -> DataFrame:
    """Left-join each bar to the panel on the day, then fill gaps per symbol.

    Join-then-fill is not an as-of join: a panel value dated on a day with no
    bar is never used.  The panel has one row per date, so it is normally
    small enough to broadcast; its size is checked first.  With ``causal``,
    gaps take earlier values only.

    Bars that already lie in their symbol's partition stay there for the fill
    and every later window, so the panel's columns are never shuffled.
    """
    value_cols = [c for c in bars.columns if c not in ("symbol", "date")]
    panel_cols = [c for c in panel.columns if c != "date"]
    joined = bars.join(broadcast_if_small(panel), "date", "left").select("symbol", "date", *value_cols, *panel_cols)
    if not fill:
        return joined
    # NaN counts as a missing value, so the fill replaces it and the filled columns are truly never null.
    floats = {c for c, t in joined.dtypes if t in ("double", "float")}
    joined = joined.select(
        "symbol", "date", *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in floats else F.col(c) for c in [*value_cols, *panel_cols]]
    )
    fill_columns = forward_fill if causal else fill_gaps
    return fill_columns(joined, [*value_cols, *panel_cols])


def date_overlap(bars: DataFrame, quotes: DataFrame, names: Sequence[str] = PANEL_INDICATORS) -> DataFrame:
    """Per symbol: bar dates, panel dates and the dates in both."""
    panel_dates = quotes.where(F.col("indicator").isin(*names)).select("date").distinct()
    n_panel = panel_dates.agg(F.count(F.lit(1))).scalar()
    # Distinct dates: bounded by the calendar, and checked before broadcasting.
    flagged = bars.select("symbol", "date").join(
        broadcast_if_small(panel_dates.withColumn("_in_panel", F.lit(1))), "date", "left"
    )
    return flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bar_dates"),
        n_panel.cast("bigint").alias("panel_dates"),
        F.count("_in_panel").alias("common"),
    )
