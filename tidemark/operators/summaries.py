"""History views, dashboard figures, profiles and resampled bars.

"Last N" always means the N newest rows of a series (a top-N per group that
Spark plans as a window group limit), and chart statistics computed after the
cut restart their warm-up at the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div, is_infinite, pct_change_from
from tidemark.functions.windows import by_symbol, full, newest_first

KEY_COLS = ("symbol", "date")
HISTORY_ROWS = 90


def last_rows(bars: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """The ``rows`` newest bars of each symbol (all of them if fewer)."""
    return bars.withColumn("_rank", F.row_number().over(newest_first())).where(F.col("_rank") <= rows).drop("_rank")


def price_history(bars: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """History rows ``symbol, date (yyyy-MM-dd), price, open, high, low, volume``."""
    return last_rows(bars, rows).select(
        "symbol",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("close").alias("price"),
        "open",
        "high",
        "low",
        "volume",
    )


def _overlay_columns(price: str = "price") -> list[Column]:
    return [full(F.avg, price, 7).alias("ma_7"), full(F.avg, price, 30).alias("ma_30")]


def _volatility_columns(price: str = "price", period: int = 14) -> list[Column]:
    ret = pct_change_from(F.col(price), F.lag(price, 1).over(by_symbol()))
    return [ret.alias("ret"), full(F.stddev_samp, ret, period).alias("volatility")]


def _cut(bars: DataFrame, rows: int) -> DataFrame:
    return last_rows(bars, rows).withColumnRenamed("close", "price")


def history_overlays(bars: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """7- and 30-row means of the price over complete windows inside the cut."""
    return _cut(bars, rows).select(*KEY_COLS, "price", *_overlay_columns())


def volatility_series(bars: DataFrame, rows: int = HISTORY_ROWS, period: int = 14) -> DataFrame:
    """Rolling deviation of percent returns inside the cut; rows with any null dropped."""
    staged = _cut(bars, rows).select(*KEY_COLS, "price", "open", "high", "low", "volume", *_volatility_columns(period=period))
    return staged.dropna().select(*KEY_COLS, "price", "ret", "volatility")


def dashboard_view(bars: DataFrame, rows: int = HISTORY_ROWS, period: int = 14) -> DataFrame:
    """The default dashboard: the cut with both overlays and the volatility series.

    Volatility is null where the volatility chart drops the row.
    """
    staged = _cut(bars, rows).select(
        *KEY_COLS, "price", "open", "high", "low", "volume", *_overlay_columns(), *_volatility_columns(period=period)
    )
    complete = F.lit(True)
    for c in ("price", "open", "high", "low", "volume", "ret", "volatility"):
        complete = complete & F.col(c).isNotNull()
    return staged.select(*KEY_COLS, "price", "ma_7", "ma_30", F.when(complete, F.col("volatility")).alias("volatility"))


def period_summary(bars: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """Figures over each symbol's last ``rows`` bars.

    The aggregation groups by the key the cut's window already partitioned
    on, so Spark adds no second shuffle.
    """
    cut = last_rows(bars, rows)
    agg = cut.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("date").alias("latest_date"),
        F.max_by("close", "date").alias("latest_close"),
        F.min_by("close", "date").alias("first_close"),
        F.max("close").alias("highest_close"),
        F.min("close").alias("lowest_close"),
        F.avg("close").alias("mean_close"),
        F.max_by("volume", "date").alias("latest_volume"),
    )
    change = F.col("latest_close") - F.col("first_close")
    return agg.select(
        "symbol",
        "n_rows",
        "latest_date",
        "latest_close",
        "first_close",
        change.alias("change"),
        (F.lit(100.0) * div(change, F.col("first_close"))).alias("pct_change"),
        "highest_close",
        "lowest_close",
        "mean_close",
        "latest_volume",
    )


def trailing_risk_return(bars: DataFrame, rows: int = HISTORY_ROWS, span: int = 30, period: int = 14) -> DataFrame:
    """The ``span``-row return to the last bar and the latest ``period``-return volatility, in percent."""
    cut = last_rows(bars, rows)
    w = by_symbol()
    r = div(F.col("close"), F.lag("close", 1).over(w)) - F.lit(1.0)
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    staged = cut.select(
        "symbol",
        "date",
        F.row_number().over(newest_first()).alias("_newest"),
        pct_change_from(F.col("close"), F.lag("close", span - 1).over(w)).alias("return_30"),
        F.when(n >= period + 1, F.lit(100.0) * F.stddev_samp(r).over(w.rowsBetween(1 - period, 0))).alias("volatility_14"),
    )
    return staged.where(F.col("_newest") == 1).select("symbol", "return_30", "volatility_14")


def missing_profile(bars: DataFrame, columns: Sequence[str] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Per symbol and column: rows, missing values, their percentage, and infinities."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__missing"))
        inf = is_infinite(F.col(c)) if dict(bars.dtypes)[c] in ("double", "float") else F.lit(False)
        aggs.append(F.count_if(inf).alias(f"{c}__infinite"))
    per_symbol = bars.groupBy("symbol").agg(*aggs)
    long = per_symbol.select(
        "symbol",
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__missing").alias("n_missing"),
                        F.col(f"{c}__infinite").alias("n_infinite"),
                    )
                    for c in columns
                ]
            )
        ).alias("m"),
    )
    return long.select(
        "symbol",
        "m.column",
        "n_rows",
        "m.n_missing",
        (F.lit(100.0) * F.col("m.n_missing") / F.col("n_rows")).alias("pct_missing"),
        "m.n_infinite",
    )


def column_profile(bars: DataFrame, features: Sequence[str] = ("close", "volume")) -> DataFrame:
    """Per symbol and feature: min, max, exact median, non-null count and date range."""
    aggs = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    for c in features:
        v = F.col(c).cast("double")
        aggs += [
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.median(v).alias(f"{c}__median"),
            F.count(v).alias(f"{c}__n"),
        ]
    per_symbol = bars.groupBy("symbol").agg(*aggs)
    stats = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                    F.col(f"{c}__median").alias("median"),
                    F.col(f"{c}__n").alias("n"),
                )
                for c in features
            ]
        )
    ).alias("s")
    return per_symbol.select("symbol", "first_date", "last_date", stats).select(
        "symbol", "s.feature", "s.min", "s.max", "s.median", "s.n", "first_date", "last_date"
    )


def scoring_readiness(bars: DataFrame, window: int = 30) -> DataFrame:
    """Whether each symbol has enough current bars to score its newest window."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) >= window).alias("ready"),
        F.max("date").alias("last_date"),
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Weekly (ISO, Monday start) and monthly bars dated by each period's last bar.

    Both intervals come from one aggregation over an exploded period key, so
    the daily bars are shuffled once.  The newest period is kept even if
    unfinished.
    """
    periods = F.array(
        F.struct(F.lit("weekly").alias("interval"), F.date_trunc("week", "date").cast("date").alias("period")),
        F.struct(F.lit("monthly").alias("interval"), F.trunc("date", "month").alias("period")),
    )
    keyed = bars.select("*", F.explode(periods).alias("p")).select("*", "p.interval", "p.period").drop("p")
    return keyed.groupBy("symbol", "interval", "period").agg(
        F.max("date").alias("date"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    ).select("symbol", "interval", "date", "open", "high", "low", "close", "volume", "n_bars")
