"""Shifts, returns and rolling statistics of a price series.

Each ``*_columns`` function returns window expressions over the per-symbol
date order; the matching operator selects them next to ``symbol, date``.
Keeping families as column lists lets a caller put many of them into one
``select``, which Spark evaluates with one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import div, finite_or_null, pct_change_from
from tidemark.functions.recurrences import apply_recurrences, ewm, span_alpha
from tidemark.functions.windows import by_symbol, full, trailing, whole_series

LAGS = (1, 3, 7, 14, 21, 30)
SMA_PERIODS = (7, 14, 30, 60, 90)
VOLATILITY_PERIODS = (7, 14, 21, 30)
ROC_PERIODS = (1, 3, 7, 14, 30)
MOMENTUM_PERIODS = (3, 7, 14, 30)
CHANGE_PERIODS = (1, 3, 7)
VOLUME_PERIODS = (3, 7, 14, 30)
HORIZONS = (1, 3, 7)

KEY_COLS = ("symbol", "date")


def _prev(c: str, k: int = 1) -> Column:
    return F.lag(c, k).over(by_symbol())


def daily_return_column(price: str = "close") -> Column:
    """``100 * (p / p[-1] - 1)``; 0 on a series' first row."""
    first = F.row_number().over(by_symbol()) == 1
    return F.when(first, F.lit(0.0)).otherwise(pct_change_from(F.col(price), _prev(price)))


def daily_return(bars: DataFrame, price: str = "close") -> DataFrame:
    return bars.select(*KEY_COLS, daily_return_column(price).alias("pct_change"))


def return_volatility(bars: DataFrame, period: int = 14, price: str = "close") -> DataFrame:
    """Sample deviation of percent returns over ``period`` complete rows.

    Warm-up rows take the mean of the series' defined values (they use later
    rows, which is why training code should not rely on them).
    """
    r = finite_or_null(pct_change_from(F.col(price), _prev(price)))
    staged = bars.select(*KEY_COLS, r.alias("_r"))
    staged = staged.select(*KEY_COLS, full(F.stddev_samp, "_r", period).alias("_v"))
    return staged.select(
        *KEY_COLS,
        F.coalesce(F.col("_v"), F.avg("_v").over(whole_series())).alias(f"volatility_{period}d"),
    )


def trading_gaps(bars: DataFrame, price: str = "close") -> DataFrame:
    """Calendar days since the previous bar, a constant trading flag, and the return."""
    return bars.select(
        *KEY_COLS,
        F.coalesce(F.datediff("date", _prev("date")), F.lit(0)).alias("days_since_last_trading"),
        F.lit(1).alias("is_trading_day"),
        pct_change_from(F.col(price), _prev(price)).alias("pct_change"),
    )


def lag_columns(periods: Sequence[int] = LAGS, price: str = "close") -> list[Column]:
    return [_prev(price, k).alias(f"{price}_lag_{k}") for k in periods]


def sma_columns(periods: Sequence[int] = SMA_PERIODS, price: str = "close") -> list[Column]:
    """Trailing means over partial windows (never null at the start)."""
    return [F.avg(price).over(trailing(n)).alias(f"{price}_sma_{n}") for n in periods]


def price_volatility_columns(periods: Sequence[int] = VOLATILITY_PERIODS, price: str = "close") -> list[Column]:
    """Trailing sample deviation of the price level over partial windows."""
    return [F.stddev_samp(price).over(trailing(n)).alias(f"{price}_volatility_{n}") for n in periods]


def rate_of_change_columns(periods: Sequence[int] = ROC_PERIODS, price: str = "close") -> list[Column]:
    return [pct_change_from(F.col(price), _prev(price, k)).alias(f"price_roc_{k}") for k in periods]


def momentum_columns(periods: Sequence[int] = MOMENTUM_PERIODS, price: str = "close") -> list[Column]:
    return [(F.col(price) - _prev(price, k)).alias(f"price_momentum_{k}") for k in periods]


def price_change_columns(periods: Sequence[int] = CHANGE_PERIODS, price: str = "close") -> list[Column]:
    diffs = [(F.col(price) - _prev(price, k)).alias(f"price_diff_{k}d") for k in periods]
    fracs = [(div(F.col(price), _prev(price, k)) - F.lit(1.0)).alias(f"price_pct_change_{k}d") for k in periods]
    return diffs + fracs


def volume_stat_columns(periods: Sequence[int] = VOLUME_PERIODS, volume: str = "volume") -> list[Column]:
    cols = []
    for n in periods:
        v = F.col(volume).cast("double")
        cols += [
            F.avg(v).over(trailing(n)).alias(f"volume_sma_{n}"),
            F.stddev_samp(v).over(trailing(n)).alias(f"volume_std_{n}"),
            pct_change_from(v, _prev(volume, n)).alias(f"volume_roc_{n}"),
        ]
    return cols


def forward_label_columns(horizons: Sequence[int] = HORIZONS, price: str = "close") -> list[Column]:
    """Future close, ``100 * (today / future - 1)`` and its sign flag per horizon.

    The change divides today by the future, so a direction of 1 means the
    price falls; :func:`tidemark.operators.datasets.percent_targets` gives the
    conventional forward return.
    """
    cols = []
    for k in horizons:
        target = F.lead(price, k).over(by_symbol())
        change = pct_change_from(F.col(price), target)
        cols += [
            target.alias(f"price_target_{k}d"),
            change.alias(f"price_change_{k}d"),
            F.when(change > 0, F.lit(1)).otherwise(F.lit(0)).alias(f"price_direction_{k}d"),
        ]
    return cols


def target_columns(horizons: Sequence[int] = HORIZONS, price: str = "close") -> list[Column]:
    return [F.lead(price, k).over(by_symbol()).alias(f"price_target_{k}d") for k in horizons]


def _select(bars: DataFrame, cols: list[Column]) -> DataFrame:
    return bars.select(*KEY_COLS, *cols)


def lags(bars: DataFrame, periods: Sequence[int] = LAGS) -> DataFrame:
    return _select(bars, lag_columns(periods))


def sma(bars: DataFrame, periods: Sequence[int] = SMA_PERIODS) -> DataFrame:
    return _select(bars, sma_columns(periods))


def price_volatility(bars: DataFrame, periods: Sequence[int] = VOLATILITY_PERIODS) -> DataFrame:
    return _select(bars, price_volatility_columns(periods))


def rate_of_change(bars: DataFrame, periods: Sequence[int] = ROC_PERIODS) -> DataFrame:
    return _select(bars, rate_of_change_columns(periods))


def momentum(bars: DataFrame, periods: Sequence[int] = MOMENTUM_PERIODS) -> DataFrame:
    return _select(bars, momentum_columns(periods))


def price_changes(bars: DataFrame, periods: Sequence[int] = CHANGE_PERIODS) -> DataFrame:
    return _select(bars, price_change_columns(periods))


def volume_stats(bars: DataFrame, periods: Sequence[int] = VOLUME_PERIODS) -> DataFrame:
    return _select(bars, volume_stat_columns(periods))


def forward_labels(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    return _select(bars, forward_label_columns(horizons))


def drop_unlabeled(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Rows whose every forward target exists (all but each series' last rows)."""
    targets = [f"price_target_{k}d" for k in horizons]
    labeled = _select(bars, target_columns(horizons))
    return labeled.dropna(subset=targets)


def ema_outputs(periods: Sequence[int] = SMA_PERIODS, price: str = "close") -> dict:
    """Recurrence specs for :func:`apply_recurrences`: one span-``n`` average per period."""
    return {f"{price}_ema_{n}": (lambda pdf, a=span_alpha(n): ewm(pdf[price], a)) for n in periods}


def ema(bars: DataFrame, periods: Sequence[int] = SMA_PERIODS, price: str = "close") -> DataFrame:
    """Exponential averages of the price with spans ``periods``."""
    return apply_recurrences(bars, ema_outputs(periods, price), inputs=[price])
