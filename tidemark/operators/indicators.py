"""Technical indicators over one instrument's daily bars.

Window indicators are column lists over the per-symbol date order.  The
recursive ones (MACD and ADX) are recurrence specs for
:func:`tidemark.functions.recurrences.apply_recurrences`; their non-recursive
inputs (directional moves, true range) are computed in Spark first so that
only a few narrow columns cross to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import div, pct_change_from
from tidemark.functions.recurrences import apply_recurrences, ewm, ratio, span_alpha
from tidemark.functions.windows import by_symbol, full, running, trailing, whole_series

KEY_COLS = ("symbol", "date")
RSI_PERIODS = (7, 14, 21)
BOLLINGER_PERIODS = (20, 30)


def _prev(c: str, k: int = 1) -> Column:
    return F.lag(c, k).over(by_symbol())


def _row() -> Column:
    return F.row_number().over(by_symbol())


# --- RSI -------------------------------------------------------------------


def rsi_input_columns(periods: Sequence[int] = RSI_PERIODS, price: str = "close") -> list[Column]:
    """Mean gain and loss per period (window aggregates, each computed once)."""
    d = F.coalesce(F.col(price) - _prev(price), F.lit(0.0))
    gain, loss = F.greatest(d, F.lit(0.0)), F.greatest(-d, F.lit(0.0))
    cols = []
    for n in periods:
        ready = _row() >= n
        cols += [
            F.when(ready, F.avg(gain).over(trailing(n))).alias(f"_rsi_g{n}"),
            F.when(ready, F.avg(loss).over(trailing(n))).alias(f"_rsi_l{n}"),
        ]
    return cols


def rsi_output_columns(periods: Sequence[int] = RSI_PERIODS, price: str = "close") -> list[Column]:
    """``100 - 100 / (1 + G/L)`` written as ``100 * G / (G + L)``: only gains give 100, a flat window null."""
    out = []
    for n in periods:
        g, l_ = F.col(f"_rsi_g{n}"), F.col(f"_rsi_l{n}")
        out.append((F.lit(100.0) * F.try_divide(g, g + l_)).alias(f"{price}_rsi_{n}"))
    return out


# --- Bollinger bands ---------------------------------------------------------


def bollinger_input_columns(periods: Sequence[int] = BOLLINGER_PERIODS, price: str = "close") -> list[Column]:
    """Mean and sample deviation over complete windows (each window aggregate computed once)."""
    cols = []
    for n in periods:
        cols += [full(F.avg, price, n).alias(f"_bb_mid{n}"), full(F.stddev_samp, price, n).alias(f"_bb_sd{n}")]
    return cols


def bollinger_output_columns(periods: Sequence[int] = BOLLINGER_PERIODS, num_std: float = 2.0, price: str = "close") -> list[Column]:
    cols = []
    for n in periods:
        mid, s = F.col(f"_bb_mid{n}"), F.col(f"_bb_sd{n}")
        upper, lower = mid + F.lit(num_std) * s, mid - F.lit(num_std) * s
        cols += [
            mid.alias(f"price_bb_mid_{n}"),
            upper.alias(f"price_bb_upper_{n}"),
            lower.alias(f"price_bb_lower_{n}"),
            div(F.col(price) - lower, upper - lower).alias(f"price_bb_pct_b_{n}"),
            div(upper - lower, mid).alias(f"price_bb_bandwidth_{n}"),
        ]
    return cols


# --- Average true range ------------------------------------------------------


def true_range(high: str = "high", low: str = "low", close: str = "close") -> Column:
    """Greatest of ``h - l``, ``|h - c[-1]|``, ``|l - c[-1]|``; ``greatest`` skips nulls,
    so the first row is ``h - l``."""
    pc = _prev(close)
    return F.greatest(F.col(high) - F.col(low), F.abs(F.col(high) - pc), F.abs(F.col(low) - pc))


def atr_columns(period: int = 14) -> list[Column]:
    return [full(F.avg, true_range(), period).alias(f"atr_{period}")]


# --- Money flow index -------------------------------------------------------


def mfi_columns(period: int = 14) -> list[Column]:
    """Money flow index; the first row of a series has no direction, so the
    first value is on row ``period + 1``.  Ties in the typical price decide the
    sign, so the typical price keeps the ``(h + l + c) / 3`` addition order."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    prev_tp = F.lag(tp, 1).over(by_symbol())
    flow = tp * F.col("volume").cast("double")
    pos = F.when((tp > prev_tp) & flow.isNotNull(), flow).otherwise(F.lit(0.0))
    neg = F.when((tp < prev_tp) & flow.isNotNull(), flow).otherwise(F.lit(0.0))
    p = F.sum(pos).over(trailing(period))
    n = F.sum(neg).over(trailing(period))
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + p / (n + F.lit(1e-9)))
    return [F.when(_row() > period, value).alias(f"mfi_{period}")]


# --- Stochastic oscillator ---------------------------------------------------


def stochastic_input_columns(period: int = 14) -> list[Column]:
    """Lowest low and highest high over the window, and whether it holds ``period`` of each."""
    w = trailing(period)
    complete = (F.count("low").over(w) == period) & (F.count("high").over(w) == period)
    return [F.min("low").over(w).alias("_st_lo"), F.max("high").over(w).alias("_st_hi"), complete.alias("_st_ok")]


def stochastic_raw_k() -> Column:
    """%K before its warm-up fill, from :func:`stochastic_input_columns`."""
    lo, hi = F.col("_st_lo"), F.col("_st_hi")
    return F.when(F.col("_st_ok"), F.lit(100.0) * div(F.col("close") - lo, hi - lo))


def stochastic(bars: DataFrame, k_period: int = 14, d_period: int = 3) -> DataFrame:
    """%K over ``k_period`` complete rows and its ``d_period``-row mean %D.

    Warm-up gaps take series means (%K: mean of finite values), as the feature
    table expects; those fills use later rows.
    """
    staged = bars.select(*KEY_COLS, "close", *stochastic_input_columns(k_period))
    staged = staged.select(*KEY_COLS, stochastic_raw_k().alias("_k0"))
    finite_k0 = F.when(~F.col("_k0").isin(float("inf"), float("-inf")), F.col("_k0"))
    staged = staged.select(
        *KEY_COLS, F.coalesce(F.col("_k0"), F.avg(finite_k0).over(whole_series())).alias("stoch_k")
    )
    d0 = F.when(_row() >= d_period, F.avg("stoch_k").over(trailing(d_period)))
    staged = staged.select(*KEY_COLS, "stoch_k", d0.alias("_d0"))
    return staged.select(
        *KEY_COLS, "stoch_k", F.coalesce(F.col("_d0"), F.avg("_d0").over(whole_series())).alias("stoch_d")
    )


# --- Volume-based running sums ----------------------------------------------


def obv_columns() -> list[Column]:
    """On-balance volume, starting at 0."""
    c, pc = F.col("close"), _prev("close")
    v = F.col("volume").cast("double")
    step = F.when((c > pc) & v.isNotNull(), v).when((c < pc) & v.isNotNull(), -v).otherwise(F.lit(0.0))
    return [F.sum(step).over(running()).alias("obv")]


def vpt_columns() -> list[Column]:
    """Volume price trend; null wherever the row's own term is null (including row 1)."""
    term = F.col("volume").cast("double") * (div(F.col("close"), _prev("close")) - F.lit(1.0))
    return [F.when(term.isNotNull(), F.sum(term).over(running())).alias("vpt")]


def chaikin_input_columns(period: int = 20) -> list[Column]:
    h, l_, c = F.col("high"), F.col("low"), F.col("close")
    m = F.when(h == l_, F.lit(0.0)).otherwise(div((c - l_) - (h - c), h - l_))
    mv = m * F.col("volume").cast("double")
    w = trailing(period)
    return [
        F.count(mv).over(w).alias("_cmf_n"),
        F.sum(mv).over(w).alias("_cmf_mv"),
        F.sum(F.col("volume").cast("double")).over(w).alias("_cmf_v"),
    ]


def chaikin_output_columns(period: int = 20) -> list[Column]:
    """``sum(m * v) / sum(v)`` over complete windows; null when the volume sum is 0."""
    value = F.when(F.col("_cmf_v") != 0, F.col("_cmf_mv") / F.col("_cmf_v"))
    return [F.when(F.col("_cmf_n") == period, value).alias("chaikin_money_flow")]


# --- Recurrences: MACD and ADX ----------------------------------------------


def macd_outputs(fast: int = 12, slow: int = 26, signal: int = 9, price: str = "close") -> dict:
    def line(pdf: pd.DataFrame) -> pd.Series:
        return ewm(pdf[price], span_alpha(fast)) - ewm(pdf[price], span_alpha(slow))

    def sig(pdf: pd.DataFrame) -> pd.Series:
        return ewm(line(pdf), span_alpha(signal))

    def hist(pdf: pd.DataFrame) -> pd.Series:
        m = line(pdf)
        return m - ewm(m, span_alpha(signal))

    return {"price_macd": line, "price_macd_signal": sig, "price_macd_hist": hist}


def adx_input_columns() -> list[Column]:
    """Directional moves (0 on row 1) and true range (null on row 1)."""
    up = F.col("high") - _prev("high")
    down = _prev("low") - F.col("low")
    plus = F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0))
    minus = F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0))
    first = _row() == 1
    tr = F.when(~first, true_range())
    return [
        F.when(first, F.lit(0.0)).otherwise(plus).alias("_dm_plus"),
        F.when(first, F.lit(0.0)).otherwise(minus).alias("_dm_minus"),
        tr.alias("_tr"),
    ]


def adx_outputs(period: int = 14) -> dict:
    a = 1.0 / period

    def di(pdf: pd.DataFrame, col: str) -> pd.Series:
        return 100.0 * ratio(ewm(pdf[col], a), ewm(pdf["_tr"], a))

    def dx(pdf: pd.DataFrame) -> pd.Series:
        p, m = di(pdf, "_dm_plus"), di(pdf, "_dm_minus")
        return 100.0 * ratio((p - m).abs(), p + m)

    return {
        "adx": lambda pdf: ewm(dx(pdf).replace([np.inf, -np.inf], np.nan), a),
        "di_plus": lambda pdf: di(pdf, "_dm_plus"),
        "di_minus": lambda pdf: di(pdf, "_dm_minus"),
    }


ADX_INPUTS = ("_dm_plus", "_dm_minus", "_tr")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    return apply_recurrences(bars, macd_outputs(fast, slow, signal), inputs=["close"])


def adx(bars: DataFrame, period: int = 14) -> DataFrame:
    staged = bars.select(*KEY_COLS, *adx_input_columns())
    return apply_recurrences(staged, adx_outputs(period), inputs=list(ADX_INPUTS))


# --- Simple DataFrame operators ---------------------------------------------


def _two_layer(bars: DataFrame, inputs: list[Column], outputs: list[Column]) -> DataFrame:
    """Window aggregates first, derived values in a plain projection after them."""
    return bars.select("*", *inputs).select(*KEY_COLS, *outputs)


def rsi(bars: DataFrame, periods: Sequence[int] = RSI_PERIODS) -> DataFrame:
    return _two_layer(bars, rsi_input_columns(periods), rsi_output_columns(periods))


def bollinger(bars: DataFrame, periods: Sequence[int] = BOLLINGER_PERIODS) -> DataFrame:
    return _two_layer(bars, bollinger_input_columns(periods), bollinger_output_columns(periods))


def atr(bars: DataFrame, period: int = 14) -> DataFrame:
    return bars.select(*KEY_COLS, *atr_columns(period))


def mfi(bars: DataFrame, period: int = 14) -> DataFrame:
    return bars.select(*KEY_COLS, *mfi_columns(period))


def obv(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY_COLS, *obv_columns())


def vpt(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY_COLS, *vpt_columns())


def chaikin_money_flow(bars: DataFrame, period: int = 20) -> DataFrame:
    return _two_layer(bars, chaikin_input_columns(period), chaikin_output_columns(period))


# --- Market context (needs the indicator panel joined to the bars) ----------


def rolling_correlation_columns(pairs: dict[str, str] | None = None, period: int = 30, price: str = "close") -> list[Column]:
    """Pearson correlation of price levels over ``period`` rows.

    Written as ``covar_samp / (stddev_samp * stddev_samp)`` so a constant side
    gives null instead of failing.
    """
    pairs = pairs or {"corr_spy_30d": "spy", "corr_vgk_30d": "europe"}
    w = trailing(period)
    cols = []
    for name, other in pairs.items():
        corr = F.try_divide(
            F.covar_samp(price, other).over(w),
            F.stddev_samp(price).over(w) * F.stddev_samp(other).over(w),
        )
        cols.append(F.when(_row() >= period, corr).alias(name))
    return cols


def relative_strength_columns(benchmark: str = "spy", price: str = "close") -> list[Column]:
    return [div(F.col(price), F.col(benchmark)).alias(f"relative_strength_{benchmark}")]


def macro_feature_columns(
    gdp: str = "gdp",
    inflation: str = "inflation",
    treasury: str = "treasury_etf",
    eurusd: str = "eurusd",
    oil: str = "crude_oil_etf",
) -> list[Column]:
    """Economic and market context changes, counted in rows like every period."""
    return [
        pct_change_from(F.col(gdp), _prev(gdp, 63)).alias("gdp_qoq_change"),
        F.when(_row() >= 126, F.avg(inflation).over(trailing(126))).alias("inflation_sma_6m"),
        pct_change_from(F.col(treasury), _prev(treasury, 30)).alias("treasury_yield_proxy_change"),
        pct_change_from(F.col(eurusd), _prev(eurusd, 30)).alias("eurusd_change_30d"),
        pct_change_from(F.col(oil), _prev(oil, 30)).alias("oil_change_30d"),
    ]
