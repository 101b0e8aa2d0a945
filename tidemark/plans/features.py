"""The stage plan from current bars to the 124-column feature and label table.

Stages: bars -> combined (bars joined to the indicator panel, gaps filled) ->
preprocessed (+ daily return and return volatility) -> features.

Physical shape: the preprocessed table is already hash-partitioned by symbol
by its windows.  The exponential recurrences (EMA, MACD, ADX) run first, in
one grouped pandas pass that carries the 15 preprocessed columns; every
window family then goes into a few layered ``select``s over one shuffle on
symbol.  This avoids both a join on ``(symbol, date)`` and sending the wide
table through Python.

``causal=True`` removes look-ahead for training in every stage: gaps take
earlier values only (no backward fill, no series means), labels are never
filled, and the nine label columns are kept apart from the model inputs.
``fill=False`` leaves every gap as it is, to report on the inputs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import finite_or_null
from tidemark.functions.recurrences import apply_recurrences
from tidemark.functions.windows import by_symbol, full, whole_series
from tidemark.operators import indicators, returns, scalar
from tidemark.operators.alignment import join_panel
from tidemark.operators.cleaning import backward_filled, forward_filled

KEY = ("symbol", "date")
LABELS = tuple(
    f"price_{kind}_{k}d" for k in returns.HORIZONS for kind in ("target", "change", "direction")
)
TARGETS = tuple(f"price_target_{k}d" for k in returns.HORIZONS)


def combine(bars: DataFrame, panel: DataFrame, causal: bool = False, fill: bool = True) -> DataFrame:
    """Bars joined to the panel on the day, then filled forward, backward and with zero per symbol."""
    cols = bars.select(*KEY, "open", "high", "low", "close", "volume")
    return join_panel(cols, panel, fill=fill, causal=causal)


def preprocess(combined: DataFrame, period: int = 14, causal: bool = False) -> DataFrame:
    """Add ``pct_change`` (0 on row 1) and ``volatility_14d`` (warm-up: series mean, null with ``causal``)."""
    pc = F.lag("close", 1).over(by_symbol())
    r = finite_or_null(F.lit(100.0) * (F.try_divide(F.col("close"), pc) - F.lit(1.0)))
    staged = combined.select(
        "*",
        returns.daily_return_column().alias("pct_change"),
        full(F.stddev_samp, r, period).alias("_vol"),
    )
    vol = F.col("_vol") if causal else F.coalesce(F.col("_vol"), F.avg("_vol").over(whole_series()))
    return staged.select(*[c for c in staged.columns if c != "_vol"], vol.alias(f"volatility_{period}d"))


def _recurrence_pass(pre: DataFrame) -> DataFrame:
    staged = pre.select("*", *indicators.adx_input_columns())
    outputs = {
        **returns.ema_outputs(returns.SMA_PERIODS),
        **indicators.macd_outputs(),
        **indicators.adx_outputs(14),
    }
    return apply_recurrences(
        staged,
        outputs,
        inputs=["close", *indicators.ADX_INPUTS],
        carry=list(pre.columns),
    )


def feature_order(base_cols: list[str]) -> list[str]:
    """Output column order: the preprocessed inputs, then every family, labels last."""
    r, i = returns, indicators
    return [
        *base_cols,
        *[f"close_lag_{k}" for k in r.LAGS],
        *[f"close_sma_{n}" for n in r.SMA_PERIODS],
        *[f"close_ema_{n}" for n in r.SMA_PERIODS],
        *[f"close_volatility_{n}" for n in r.VOLATILITY_PERIODS],
        *[f"close_rsi_{n}" for n in i.RSI_PERIODS],
        "price_macd", "price_macd_signal", "price_macd_hist",
        *[f"price_bb_{part}_{n}" for n in i.BOLLINGER_PERIODS for part in ("mid", "upper", "lower", "pct_b", "bandwidth")],
        *[f"price_roc_{k}" for k in r.ROC_PERIODS],
        *[f"price_momentum_{k}" for k in r.MOMENTUM_PERIODS],
        "atr_14", "mfi_14", "stoch_k", "stoch_d", "adx", "di_plus", "di_minus",
        "price_log",
        *[f"price_diff_{k}d" for k in r.CHANGE_PERIODS],
        *[f"price_pct_change_{k}d" for k in r.CHANGE_PERIODS],
        "day_of_week", "day_of_month", "week_of_year", "month", "quarter", "year",
        "is_month_start", "is_month_end", "is_quarter_end",
        "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos",
        "price_lag1_squared", "price_lag7_squared", "price_sma7_squared",
        "price_lag1_lag7_interact", "price_lag1_sma7_interact",
        *[f"volume_{kind}_{n}" for n in r.VOLUME_PERIODS for kind in ("sma", "std", "roc")],
        "obv", "vpt", "price_to_volume", "volume_price_ratio", "chaikin_money_flow",
        "daily_range", "open_close_change", "close_to_low", "high_to_close",
        "daily_range_pct", "open_close_pct", "close_to_low_pct", "high_to_close_pct",
        *LABELS,
    ]


def leading_gaps() -> set[str]:
    """Features that are null only before their first value: no division, over inputs without gaps."""
    r, i = returns, indicators
    return {
        *[f"close_lag_{k}" for k in r.LAGS],
        *[f"close_sma_{n}" for n in r.SMA_PERIODS],
        *[f"close_volatility_{n}" for n in r.VOLATILITY_PERIODS],
        *[f"price_bb_{part}_{n}" for n in i.BOLLINGER_PERIODS for part in ("mid", "upper", "lower")],
        *[f"price_momentum_{k}" for k in r.MOMENTUM_PERIODS],
        *[f"price_diff_{k}d" for k in r.CHANGE_PERIODS],
        *[f"volume_{kind}_{n}" for n in r.VOLUME_PERIODS for kind in ("sma", "std")],
        "price_lag1_squared", "price_lag7_squared", "price_sma7_squared",
        "price_lag1_lag7_interact", "price_lag1_sma7_interact",
    }


def feature_table(pre: DataFrame, causal: bool = False, fill: bool = True) -> DataFrame:
    """All feature families and labels over the preprocessed table.

    Window aggregates are computed once each in the first layer (Spark does
    not share a window aggregate that an expression reuses); bands, ratios
    and oscillators are plain projections of them in the next layer.
    """
    rec = _recurrence_pass(pre)
    base_cols = list(pre.columns)
    layer1 = rec.select(
        "*",
        *returns.lag_columns(),
        *returns.sma_columns(),
        *returns.price_volatility_columns(),
        *indicators.rsi_input_columns(),
        *indicators.bollinger_input_columns(),
        *returns.rate_of_change_columns(),
        *returns.momentum_columns(),
        *indicators.atr_columns(),
        *indicators.mfi_columns(),
        *indicators.stochastic_input_columns(),
        *scalar.log_price_columns(),
        *returns.price_change_columns(),
        *scalar.calendar_columns(),
        *scalar.cyclical_columns(),
        *scalar.interaction_columns(),
        *returns.volume_stat_columns(),
        *indicators.obv_columns(),
        *indicators.vpt_columns(),
        *scalar.price_volume_ratio_columns(),
        *indicators.chaikin_input_columns(),
        *scalar.candle_columns(),
        *returns.forward_label_columns(),
    )
    layer2 = layer1.select(
        "*",
        *indicators.rsi_output_columns(),
        *indicators.bollinger_output_columns(),
        indicators.stochastic_raw_k().alias("_k0"),
        *indicators.chaikin_output_columns(),
    )
    # %K warm-up takes the series mean of finite values (not in causal mode), %D its 3-row mean.
    finite_k0 = F.when(~F.col("_k0").isin(float("inf"), float("-inf")), F.col("_k0"))
    k = F.col("_k0") if causal else F.coalesce(F.col("_k0"), F.avg(finite_k0).over(whole_series()))
    layer3 = layer2.select("*", k.alias("stoch_k"))
    d0 = full(F.avg, "stoch_k", 3) if causal else F.when(
        F.row_number().over(by_symbol()) >= 3, F.avg("stoch_k").over(by_symbol().rowsBetween(-2, 0))
    )
    layer4 = layer3.select("*", d0.alias("_d0"))
    d = F.col("_d0") if causal else F.coalesce(F.col("_d0"), F.avg("_d0").over(whole_series()))
    table = layer4.select(*feature_order(base_cols)[: len(base_cols)], *[
        (d.alias("stoch_d") if c == "stoch_d" else F.col(c)) for c in feature_order(base_cols)[len(base_cols):]
    ])
    return fill_features(table, causal) if fill else table


def fill_features(table: DataFrame, causal: bool = False) -> DataFrame:
    """Final gap fill: forward, then backward, then zero for all-null columns.

    Infinity is kept (only missing values are filled).  In causal mode only
    the forward fill runs, and labels are never filled.  Features that are
    null only at one end of a series get only that end's fill.
    """
    leading = leading_gaps()
    out = []
    for name, dtype in table.dtypes:
        if name in KEY:
            out.append(F.col(name))
            continue
        if causal and name in LABELS:
            out.append(F.col(name))
            continue
        if causal:
            out.append(forward_filled(name).alias(name))
            continue
        zero = F.lit(0).cast(dtype)
        if name in leading:
            known = F.coalesce(name, F.first(name, ignorenulls=True).over(whole_series()))
        elif name in TARGETS:
            known = forward_filled(name)
        else:
            known = backward_filled(name)
        out.append(F.coalesce(known, zero).alias(name))
    return table.select(*out)


def features_from_bars(bars: DataFrame, panel: DataFrame, causal: bool = False) -> DataFrame:
    return feature_table(preprocess(combine(bars, panel, causal), causal=causal), causal)
