"""Indicator jobs: reference SQL, a plain-Python recurrence, and hand-worked vectors."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.compare import assert_same
from tidemark.jobs import indicators as jobs
from tidemark.jobs import series
from tidemark.jobs.series import bars_of
from tidemark.operators import indicators, returns

KEY = ["symbol", "date"]

CASES = [
    ("rsi", jobs.rsi, jobs.RSI_SQL),
    ("bollinger", jobs.bollinger, jobs.BOLLINGER_SQL),
    ("atr", jobs.atr, jobs.ATR_SQL),
    ("mfi", jobs.mfi, jobs.MFI_SQL),
    ("stochastic", jobs.stochastic, jobs.STOCHASTIC_SQL),
    ("obv", jobs.obv, jobs.OBV_SQL),
    ("vpt", jobs.vpt, jobs.VPT_SQL),
    ("chaikin_money_flow", jobs.chaikin_money_flow, jobs.CHAIKIN_MONEY_FLOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=KEY)


# --- plain-Python recurrence, written from the formula ----------------------


def ewm_loop(xs, a):
    """Seed at the first non-null value; after g missing values use (d*y + a*x)/(d + a), d = (1-a)^(g+1)."""
    out, y, gap = [], None, 0
    for x in xs:
        if x is None or (isinstance(x, float) and math.isnan(x)):
            if y is not None:
                gap += 1
            out.append(y)
            continue
        if y is None:
            y = x
        else:
            d = (1 - a) ** (gap + 1)
            y = (d * y + a * x) / (d + a)
        gap = 0
        out.append(y)
    return out


def _series(spark, tables):
    rows = bars_of(spark, tables).select("symbol", "date", "high", "low", "close").collect()
    by = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.date)):
        by.setdefault(r.symbol, []).append(r)
    return by


def _check(actual_rows, expected, cols):
    got = {(r.symbol, r.date): r for r in actual_rows}
    assert len(got) == len(expected)
    for key, want in expected.items():
        row = got[key]
        for c, w in zip(cols, want):
            v = getattr(row, c)
            if w is None or (isinstance(w, float) and math.isnan(w)):
                assert v is None or math.isnan(v), (key, c, v)
            else:
                assert v is not None and math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9), (key, c, v, w)


def _div(a, b):
    if a is None or b is None:
        return None
    if b == 0:
        return math.copysign(math.inf, a) if a != 0 else None
    return a / b


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_ema_and_macd_match_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    by = _series(spark, tables)
    expected_ema, expected_macd = {}, {}
    for sym, rs in by.items():
        closes = [r.close for r in rs]
        emas = {n: ewm_loop(closes, 2 / (n + 1)) for n in returns.SMA_PERIODS}
        line = [f - s for f, s in zip(ewm_loop(closes, 2 / 13), ewm_loop(closes, 2 / 27))]
        signal = ewm_loop(line, 2 / 10)
        for i, r in enumerate(rs):
            expected_ema[(sym, r.date)] = [emas[n][i] for n in returns.SMA_PERIODS]
            expected_macd[(sym, r.date)] = [line[i], signal[i], line[i] - signal[i]]
    _check(series.ema(spark, tables).collect(), expected_ema, [f"close_ema_{n}" for n in returns.SMA_PERIODS])
    _check(jobs.macd(spark, tables).collect(), expected_macd, ["price_macd", "price_macd_signal", "price_macd_hist"])


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_adx_matches_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    a = 1 / 14
    expected = {}
    for sym, rs in _series(spark, tables).items():
        plus, minus, trs = [], [], []
        for i, r in enumerate(rs):
            if i == 0:
                plus.append(0.0), minus.append(0.0), trs.append(None)
                continue
            p = rs[i - 1]
            up = None if r.high is None or p.high is None else r.high - p.high
            down = None if r.low is None or p.low is None else p.low - r.low
            plus.append(up if up is not None and down is not None and up > down and up > 0 else 0.0)
            minus.append(down if up is not None and down is not None and down > up and down > 0 else 0.0)
            terms = [
                None if r.high is None or r.low is None else r.high - r.low,
                None if r.high is None else abs(r.high - p.close),
                None if r.low is None else abs(r.low - p.close),
            ]
            terms = [t for t in terms if t is not None]
            trs.append(max(terms) if terms else None)
        etr, ep, em = ewm_loop(trs, a), ewm_loop(plus, a), ewm_loop(minus, a)
        dip = [None if x is None else (lambda q: None if q is None else 100 * q)(_div(p_, x)) for p_, x in zip(ep, etr)]
        dim = [None if x is None else (lambda q: None if q is None else 100 * q)(_div(m_, x)) for m_, x in zip(em, etr)]
        dx = []
        for p_, m_ in zip(dip, dim):
            if p_ is None or m_ is None:
                dx.append(None)
            else:
                q = _div(abs(p_ - m_), p_ + m_)
                dx.append(None if q is None or math.isinf(q) else 100 * q)
        adx = ewm_loop(dx, a)
        for i, r in enumerate(rs):
            expected[(sym, r.date)] = [adx[i], dip[i], dim[i]]
    _check(jobs.adx(spark, tables).collect(), expected, ["adx", "di_plus", "di_minus"])


# --- hand-worked five-bar vectors ----------------------------------------------

DATES = [dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 3), dt.date(2024, 7, 5), dt.date(2024, 7, 8)]
OPEN = [10.0, 10.0, 12.0, 11.0, 9.0]
HIGH = [11.0, 13.0, 12.0, 11.0, 12.0]
LOW = [9.0, 10.0, 12.0, 8.0, 9.0]
CLOSE = [10.0, 12.0, 12.0, 9.0, 12.0]
VOLUME = [100, 200, 0, 300, 100]
N = None


@pytest.fixture(scope="module")
def five_bars(spark):
    rows = [("HAND", d, o, h, l_, c, v) for d, o, h, l_, c, v in zip(DATES, OPEN, HIGH, LOW, CLOSE, VOLUME)]
    return spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, volume bigint"
    )


def _column(df, col):
    return [r[col] for r in df.orderBy("date").select(col).collect()]


def _approx(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (got, want)
        elif math.isinf(w):
            assert g == w, (got, want)
        else:
            assert g is not None and abs(g - w) < 1e-5, (got, want)


def test_hand_vectors(five_bars):
    b = five_bars
    _approx(_column(returns.trading_gaps(b), "days_since_last_trading"), [0, 1, 1, 2, 3])
    _approx(_column(returns.daily_return(b), "pct_change"), [0, 20, 0, -25, 33.333333])
    _approx(_column(returns.sma(b, (3,)), "close_sma_3"), [10, 11, 11.333333, 11, 11])
    _approx(_column(returns.ema(b, (3,)), "close_ema_3"), [10, 11, 11.5, 10.25, 11.125])
    _approx(_column(b.select("symbol", "date", *_vroc1()), "volume_roc_1"), [N, 100, -100, math.inf, -66.666667])
    labels = returns.forward_labels(b, (1,))
    _approx(_column(labels, "price_change_1d"), [-16.666667, 0, 33.333333, -25, N])
    _approx(_column(labels, "price_direction_1d"), [0, 0, 1, 0, 0])
    _approx(_column(indicators.rsi(b, (3,)), "close_rsi_3"), [N, N, 100, 40, 50])
    _approx(_column(indicators.atr(b, 3), "atr_3"), [N, N, 1.666667, 2.333333, 2.333333])
    _approx(_column(indicators.mfi(b, 3), "mfi_3"), [N, N, N, 45.454545, 28.205128])
    st = indicators.stochastic(b, 3, 3)
    _approx(_column(st, "stoch_k"), [65, 65, 75, 20, 100])
    _approx(_column(st, "stoch_d"), [62.222222, 62.222222, 68.333333, 53.333333, 65])
    ad = indicators.adx(b, 2)
    _approx(_column(ad, "di_plus"), [N, 33.333333, 33.333333, 9.090909, 21.739130])
    _approx(_column(ad, "di_minus"), [N, 0, 0, 72.727273, 34.782609])
    _approx(_column(ad, "adx"), [N, 100, 100, 88.888889, 55.982906])
    _approx(_column(indicators.obv(b), "obv"), [0, 200, 200, -100, 0])
    _approx(_column(indicators.vpt(b), "vpt"), [N, 40, 40, -35, -1.666667])
    _approx(_column(indicators.chaikin_money_flow(b, 3), "chaikin_money_flow"), [N, N, 0.222222, -0.066667, 0])


def _vroc1():
    from pyspark.sql import functions as F

    from tidemark.functions.columns import pct_change_from
    from tidemark.functions.windows import by_symbol

    return [pct_change_from(F.col("volume"), F.lag("volume", 1).over(by_symbol())).alias("volume_roc_1")]


def test_ewm_missing_values():
    assert ewm_loop([None, 1.0, None, 3.0, 4.0], 0.25)[1:] == pytest.approx([1, 1, 1.615385, 2.211538], abs=1e-6)
