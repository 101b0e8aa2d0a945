"""The one-pass ridge forecaster and its backtest, on stored bars and on series made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from tidemark.operators import window_regression as wr

PANEL = ", ".join(f"{name} double" for name in wr.PANEL_INDICATORS)


def _bars(spark, symbols: int = 3, n: int = 900, momentum: float = 0.6):
    """Series whose daily moves follow the day before by ``momentum``; one symbol with zero and missing values."""
    rng, rows = np.random.default_rng(5), []
    for symbol in range(symbols):
        move, price = 0.0, 100.0
        for day in range(n + symbol):
            move = momentum * move + rng.normal(0, 0.01)
            price = float(price * np.exp(move))
            odd = symbol == 0 and day % 97 == 0
            market = [None if odd else 50 + day / 10] * len(wr.PANEL_INDICATORS)
            rows.append((f"S{symbol}", dt.date(2020, 1, 1) + dt.timedelta(day), price, None if odd else price * 1.01, price * 0.99, 0.0 if odd else 1e5, *market))
    return spark.createDataFrame(rows, f"symbol string, date date, close double, high double, low double, volume double, {PANEL}")


def test_backtest_finds_momentum_and_never_looks_ahead(spark):
    bars = _bars(spark)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in wr.backtest(bars).collect()}
    assert {year for _, year, _ in rows} == {2021, 2022}
    assert all(row[-1] > 0.1 for (_, year, horizon), row in rows.items() if year == 2022 and horizon == 1)
    cut = {tuple(r)[:3]: tuple(r)[3:] for r in wr.backtest(bars.where("date < '2022-03-01'")).collect()}
    earlier = {key: row for key, row in cut.items() if key[1] < 2022}
    assert earlier and all(rows[key] == pytest.approx(row) for key, row in earlier.items())


def test_sums_give_the_same_fit_as_all_windows(spark):
    bars = _bars(spark, symbols=2, n=200)
    sums = wr.sum_products(wr.sorted_by_symbol(bars.repartition(5)), lambda series, k: np.zeros(len(series.moves(k)), int))
    table = bars.orderBy("symbol", "date").toPandas()
    for horizon in wr.HORIZONS:
        inputs, labels = [], []
        for _, own in table.groupby("symbol"):
            close, rows = own["close"].to_numpy(), wr.window_inputs({c: own[c].to_numpy(float) for c in own.columns[2:]})
            limit = wr.MOVE_LIMITS[horizon]
            labels.append(np.clip(close[29 + horizon :] / close[29:-horizon] - 1, -limit, limit))
            inputs.append(rows[: len(labels[-1])])
        x, y = np.vstack(inputs), np.concatenate(labels)
        matrix = sums[horizon, 0]
        assert matrix[0, 0] == len(y)
        weights = wr.solve(matrix, 0.1)
        scale = np.sqrt((x**2).mean(axis=0))
        scale[scale == 0] = 1
        padded = np.vstack([x / scale, np.sqrt(0.1 * len(y)) * np.eye(x.shape[1])])
        direct = np.linalg.lstsq(padded, np.append(y, np.zeros(x.shape[1])), rcond=None)[0] / scale
        np.testing.assert_allclose(weights, direct, rtol=1e-6, atol=1e-9)
        assert wr.loss(matrix, weights) == pytest.approx(((x @ weights - y) ** 2).mean())


def test_settings_start_at_the_last_close(spark):
    sums = wr.sum_products(wr.sorted_by_symbol(_bars(spark)), wr.label_splits)
    tried = wr.relax(sums[1, wr.TRAIN], sums[1, wr.VALIDATION])
    assert tried[0].strength is None and wr.best_setting(tried).loss < 0.8 * tried[0].loss
    entries = wr.tune(sums)
    assert {e["horizon_days"] for e in entries} == set(wr.HORIZONS) and len({e["setting"] for e in entries if e["chosen"]}) == 1
    chosen = next(e for e in entries if e["chosen"])
    assert chosen["loss"] == min(e["loss"] for e in entries)


def test_short_series_have_no_forecast(spark):
    bars = _bars(spark, symbols=1, n=20)
    assert wr.sum_products(wr.sorted_by_symbol(bars), wr.label_splits) == {}
    assert wr.backtest(bars).count() == 0


def test_no_test_sample_and_no_later_label_is_used_in_fitting():
    """100 bars: 93 have all labels, of which 65 are training, 13 validation and 15 test rows."""
    dates = np.arange(100).astype("datetime64[D]")
    for k in wr.HORIZONS:
        splits = wr.sample_splits(wr.Series("A", dates, np.ones(100), np.ones((71, 1))), k)
        rows = {split: set(np.flatnonzero(splits == split) + 29) for split in range(4)}
        assert rows[wr.TRAIN] == set(range(29, 65 - k))
        assert rows[wr.VALIDATION] == set(range(65, 78 - k))
        assert min(rows[wr.TEST]) == 78
