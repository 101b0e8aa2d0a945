"""Forecasts of the next closes by ridge regression on 30-row windows, learned in one pass over all of them.

A window's inputs are free of price levels: its daily moves, its range, volatility
and volume, and the last moves of the market panel.  The label is the move from the
window's last close to the close ``k`` rows later, so a prediction of zero is the
last close itself.

Least squares needs only the sums of products of inputs and labels.  Tasks add
them up per period (a calendar year or a split) while they stream over the bars, and
windows are never stored.  Any number of fits then follows from these small sums:
one per test year, and one per ridge strength.  The strongest ridge predicts the last
close; it is relaxed until the loss on a later period stops falling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.alignment import PANEL_INDICATORS

HORIZONS = (1, 3, 7)
TRAIN, VALIDATION, TEST, UNUSED = range(4)
LENGTH = 30
#: Ridge strengths per window, relative to inputs of mean square 1, from strong to weak.
STRENGTHS = tuple(10.0 ** (half / 2) for half in range(4, -10, -1))
#: Settings that may fail to lower the loss before the search stops.
PATIENCE = 3
#: Daily moves beyond this are splits or errors; inputs are limited to it.
LARGEST_MOVE = 0.25
#: Largest moves that served forecasts may have: 5% for the first day, 3% for each day after it.
MOVE_LIMITS = {k: 0.05 + 0.03 * (k - 1) for k in HORIZONS}
_SERIES = ("close", "high", "low", "volume", *PANEL_INDICATORS)
#: Sums that are added up together before the last step, so no task receives those of all tasks.
_FAN_IN = 64


class Series(NamedTuple):
    """One symbol's bars in date order: dates, closes, and the inputs of the window that ends on row ``i + LENGTH - 1``."""

    symbol: str
    dates: np.ndarray
    close: np.ndarray
    inputs: np.ndarray

    def moves(self, horizon: int) -> np.ndarray:
        """Relative moves to the close ``horizon`` rows later, for every window that has one."""
        start = self.close[LENGTH - 1 : len(self.close) - horizon]
        return np.divide(self.close[LENGTH - 1 + horizon :], start, out=np.ones_like(start), where=start != 0) - 1


def _moves(values: np.ndarray) -> np.ndarray:
    """Logarithmic change from row to row; 0 where a value is missing or not positive."""
    with np.errstate(divide="ignore", invalid="ignore"):
        change = np.diff(np.log(values), prepend=np.nan)
    return np.clip(np.nan_to_num(change, nan=0.0, posinf=0.0, neginf=0.0), -LARGEST_MOVE, LARGEST_MOVE)


def window_inputs(columns: dict[str, np.ndarray]) -> np.ndarray:
    """One row per window of ``LENGTH`` bars; the first column is 1."""
    own = sliding_window_view(_moves(columns["close"]), LENGTH)[:, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.clip(np.nan_to_num((columns["high"] - columns["low"]) / columns["close"], posinf=0.0, neginf=0.0), 0, LARGEST_MOVE)
        volume = np.nan_to_num(np.log1p(columns["volume"]), posinf=0.0, neginf=0.0)
    spread, volume = sliding_window_view(spread, LENGTH), sliding_window_view(volume, LENGTH)
    parts = [np.ones(len(own)), own.sum(axis=1), own.std(axis=1), spread[:, -1], spread.mean(axis=1), volume[:, -1] - volume.mean(axis=1)]
    for name in PANEL_INDICATORS:
        market = sliding_window_view(_moves(columns[name]), LENGTH)
        parts += [market[:, -1], market[:, -5:].sum(axis=1)]
    return np.column_stack([*parts, own])


def _series(batches: Iterator[pa.RecordBatch]) -> Iterator[Series]:
    """Symbols that fill a window, from batches sorted by symbol and date."""

    def finish(pieces: list[pa.RecordBatch]) -> Iterator[Series]:
        if sum(piece.num_rows for piece in pieces) >= LENGTH:
            table = pa.Table.from_batches(pieces)
            columns = {name: table[name].to_numpy().astype(float) for name in _SERIES}
            yield Series(table["symbol"][0].as_py(), table["date"].to_numpy().astype("datetime64[D]"), columns["close"], window_inputs(columns))

    pieces: list[pa.RecordBatch] = []
    for batch in batches:
        symbols = batch["symbol"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1), len(symbols)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                if pieces and pieces[0]["symbol"][0].as_py() != symbols[start]:
                    yield from finish(pieces)
                    pieces = []
                pieces.append(batch.slice(start, end - start))
    yield from finish(pieces)


def sorted_by_symbol(bars: DataFrame) -> DataFrame:
    """Bars joined to the market panel, each symbol's in one partition and in date order."""
    columns = [F.col(name).cast("double").alias(name) for name in _SERIES]
    return bars.select("symbol", "date", *columns).repartition("symbol").sortWithinPartitions("symbol", "date")


def label_years(series: Series, horizon: int) -> np.ndarray:
    """The calendar year in which each window's label is known."""
    return years(series.dates[LENGTH - 1 + horizon :])


def years(dates: np.ndarray) -> np.ndarray:
    return dates.astype("datetime64[Y]").astype(int) + 1970


def label_splits(series: Series, horizon: int) -> np.ndarray:
    """``TRAIN``, ``VALIDATION`` or ``TEST``: whether a window's label lies in the first 70% of the bars, the next 15%, or after."""
    n, places = len(series.dates), np.arange(LENGTH - 1 + horizon, len(series.dates))
    train = int(n * 0.7)
    return (places >= train).astype(int) + (places >= train + int(n * 0.15))


def sample_splits(series: Series, horizon: int) -> np.ndarray:
    """The split of each window's last row among the rows that have all labels; ``UNUSED`` if its label lies in a later one."""
    last = np.arange(LENGTH - 1, len(series.dates) - horizon)
    own, of_label = (_split_of(places, len(series.dates)) for places in (last, last + horizon))
    return np.where(own == of_label, own, UNUSED)


def _split_of(places: np.ndarray, bars: int) -> np.ndarray:
    labelled = max(bars - max(HORIZONS), 0)
    train = int(labelled * 0.7)
    return (places >= train).astype(int) + (places >= train + int(labelled * 0.15))


def sum_products(
    sorted_bars: DataFrame, period: Callable[[Series, int], np.ndarray], horizons: Sequence[int] = HORIZONS
) -> dict[tuple[int, int], np.ndarray]:
    """Summed products of inputs and label of all windows, by (horizon, period).

    The result holds one small matrix per horizon and period, whatever the number of bars.  Labels are limited to the
    moves that a forecast may have.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for series in _series(batches):
            for horizon in horizons:
                labels = np.clip(series.moves(horizon), -MOVE_LIMITS[horizon], MOVE_LIMITS[horizon])
                rows, periods = np.column_stack([series.inputs[: len(labels)], labels]), period(series, horizon)
                for own in np.unique(periods):
                    used = rows[periods == own]
                    sums[horizon, int(own)] += used.T @ used
        yield _matrices(sums)

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(value.as_py()) for value in table["sums"])
        return pa.Table.from_batches([_matrices({(table["horizon"][0].as_py(), table["period"][0].as_py()): total})])

    schema = "horizon int, period int, sums binary"
    sums = sorted_bars.mapInArrow(add, schema).withColumn("part", F.spark_partition_id() % _FAN_IN)
    sums = sums.groupBy("horizon", "period", "part").applyInArrow(merge, schema)
    sums = sums.groupBy("horizon", "period").applyInArrow(merge, schema)
    size = int(np.sqrt(len(window_inputs({name: np.ones(LENGTH) for name in _SERIES})[0]) + 1) ** 2)
    return {(r["horizon"], r["period"]): np.frombuffer(bytes(r["sums"])).reshape(size, size) for r in sums.collect()}


def _matrices(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array([key[k] for key in sums], pa.int32()) for k in (0, 1)]
    return pa.record_batch([*columns, pa.array([np.ascontiguousarray(m).tobytes() for m in sums.values()], pa.binary())], ["horizon", "period", "sums"])


def solve(sums: np.ndarray, strength: float) -> np.ndarray:
    """Ridge weights from summed products; the last row and column belong to the label."""
    scale = np.sqrt(np.diag(sums)[:-1] / sums[0, 0])
    scale[scale == 0] = 1
    products = sums[:-1, :-1] / np.outer(scale, scale) / sums[0, 0]
    return np.linalg.solve(products + strength * np.eye(len(scale)), sums[:-1, -1] / scale / sums[0, 0]) / scale


def loss(sums: np.ndarray, weights: np.ndarray) -> float:
    """Mean squared error of ``weights`` over the windows behind ``sums``."""
    errors = np.append(weights, -1.0)
    return float(errors @ sums @ errors / sums[0, 0])


class Setting(NamedTuple):
    """A ridge strength (None: the last close) with its training weights and its loss on the validation windows."""

    strength: float | None
    weights: np.ndarray
    loss: float


def relax(train: np.ndarray, validation: np.ndarray) -> list[Setting]:
    """Settings from the last close to ever weaker ridges, until the validation loss has stalled."""
    still = np.zeros(len(train) - 1)
    tried, best = [Setting(None, still, loss(validation, still))], 0
    for strength in STRENGTHS:
        weights = solve(train, strength)
        tried.append(Setting(strength, weights, loss(validation, weights)))
        if tried[-1].loss < tried[best].loss:
            best = len(tried) - 1
        elif len(tried) - 1 - best >= PATIENCE:
            break
    return tried


def best_setting(tried: Sequence[Setting]) -> Setting:
    """The lowest validation loss; the first wins ties."""
    return min(tried, key=lambda setting: setting.loss)


def tune(sums: dict[tuple[int, int], np.ndarray], strengths: Sequence[float | None] = (None, *STRENGTHS)) -> list[dict]:
    """Every setting fitted for all horizons on training windows (period 0) and judged on validation windows (period 1).

    ``loss`` is a setting's mean validation RMSE over the horizons; the lowest is ``chosen``, the first among equals.
    """
    entries, losses = [], []
    for number, strength in enumerate(strengths):
        fits = {h: _weights(sums[h, TRAIN], strength) for h, period in sums if period == TRAIN and (h, VALIDATION) in sums}
        rmse = {h: loss(sums[h, VALIDATION], weights) ** 0.5 for h, weights in fits.items()}
        losses.append(sum(rmse.values()) / len(rmse) if rmse else float("inf"))
        entries += [{"setting": number, "strength": strength, "horizon_days": h, "rmse": rmse[h], "loss": losses[-1]} for h in sorted(rmse)]
    return [{**entry, "chosen": entry["setting"] == losses.index(min(losses))} for entry in entries]


def _weights(sums: np.ndarray, strength: float | None) -> np.ndarray:
    return np.zeros(len(sums) - 1) if strength is None else solve(sums, strength)


def yearly_fits(sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Weights for each year after the first of ``sums``, from the labels known before it.

    The strength is the one that would have done best so far: each earlier year was predicted, with every strength, from
    the years before it.
    """
    settings, fits = (None, *STRENGTHS), {}
    errors, known = np.zeros(len(settings)), sums[min(sums)]
    for year in range(min(sums) + 1, max(sums) + 1):
        weights = [_weights(known, strength) for strength in settings]
        fits[year] = weights[int(errors.argmin())]
        if year in sums:
            errors += [loss(sums[year], w) * sums[year][0, 0] for w in weights]
            known = known + sums[year]
    return fits


def predict(series: Series, horizon: int, weights: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Prices ``horizon`` rows after the last row of the windows ``rows``."""
    move = np.clip(series.inputs[rows] @ weights, -MOVE_LIMITS[horizon], MOVE_LIMITS[horizon])
    return series.close[LENGTH - 1 :][rows] * (1 + move)


BACKTEST = "symbol string, test_year int, horizon_days int, n_train bigint, n bigint, model_rmse double, baseline_rmse double, skill double"


def backtest(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Errors of forecasters that were refitted before each year, beside those of the last close.

    ``bars`` are combined bars without look-ahead (symbol, date, OHLCV, market panel).  One row per symbol, year and
    horizon with at least one window in the year and one label before it.
    """
    rows = sorted_by_symbol(bars)
    sums = defaultdict(dict)
    for (horizon, year), matrix in sum_products(rows, label_years, horizons).items():
        sums[horizon][year] = matrix
    tested = {horizon: yearly_fits(by_year) for horizon, by_year in sums.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in _series(batches):
            found = []
            for horizon in horizons:
                known, own = label_years(series, horizon), years(series.dates[LENGTH - 1 : len(series.dates) - horizon])
                actual = series.close[LENGTH - 1 + horizon :]
                for year in np.unique(own).tolist():
                    used, n_train = np.flatnonzero(own == year), int((known < year).sum())
                    if n_train:
                        model = _rmse(predict(series, horizon, tested[horizon][year], used) - actual[used])
                        still = _rmse(series.close[LENGTH - 1 :][used] - actual[used])
                        found.append((series.symbol, year, horizon, n_train, len(used), model, still, 1 - model / still if still else None))
            columns = [*zip(*found, strict=True)] or [()] * 8
            types = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.float64()] * 3)
            names = [part.split()[0] for part in BACKTEST.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return rows.mapInArrow(measure, BACKTEST)


def holdout_errors(bars: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    """Errors over the test samples of all symbols: one row per horizon with ``n, rmse, mae, baseline_rmse``.

    A sample is a window inside the test split.  Errors are shares of the range that the label has over the symbol's
    training rows (a range of 0 counts as 1), so symbols of any price weigh the same; the baseline is the last close.
    """
    schema = "horizon_days int, n bigint, squares double, sizes double, still double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {horizon: np.zeros(4) for horizon in weights}
        for series in _series(batches):
            labelled = len(series.dates) - max(HORIZONS)
            splits = _split_of(np.arange(max(labelled, 0)), len(series.dates))
            train, first = int((splits == TRAIN).sum()), int((splits != TEST).sum()) + LENGTH - 1
            if not train or first >= labelled:
                continue
            last = np.arange(first, labelled)
            for horizon, own in weights.items():
                labels = series.close[horizon : train + horizon]
                span = np.ptp(labels) or 1.0
                actual = series.close[last + horizon]
                wrong = (predict(series, horizon, own, last - LENGTH + 1) - actual) / span
                still = (series.close[last] - actual) / span
                sums[horizon] += len(last), wrong @ wrong, np.abs(wrong).sum(), still @ still
        columns = [*zip(*[(horizon, int(found[0]), *found[1:]) for horizon, found in sums.items() if found[0]], strict=True)] or [()] * 5
        types = (pa.int32(), pa.int64(), *[pa.float64()] * 3)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [part.split()[0] for part in schema.split(", ")])

    total = sorted_by_symbol(bars).mapInArrow(measure, schema).groupBy("horizon_days").agg(*[F.sum(c).alias(c) for c in ("n", "squares", "sizes", "still")])
    return total.select(
        "horizon_days", "n", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), (F.col("sizes") / F.col("n")).alias("mae"),
        F.sqrt(F.col("still") / F.col("n")).alias("baseline_rmse"),
    )


def _rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(errors**2)))
