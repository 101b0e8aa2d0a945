"""Forecast jobs: stored model predictions turned into served forecasts, and
forecast requests answered from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.calendars import HOLIDAYS_CTE
from tidemark.jobs.series import bars_of
from tidemark.jobs.sqltext import div
from tidemark.operators import forecast
from tidemark.session import run_folder
from tidemark.sources.bars import with_bars
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table


def predictions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def forecasts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.daily_forecast(predictions_of(spark, tables_dir), bars_of(spark, tables_dir))


def nearest_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snap each request's days ahead to the nearest served horizon; null means all three."""
    return forecast.nearest_horizon(read_table(spark, tables_dir, "forecast_requests"))


NEAREST_CTE = """snapped AS (
  SELECT request_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, days_ahead, CAST(h AS INTEGER) AS horizon_days
  FROM forecast_requests, unnest(CASE
    WHEN days_ahead IS NULL THEN [1, 3, 7]
    WHEN abs(days_ahead - 1) <= abs(days_ahead - 3) AND abs(days_ahead - 1) <= abs(days_ahead - 7) THEN [1]
    WHEN abs(days_ahead - 3) <= abs(days_ahead - 7) THEN [3]
    ELSE [7] END) t(h)
)"""

NEAREST_HORIZON_SQL = "WITH " + NEAREST_CTE + "\nSELECT * FROM snapped"


_LIMIT = "(0.05 * least(horizon_days, 1) + 0.03 * greatest(0, horizon_days - 1))"
_DISTINCT_PREDICTIONS = (
    "p AS (SELECT DISTINCT symbol, as_of, horizon_days, model_version, predicted_price FROM model_predictions)"
)


def clamp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit each prediction's move from its as-of close to 5%, 11% and 23% for 1, 3 and 7 days."""
    return forecast.clamp_forecast(predictions_of(spark, tables_dir), bars_of(spark, tables_dir))


CLAMP_FORECAST_SQL = with_bars(
    f"""
SELECT symbol, as_of, horizon_days, model_version, clamped, coalesce(clamped <> predicted_price, false) AS clamped_flag
FROM (
  SELECT p.*, CASE WHEN predicted_price IS NULL THEN NULL
    ELSE greatest(b.close * (1 - {_LIMIT}), least(predicted_price, b.close * (1 + {_LIMIT}))) END AS clamped
  FROM p JOIN b ON b.symbol = p.symbol AND b.date = p.as_of
)""",
    _DISTINCT_PREDICTIONS,
)


def percent_to_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read predictions as percent moves from the as-of close and convert them back to prices."""
    return forecast.percent_to_price(predictions_of(spark, tables_dir), bars_of(spark, tables_dir))


PERCENT_TO_PRICE_SQL = with_bars(
    f"""
SELECT symbol, as_of, horizon_days, model_version, pct, c * (1 + pct / 100) AS price FROM (
  SELECT p.*, b.close AS c, 100 * ({div('predicted_price', 'b.close')} - 1) AS pct
  FROM p JOIN b ON b.symbol = p.symbol AND b.date = p.as_of
)""",
    _DISTINCT_PREDICTIONS,
)


def daily_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped, rounded and dated 1, 3 and 7 trading-day forecasts per symbol; writes the forecast table."""
    out = run_folder(spark, "daily_forecast")
    return overwrite_table(forecasts_of(spark, tables_dir), f"{out}/forecasts")


FORECAST_CTES = (
    "lastb AS (SELECT symbol, max(date) AS last_price_date, arg_max(close, date) AS last_price FROM b GROUP BY symbol)",
    "ver AS (SELECT symbol, max(model_version) AS model_version FROM model_predictions GROUP BY symbol)",
    """newest_as_of AS (SELECT p.symbol, max(p.as_of) AS as_of FROM model_predictions p
  JOIN ver v ON v.symbol = p.symbol AND v.model_version = p.model_version GROUP BY p.symbol)""",
    """ph AS (SELECT p.symbol, p.model_version, p.horizon_days, max(p.predicted_price) AS pred FROM model_predictions p
  JOIN ver v ON v.symbol = p.symbol AND v.model_version = p.model_version
  JOIN newest_as_of a ON a.symbol = p.symbol AND a.as_of = p.as_of
  WHERE p.horizon_days IN (1, 3, 7) GROUP BY p.symbol, p.model_version, p.horizon_days)""",
    "years AS (SELECT CAST(y AS INTEGER) AS y FROM (SELECT min(last_price_date) AS s, max(last_price_date) AS e FROM lastb), range(year(s), year(e) + 2) t(y))",
    HOLIDAYS_CTE,
    """cal AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min(last_price_date) AS s, max(last_price_date) AS e FROM lastb),
    range(s::TIMESTAMP, e::TIMESTAMP + INTERVAL 40 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM hol)
)""",
    f"""fc AS (
  SELECT ph.symbol, CAST(ph.horizon_days AS INTEGER) AS horizon_days, CAST(ph.horizon_days AS INTEGER) AS trading_days,
    round_even(CASE WHEN pred IS NULL THEN NULL ELSE
      greatest(l.last_price * (1 - {_LIMIT}), least(pred, l.last_price * (1 + {_LIMIT}))) END, 2) AS predicted_price,
    (SELECT date FROM (SELECT date, row_number() OVER (ORDER BY date) AS k FROM cal WHERE cal.date > l.last_price_date
       AND cal.date <= l.last_price_date + 40) WHERE k = ph.horizon_days) AS prediction_date,
    l.last_price, l.last_price_date, 'LSTM (Multi-horizon)' AS model_type, ph.model_version
  FROM ph JOIN lastb l ON l.symbol = ph.symbol
)""",
)

DAILY_FORECAST_SQL = with_bars("SELECT * FROM fc", *FORECAST_CTES)


def forecast_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Illustrative forecast path per symbol: latest price, then each horizon with widening bands."""
    return forecast.forecast_bands(forecasts_of(spark, tables_dir))


FORECAST_BANDS_SQL = with_bars(
    """
SELECT symbol, position, date, price, price * (1 - 0.015 * position) AS lower, price * (1 + 0.02 * position) AS upper FROM (
  SELECT DISTINCT symbol, 0 AS position, last_price_date AS date, last_price AS price FROM fc
  UNION ALL
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY horizon_days) AS INTEGER), prediction_date, predicted_price FROM fc
)""",
    *FORECAST_CTES,
)


def forecast_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute and percent change of each forecast from the last price."""
    return forecast.forecast_change(forecasts_of(spark, tables_dir))


FORECAST_CHANGE_SQL = with_bars(
    f"""SELECT symbol, horizon_days, predicted_price - last_price AS change,
  100 * {div('predicted_price - last_price', 'last_price')} AS pct_change FROM fc""",
    *FORECAST_CTES,
)


def answer_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each request with the forecast rows of its normalised symbol and snapped horizons."""
    snapped = forecast.nearest_horizon(read_table(spark, tables_dir, "forecast_requests"))
    return forecast.answer_requests(snapped, forecasts_of(spark, tables_dir))


ANSWER_FORECAST_REQUESTS_SQL = with_bars(
    """SELECT s.request_id, s.horizon_days, s.symbol, fc.symbol IS NOT NULL AS found,
  fc.predicted_price, fc.prediction_date, fc.last_price
FROM snapped s LEFT JOIN fc ON fc.symbol = s.symbol AND fc.horizon_days = s.horizon_days""",
    *FORECAST_CTES,
    NEAREST_CTE,
)
