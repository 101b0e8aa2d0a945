"""Jobs that judge stored forecasts by the prices that came: intervals, the version to serve, answered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.forecasts import NEAREST_CTE, predictions_of
from tidemark.jobs.series import bars_of
from tidemark.operators import serving, splits
from tidemark.session import run_folder
from tidemark.sources.bars import with_bars
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table

ACTUALS_CTE = """act AS (
  SELECT p.*, t.close AS actual, t.date AS known_on
  FROM (SELECT DISTINCT symbol, model_version, horizon_days, as_of, predicted_price FROM model_predictions) AS p
  LEFT JOIN (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM b) AS a
    ON a.symbol = p.symbol AND a.date = p.as_of
  LEFT JOIN (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM b) AS t
    ON t.symbol = p.symbol AND t.place = a.place + p.horizon_days)"""


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every stored forecast a 90% interval from the model's own earlier errors, and say whether the price fell inside."""
    return serving.forecast_intervals(predictions_of(spark, tables_dir), bars_of(spark, tables_dir))


FORECAST_INTERVALS_SQL = with_bars(
    """SELECT symbol, model_version, horizon_days, as_of, predicted_price, n AS n_calibration,
  predicted_price - width AS lower, predicted_price + width AS upper, abs(predicted_price - actual) <= width AS covered
FROM (SELECT *, CASE WHEN r <= n THEN errors[r] END AS width FROM (SELECT *, len(errors) AS n, (9 * (len(errors) + 1) + 9) // 10 AS r FROM cal))""",
    ACTUALS_CTE,
    """cal AS (
  SELECT q.symbol, q.model_version, q.horizon_days, q.as_of, q.predicted_price, q.actual,
    coalesce(list_sort(list(abs(e.predicted_price - e.actual)) FILTER (e.actual IS NOT NULL)), []) AS errors
  FROM act AS q LEFT JOIN act AS e ON e.symbol = q.symbol AND e.model_version = q.model_version AND e.horizon_days = q.horizon_days
    AND e.known_on <= q.as_of AND e.predicted_price IS NOT NULL
  GROUP BY ALL)""",
)


def promote_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the model version to serve per symbol by its errors on the cases that all versions predicted, and store the
    errors in a registry table."""
    judged = serving.promote_models(predictions_of(spark, tables_dir), bars_of(spark, tables_dir))
    return overwrite_table(judged, f"{run_folder(spark, 'promote_models')}/model_registry")


PROMOTE_MODELS_SQL = with_bars(
    """SELECT symbol, model_version, n_common, rmse,
  model_version = max(CASE WHEN rmse IS NULL OR rmse - least_rmse <= 1e-9 * rmse THEN model_version END) OVER (PARTITION BY symbol) AS serving
FROM (SELECT *, min(rmse) OVER (PARTITION BY symbol) AS least_rmse FROM (
  SELECT v.symbol, v.model_version, count(s.as_of) AS n_common, sqrt(avg((s.predicted_price - s.actual) ** 2)) AS rmse
  FROM (SELECT DISTINCT symbol, model_version FROM model_predictions) AS v
  LEFT JOIN shared AS s USING (symbol, model_version) GROUP BY v.symbol, v.model_version))""",
    ACTUALS_CTE,
    """shared AS (
  SELECT * FROM act AS a WHERE predicted_price IS NOT NULL AND actual IS NOT NULL
    AND (SELECT count(*) FROM act AS o WHERE o.symbol = a.symbol AND o.as_of = a.as_of AND o.horizon_days = a.horizon_days
      AND o.predicted_price IS NOT NULL AND o.actual IS NOT NULL)
      = (SELECT count(DISTINCT model_version) FROM model_predictions AS m WHERE m.symbol = a.symbol))""",
)


def audit_served_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all forecast requests with what was known when each arrived, and show how far the answers were from the prices."""
    requests = read_table(spark, tables_dir, "forecast_requests")
    return serving.audit_served_forecasts(requests, predictions_of(spark, tables_dir), bars_of(spark, tables_dir))


AUDIT_SERVED_FORECASTS_SQL = with_bars(
    """SELECT s.request_id, s.horizon_days, s.symbol,
  CASE WHEN f.as_of IS NULL THEN 'no_forecast' WHEN f.actual IS NULL THEN 'pending' ELSE 'scored' END AS status,
  f.as_of, f.model_version, f.predicted_price, f.actual, f.predicted_price - f.actual AS error
FROM snapped AS s JOIN (SELECT request_id, requested_at AT TIME ZONE 'UTC' AS at_utc FROM forecast_requests) AS q USING (request_id)
LEFT JOIN act AS f ON f.symbol = s.symbol AND f.horizon_days = s.horizon_days AND f.predicted_price IS NOT NULL
  AND f.as_of < CAST(at_utc AS DATE) AND try_strptime(f.model_version, '%Y%m%d_%H%M%S') <= at_utc
QUALIFY row_number() OVER (PARTITION BY s.request_id, s.horizon_days ORDER BY f.as_of DESC NULLS LAST, f.model_version DESC) = 1""",
    ACTUALS_CTE,
    NEAREST_CTE,
)


def adjust_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find share splits in the unadjusted bars, store them, and restate earlier prices and volumes."""
    out = run_folder(spark, "adjust_splits")
    marked = overwrite_table(splits.find_splits(bars_of(spark, tables_dir)), f"{out}/marked_bars")
    overwrite_table(marked.where("split_factor <> 1").select("symbol", "date", "split_factor"), f"{out}/splits")
    return splits.adjust_splits(marked)


ADJUST_SPLITS_SQL = with_bars(
    """SELECT symbol, date, split_factor, open / shares AS adj_open, high / shares AS adj_high, low / shares AS adj_low,
  close / shares AS adj_close, volume * shares AS adj_volume
FROM (SELECT *, coalesce(product(split_factor) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS shares FROM marked)""",
    """marked AS (
  SELECT *, coalesce((SELECT max(f) FROM (SELECT unnest([2, 3, 4, 5, 10, 20, 1/2, 1/3, 1/4, 1/5, 1/10, 1/20]) AS f) WHERE abs(q / f - 1) <= 0.1), 1.0) AS split_factor
  FROM (SELECT *, CASE WHEN date - lag(date) OVER w <= 10 AND lag(close) OVER w > 0 AND close > 0 THEN lag(close) OVER w / close END AS q
    FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)))""",
)
