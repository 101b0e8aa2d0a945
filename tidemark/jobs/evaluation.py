"""Forecast error jobs: stored predictions against realised closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.series import bars_of
from tidemark.operators import evaluation
from tidemark.sources.bars import with_bars
from tidemark.sources.tables import read_table


def pairs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_pairs(read_table(spark, tables_dir, "model_predictions"), bars_of(spark, tables_dir))


PAIRS_CTES = (
    "bn AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM b)",
    """pr AS (SELECT DISTINCT symbol, as_of, horizon_days, model_version, predicted_price
  FROM model_predictions WHERE predicted_price IS NOT NULL)""",
    """pairs AS (
  SELECT pr.symbol, pr.model_version, pr.horizon_days, pr.predicted_price AS p, t.close AS y, a.close AS base
  FROM pr JOIN bn a ON a.symbol = pr.symbol AND a.date = pr.as_of
  JOIN bn t ON t.symbol = pr.symbol AND t.rn = a.rn + pr.horizon_days
)""",
)

_R2 = """CASE WHEN count(*) * var_pop(y) = 0 THEN (CASE WHEN sum((p - y) * (p - y)) = 0 THEN 1.0 ELSE 0.0 END)
  ELSE 1 - sum((p - y) * (p - y)) / (count(*) * var_pop(y)) END"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of stored predictions per symbol, model version and horizon."""
    return evaluation.regression_metrics(pairs_of(spark, tables_dir))


REGRESSION_METRICS_SQL = with_bars(
    f"""SELECT symbol, model_version, horizon_days, count(*) AS n, avg((p - y) * (p - y)) AS mse,
  sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae, {_R2} AS r2
FROM pairs GROUP BY symbol, model_version, horizon_days""",
    *PAIRS_CTES,
)


def unscaled_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-unit errors with mean absolute percentage error and R squared floored at zero."""
    return evaluation.unscaled_metrics(pairs_of(spark, tables_dir))


UNSCALED_METRICS_SQL = with_bars(
    f"""SELECT symbol, model_version, horizon_days, avg((p - y) * (p - y)) AS mse,
  sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  100 * avg(abs(CASE WHEN y = 0 THEN (CASE WHEN p - y > 0 THEN 'inf'::DOUBLE WHEN p - y < 0 THEN '-inf'::DOUBLE END) ELSE (p - y) / y END)) AS mape,
  greatest(0.0, {_R2}) AS r2
FROM pairs GROUP BY symbol, model_version, horizon_days""",
    *PAIRS_CTES,
)


def price_space_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors aligned on symbol and date with a guarded percentage error and unfloored R squared."""
    return evaluation.price_space_metrics(pairs_of(spark, tables_dir))


PRICE_SPACE_METRICS_SQL = with_bars(
    f"""SELECT symbol, model_version, horizon_days, avg((p - y) * (p - y)) AS mse,
  sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  100 * avg(abs(p - y) / greatest(1e-4, abs(y))) AS mape, {_R2} AS r2
FROM pairs GROUP BY symbol, model_version, horizon_days""",
    *PAIRS_CTES,
)


def last_close_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's RMSE beside the RMSE of predicting the last close, and the skill ratio."""
    return evaluation.last_close_baseline(pairs_of(spark, tables_dir))


LAST_CLOSE_BASELINE_SQL = with_bars(
    """SELECT symbol, model_version, horizon_days, n, model_rmse, baseline_rmse,
  CASE WHEN baseline_rmse <> 0 THEN 1 - model_rmse / baseline_rmse END AS skill
FROM (SELECT symbol, model_version, horizon_days, count(*) AS n,
  sqrt(avg((p - y) * (p - y))) AS model_rmse, sqrt(avg((base - y) * (base - y))) AS baseline_rmse
  FROM pairs GROUP BY symbol, model_version, horizon_days)""",
    *PAIRS_CTES,
)
