"""Forecast, evaluation and run-report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.sources import run_metrics
from tidemark.jobs import evaluation, forecasts, runs

PRED_KEY = ["symbol", "as_of", "horizon_days", "model_version"]
GROUP = ["symbol", "model_version", "horizon_days"]

CASES = [
    ("nearest_horizon", forecasts.nearest_horizon, forecasts.NEAREST_HORIZON_SQL, ["request_id", "horizon_days"]),
    ("clamp_forecast", forecasts.clamp_forecast, forecasts.CLAMP_FORECAST_SQL, PRED_KEY),
    ("percent_to_price", forecasts.percent_to_price, forecasts.PERCENT_TO_PRICE_SQL, PRED_KEY),
    ("daily_forecast", forecasts.daily_forecast, forecasts.DAILY_FORECAST_SQL, ["symbol", "horizon_days"]),
    ("forecast_bands", forecasts.forecast_bands, forecasts.FORECAST_BANDS_SQL, ["symbol", "position"]),
    ("forecast_change", forecasts.forecast_change, forecasts.FORECAST_CHANGE_SQL, ["symbol", "horizon_days"]),
    ("answer_forecast_requests", forecasts.answer_forecast_requests, forecasts.ANSWER_FORECAST_REQUESTS_SQL,
     ["request_id", "horizon_days"]),
    ("regression_metrics", evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL, GROUP),
    ("unscaled_metrics", evaluation.unscaled_metrics, evaluation.UNSCALED_METRICS_SQL, GROUP),
    ("price_space_metrics", evaluation.price_space_metrics, evaluation.PRICE_SPACE_METRICS_SQL, GROUP),
    ("last_close_baseline", evaluation.last_close_baseline, evaluation.LAST_CLOSE_BASELINE_SQL, GROUP),
    ("read_run_metrics", runs.read_run_metrics, runs.READ_RUN_METRICS_SQL, None),
    ("latest_run", runs.latest_run, runs.LATEST_RUN_SQL, None),
    ("metric_history", runs.metric_history, runs.METRIC_HISTORY_SQL, None),
    ("horizon_comparison", runs.horizon_comparison, runs.HORIZON_COMPARISON_SQL, ["horizon"]),
    ("relative_scores", runs.relative_scores, runs.RELATIVE_SCORES_SQL, ["horizon"]),
    ("metrics_report", runs.metrics_report, runs.METRICS_REPORT_SQL, None),
    ("write_run_metrics", runs.write_run_metrics, runs.WRITE_RUN_METRICS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key, rel=1e-9, abs_=1e-9)


def test_store_keeps_runs_and_replaces_one_version(spark, tmp_path):
    store = str(tmp_path / "store")

    def run(version, mse):
        return spark.createDataFrame([(version, "1d", mse, 1.0, 1.0, 0.5)], "version string, horizon string, mse double, rmse double, mae double, r2 double")

    run_metrics.append_runs(run("20250101_120000", 1.0), store)
    run_metrics.append_runs(run("20250102_120000", 2.0), store)
    stored = run_metrics.append_runs(run("20250101_120000", 3.0), store).collect()
    assert sorted((r.version, r.mse) for r in stored) == [("20250101_120000", 3.0), ("20250102_120000", 2.0)]
