"""Judging stored forecasts by later prices, and taking splits out of bars."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidemark.jobs import serving as jobs
from tidemark.operators import serving, splits

BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint"
PREDICTIONS = "symbol string, as_of date, horizon_days int, predicted_price double, model_version string"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def bars_of(spark, closes, symbol="A"):
    return spark.createDataFrame([(symbol, day(n), c, c, c, c, 100) for n, c in enumerate(closes)], BARS)


@pytest.mark.parametrize(("job", "sql", "key"), [
    (jobs.forecast_intervals, jobs.FORECAST_INTERVALS_SQL, ["symbol", "model_version", "horizon_days", "as_of"]),
    (jobs.promote_models, jobs.PROMOTE_MODELS_SQL, ["symbol", "model_version"]),
    (jobs.audit_served_forecasts, jobs.AUDIT_SERVED_FORECASTS_SQL, ["request_id", "horizon_days"]),
    (jobs.adjust_splits, jobs.ADJUST_SPLITS_SQL, ["symbol", "date"]),
], ids=["forecast_intervals", "promote_models", "audit_served_forecasts", "adjust_splits"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key)


def test_an_interval_uses_only_errors_known_on_its_date(spark):
    """Errors of 1, 2, .. at one day ahead: nine are known on day 9, and the ninth smallest is the width."""
    predictions = spark.createDataFrame([("A", day(n), 1, 101.0 + n, "v") for n in range(12)], PREDICTIONS)
    found = {r.as_of: r for r in serving.forecast_intervals(predictions, bars_of(spark, [100.0] * 12)).collect()}
    assert (found[day(8)].n_calibration, found[day(8)].lower) == (8, None)
    assert (found[day(9)].n_calibration, found[day(9)].upper - found[day(9)].predicted_price) == (9, 9.0)
    assert found[day(9)].covered is False and found[day(8)].covered is None and found[day(11)].covered is None


def test_the_better_version_serves_and_the_newest_without_common_cases(spark):
    rows = [("A", day(0), 1, 100.5, "old"), ("A", day(0), 1, 103.0, "young"), ("A", day(1), 1, 100.0, "young")]
    rows += [("B", day(0), 1, None, "old"), ("B", day(0), 1, 1.0, "young")]
    found = {(r.symbol, r.model_version): (r.n_common, r.rmse, r.serving) for r in serving.promote_models(spark.createDataFrame(rows, PREDICTIONS), bars_of(spark, [100.0] * 4)).collect()}
    assert found == {("A", "old"): (1, 0.5, True), ("A", "young"): (1, 3.0, False), ("B", "old"): (0, None, False), ("B", "young"): (0, None, True)}


def test_a_request_is_answered_with_what_was_known(spark):
    """A version made at noon answers no request of the morning, and no prediction answers one of its own day."""
    predictions = spark.createDataFrame(
        [("A", day(0), 1, 99.0, "20240101_000000"), ("A", day(2), 1, 98.0, "20240101_000000"), ("A", day(2), 1, 97.0, "20240104_120000"), ("A", day(9), 1, 1.0, "latest")],
        PREDICTIONS,
    )
    asked = ["2024-01-01 23:59:59", "2024-01-02 00:00:00", "2024-01-03 10:00:00", "2024-01-04 11:59:59", "2024-01-04 12:00:00", "2024-06-01 00:00:00"]
    requests = spark.createDataFrame([(n, " a ", 1, at) for n, at in enumerate(asked)], "request_id bigint, symbol string, days_ahead int, requested_at string")
    requests = requests.withColumn("requested_at", requests.requested_at.cast("timestamp"))
    found = {r.request_id: (r.status, r.predicted_price, r.error) for r in serving.audit_served_forecasts(requests, predictions, bars_of(spark, [100.0] * 3)).collect()}
    assert found == {
        0: ("no_forecast", None, None), 1: ("scored", 99.0, -1.0), 2: ("scored", 99.0, -1.0),
        3: ("pending", 98.0, None), 4: ("pending", 97.0, None), 5: ("pending", 97.0, None),
    }
    assert serving.audit_served_forecasts(requests.limit(0), predictions, bars_of(spark, [1.0])).count() == 0


def test_splits_leave_other_returns_alone(spark):
    marked = splits.find_splits(bars_of(spark, [100.0, 102.0, 51.0, 52.0, 520.0, 530.0]))
    found = splits.adjust_splits(marked).orderBy("date").collect()
    assert [r.split_factor for r in found] == [1, 1, 2, 1, 0.1, 1]
    assert [round(r.adj_close, 6) for r in found] == [500, 510, 510, 520, 520, 530]
    assert [round(r.adj_volume, 6) for r in found] == [20, 20, 10, 10, 100, 100]
