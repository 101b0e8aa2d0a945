"""Cleaning, calendar and history jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidemark.jobs import calendars, cleaning, history

KEY = ["symbol", "date"]

CASES = [
    ("forward_fill", cleaning.forward_fill, cleaning.FORWARD_FILL_SQL, KEY),
    ("backward_fill", cleaning.backward_fill, cleaning.BACKWARD_FILL_SQL, KEY),
    ("fill_gaps", cleaning.fill_gaps, cleaning.FILL_GAPS_SQL, KEY),
    ("mean_fill", cleaning.mean_fill, cleaning.MEAN_FILL_SQL, KEY),
    ("median_impute", cleaning.median_impute, cleaning.MEDIAN_IMPUTE_SQL, KEY),
    ("clip_extremes", cleaning.clip_extremes, cleaning.CLIP_EXTREMES_SQL, KEY),
    ("missing_profile", cleaning.missing_profile, cleaning.MISSING_PROFILE_SQL, ["symbol", "column"]),
    ("column_profile", cleaning.column_profile, cleaning.COLUMN_PROFILE_SQL, ["symbol", "feature"]),
    ("trading_calendar", calendars.trading_calendar, calendars.TRADING_CALENDAR_SQL, ["date"]),
    ("flag_trading_days", calendars.flag_trading_days, calendars.FLAG_TRADING_DAYS_SQL, KEY),
    ("add_trading_days", calendars.add_trading_days, calendars.ADD_TRADING_DAYS_SQL, ["symbol", "n"]),
    ("price_history", history.price_history, history.PRICE_HISTORY_SQL, KEY),
    ("history_overlays", history.history_overlays, history.HISTORY_OVERLAYS_SQL, KEY),
    ("volatility_series", history.volatility_series, history.VOLATILITY_SERIES_SQL, KEY),
    ("dashboard_view", history.dashboard_view, history.DASHBOARD_VIEW_SQL, KEY),
    ("period_summary", history.period_summary, history.PERIOD_SUMMARY_SQL, ["symbol"]),
    ("trailing_risk_return", history.trailing_risk_return, history.TRAILING_RISK_RETURN_SQL, ["symbol"]),
    ("scoring_readiness", history.scoring_readiness, history.SCORING_READINESS_SQL, ["symbol"]),
    ("resample_bars", history.resample_bars, history.RESAMPLE_BARS_SQL, ["symbol", "interval", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key)
