"""Per-bar feature jobs against their reference SQL, on the tiny and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.jobs import series

KEY = ["symbol", "date"]

CASES = [
    ("dedupe_bar_fetches", series.dedupe_bar_fetches, series.DEDUPE_BAR_FETCHES_SQL, KEY),
    ("daily_return", series.daily_return, series.DAILY_RETURN_SQL, KEY),
    ("return_volatility", series.return_volatility, series.RETURN_VOLATILITY_SQL, KEY),
    ("trading_gaps", series.trading_gaps, series.TRADING_GAPS_SQL, KEY),
    ("lags", series.lags, series.LAGS_SQL, KEY),
    ("sma", series.sma, series.SMA_SQL, KEY),
    ("price_volatility", series.price_volatility, series.PRICE_VOLATILITY_SQL, KEY),
    ("rate_of_change", series.rate_of_change, series.RATE_OF_CHANGE_SQL, KEY),
    ("momentum", series.momentum, series.MOMENTUM_SQL, KEY),
    ("price_changes", series.price_changes, series.PRICE_CHANGES_SQL, KEY),
    ("volume_stats", series.volume_stats, series.VOLUME_STATS_SQL, KEY),
    ("forward_labels", series.forward_labels, series.FORWARD_LABELS_SQL, KEY),
    ("drop_unlabeled", series.drop_unlabeled, series.DROP_UNLABELED_SQL, KEY),
    ("log_price", series.log_price, series.LOG_PRICE_SQL, KEY),
    ("calendar_features", series.calendar_features, series.CALENDAR_FEATURES_SQL, KEY),
    ("cyclical_features", series.cyclical_features, series.CYCLICAL_FEATURES_SQL, KEY),
    ("interaction_features", series.interaction_features, series.INTERACTION_FEATURES_SQL, KEY),
    ("price_volume_ratios", series.price_volume_ratios, series.PRICE_VOLUME_RATIOS_SQL, KEY),
    ("candle_features", series.candle_features, series.CANDLE_FEATURES_SQL, KEY),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key)
