"""Panel, combined and preprocessed stages and context features against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.jobs import market

KEY = ["symbol", "date"]

CASES = [
    ("build_indicator_panel", market.build_indicator_panel, market.BUILD_INDICATOR_PANEL_SQL, ["date"]),
    ("combine_market_data", market.combine_market_data, market.COMBINE_MARKET_DATA_SQL, KEY),
    ("date_overlap", market.date_overlap, market.DATE_OVERLAP_SQL, ["symbol"]),
    ("preprocess_series", market.preprocess_series, market.PREPROCESS_SERIES_SQL, KEY),
    ("relative_strength", market.relative_strength, market.RELATIVE_STRENGTH_SQL, KEY),
    ("rolling_correlation", market.rolling_correlation, market.ROLLING_CORRELATION_SQL, KEY),
    ("macro_features", market.macro_features, market.MACRO_FEATURES_SQL, KEY),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key, rel=1e-7, abs_=1e-9)


def test_nan_prices_are_missing_values_and_the_feature_table_still_builds(spark):
    import datetime as dt
    import math

    from tidemark.operators.alignment import indicator_panel
    from tidemark.plans import features

    start = dt.date(2024, 1, 1)
    closes = [100.0 + i for i in range(40)]
    closes[10] = math.nan
    rows = [("A", start + dt.timedelta(days=i), c, c + 1.0, c - 1.0, c, 1000 + i) for i, c in enumerate(closes)]
    rows += [("B", start + dt.timedelta(days=i), 5.0, 6.0, 4.0, 5.0, 10) for i in range(3)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume bigint")
    quotes = spark.createDataFrame(
        [("spy", start + dt.timedelta(days=i), math.nan if i == 2 else 400.0 + i) for i in range(40)],
        "indicator string, date date, value double",
    )
    combined = features.combine(bars, indicator_panel(quotes))
    got = {(r.symbol, r.date): r for r in combined.collect()}
    assert got[("A", start + dt.timedelta(days=10))].close == 109.0
    assert got[("A", start + dt.timedelta(days=2))].spy == 401.0
    assert not any(math.isnan(r.close) or math.isnan(r.spy) for r in got.values())
    table = features.feature_table(features.preprocess(combined))
    assert table.count() == 43
