"""The trading day audit against reference SQL, holiday rules, and a network file against a plain loop."""

from __future__ import annotations

import datetime as dt
import json
import math
from statistics import median

import pytest

from tests.compare import assert_same
from tidemark.jobs import calendars
from tidemark.operators.calendars import audit_trading_days
from tidemark.sources.holidays import danish_holidays, easter_sunday, holiday_table


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_audit_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(calendars.audit_trading_days(spark, tables), calendars.AUDIT_TRADING_DAYS_SQL, tables, key=["symbol", "date"])


def test_easter_and_danish_holidays():
    known = {1981: (4, 19), 2008: (3, 23), 2019: (4, 21), 2024: (3, 31), 2025: (4, 20), 2038: (4, 25), 2049: (4, 18)}
    assert {year: (easter_sunday(year).month, easter_sunday(year).day) for year in known} == known
    days = danish_holidays(2023, 2024)
    assert dt.date(2023, 5, 5) in days and dt.date(2024, 4, 26) not in days and dt.date(2024, 5, 10) in days


def test_another_exchange_brings_its_own_table(spark, tmp_path):
    day = lambda k: dt.date(2024, 7, k)
    bars = spark.createDataFrame([("A", day(1), 1.0), ("A", day(4), None), ("A", day(5), 2.0), ("A", day(8), None)], "symbol string, date date, close double")
    found = {tuple(r) for r in audit_trading_days(bars, holiday_table(spark, [day(3), day(5)])).collect()}
    assert found == {("A", day(2), "missing"), ("A", day(4), "no_close"), ("A", day(5), "closed_day"), ("A", day(8), "no_close")}


def _expected(bars: list, length: int) -> dict:
    train = bars[: math.floor(len(bars) * 0.7)]
    closes, volumes = [b.close for b in train], [b.volume for b in train if b.volume is not None]
    low, high = min(closes), max(closes)
    scale = lambda x, lo, hi: (x - lo) / ((hi - lo) or 1)
    c = [scale(b.close, low, high) for b in bars]
    v = [scale(median(volumes) if b.volume is None else b.volume, min(volumes), max(volumes)) if volumes else 0.0 for b in bars]
    found = {}
    for end in range(length, len(bars) + 1):
        h = 0.0
        for place in range(end - length, end):
            h = math.tanh(0.5 * h + 0.8 * c[place] - 0.1 * v[place])
        for k in (1, 3, 7):
            found[bars[end - 1].date, k] = low + (c[end - 1] + 0.01 * k * h) * ((high - low) or 1)
    return found
