"""Payload triage and decoding against reference SQL, plus a round trip from bars to bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.compare import assert_same
from tidemark.jobs import payloads as jobs
from tidemark.sources import payloads as pl

CASES = [
    ("triage_payloads", jobs.triage_payloads, jobs.TRIAGE_PAYLOADS_SQL, None),
    ("parse_bars", jobs.parse_bars, jobs.PARSE_BARS_SQL, ["payload_id", "date"]),
    ("parse_fx", jobs.parse_fx, jobs.PARSE_FX_SQL, ["payload_id", "date"]),
    ("parse_economic", jobs.parse_economic, jobs.PARSE_ECONOMIC_SQL, None),
    ("valid_dates", jobs.valid_dates, jobs.VALID_DATES_SQL, ["payload_id", "date"]),
    ("ingest_payloads", jobs.ingest_payloads, jobs.INGEST_PAYLOADS_SQL, ["symbol", "interval", "date"]),
    ("bar_revisions", jobs.bar_revisions, jobs.BAR_REVISIONS_SQL, ["symbol", "date", "fetched_at"]),
    ("reconcile_bar_sources", jobs.reconcile_bar_sources, jobs.RECONCILE_BAR_SOURCES_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, key=key)


def test_bars_round_trip_through_bodies(spark):
    # Bodies made up for the test: two daily entries, one with a missing volume and one non-numeric close.
    entries = {
        "2024-07-02": {"1. open": "10.5", "2. high": "11", "3. low": "10", "4. close": "10.75", "5. volume": "1200.9"},
        "2024-07-01": {"1. open": "10", "2. high": "10.6", "3. low": "9.9", "4. close": "10.5"},
        "2024-06-28": {"1. open": "9", "2. high": "9.5", "3. low": "8.9", "4. close": "n/a", "5. volume": "5"},
    }
    body = json.dumps({"Meta Data": {"2. Symbol": "TEST"}, "Time Series (Daily)": entries})
    rows = [
        (1, "TEST", "TIME_SERIES_DAILY", dt.datetime(2024, 7, 3), body),
        (1, "TEST", "TIME_SERIES_DAILY", dt.datetime(2024, 7, 3), body),
        (2, "TEST", "TIME_SERIES_DAILY", dt.datetime(2024, 7, 4), '{"Note": "Thank you. Our standard API call frequency is 5 calls per minute."}'),
        (3, "TEST", "TIME_SERIES_DAILY", dt.datetime(2024, 7, 4), '{"Time Series (Daily)": {"2024-07-01": {"1. open": '),
    ]
    df = spark.createDataFrame(rows, "payload_id long, symbol string, function string, fetched_at timestamp, body string")
    status = {r.payload_id: r.status for r in pl.triage_payloads(df).collect()}
    assert status == {1: "ok", 2: "rate_limit", 3: "invalid_json"}
    got = {r.date_text: r for r in pl.parse_bars(df).collect()}
    assert set(got) == set(entries)
    assert got["2024-07-02"].volume == 1200 and got["2024-07-02"].close == 10.75
    assert got["2024-07-01"].volume == 0 and got["2024-07-01"].valid
    assert not got["2024-06-28"].valid and got["2024-06-28"].open is None
    winners = pl.newest_bars(pl.parse_bars(df).where("valid")).collect()
    assert sorted(r.date.isoformat() for r in winners) == ["2024-07-01", "2024-07-02"]


def test_a_malformed_entry_leaves_the_others(spark):
    # Bodies made up for the test: entries that are text, null or a list instead of an object.
    good = {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10.5", "5. volume": "7"}
    series = {"2024-07-01": good, "2024-07-02": "cut", "2024-07-03": None, "2024-07-04": [1], "2024-07-05": good}
    body = json.dumps({"Meta Data": {"2. Symbol": "TEST"}, "Time Series (Daily)": series})
    rows = [(1, "TEST", "TIME_SERIES_DAILY", dt.datetime(2024, 7, 6), body)]
    df = spark.createDataFrame(rows, "payload_id long, symbol string, function string, fetched_at timestamp, body string")
    got = {r.date_text: (r.valid, r.close) for r in pl.parse_bars(df).collect()}
    assert got == {d: (True, 10.5) if v is good else (False, None) for d, v in series.items()}


def test_only_strict_json_objects_are_accepted(spark):
    """Bodies made up for the test, good ones first."""
    good = ['{"data": []}', ' \n{"a": {"b": "c\\n\\u00e9 ]}"}}\t', "{}", '{"a": "x", "a": 1, "k": null}']
    bad = [
        '{"data": []} ] <html>cut',
        "{'data': []}",
        '{"data": "line\nbreak"}',
        '{"data": []} {"data": []}',
        '{"data": []}, "more": {}',
        '{"data": []',
        '[{"data": []}]',
        "null",
        "",
        "<html></html>",
        None,
    ]
    rows = spark.createDataFrame([(k, body) for k, body in enumerate([*good, *bad])], "id int, body string")
    found = {r.id: r.ok for r in rows.select("id", pl.is_json_object(rows.body).alias("ok")).collect()}
    assert found == {k: k < len(good) for k in range(len(good) + len(bad))}
