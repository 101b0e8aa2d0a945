"""Input that once ended a job or was taken for good (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F
from tidemark.operators.columns import normalize_columns
from tidemark.sources.payloads import triage_status
from tidemark.sources.run_metrics import stamp_to_timestamp


def test_close_that_is_no_number_becomes_null(spark):
    rows = spark.createDataFrame([("2024-01-02", "n/a"), ("2024-01-03", "7.5")], "Date string, Close string")
    assert [r.close for r in normalize_columns(rows).orderBy("date").collect()] == [None, 7.5]


def test_stamp_seconds_end_at_59(spark):
    stamps = spark.createDataFrame([("20250101_120060",), ("20250101_120059",)], "stamp string")
    found = [r[0] for r in stamps.select(stamp_to_timestamp(F.col("stamp"))).collect()]
    assert found[0] is None and found[1].second == 59


def test_text_behind_an_object_is_invalid(spark):
    good = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "1.5"}}}'
    rows = spark.createDataFrame([(good,), (good + "<html>cut",), (good + "," + good,)], "body string")
    assert [r[0] for r in rows.select(triage_status(F.col("body"))).collect()] == ["ok", "invalid_json", "invalid_json"]
