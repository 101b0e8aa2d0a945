"""Stage sink and header-CSV series exchange: SQL, hand-written files and refusals."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidemark.jobs import stages
from tidemark.sources import sinks
from tidemark.sources.series_csv import EmptySeriesError, read_series_csv

KEY = ["symbol", "date"]


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("write_table", stages.write_table, stages.WRITE_TABLE_SQL),
        ("read_series_csv", stages.read_series_csv, stages.READ_SERIES_CSV_SQL),
    ],
    ids=["write_table", "read_series_csv"],
)
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    out = job(spark, tables)
    assert_same(out, sql, tables, key=["date", "symbol"] if out.columns[0] == "date" else KEY)


def test_unnamed_first_column_is_the_date(spark, tmp_path):
    # A date-indexed export: empty first header, one timestamp-style date, a missing value.
    path = tmp_path / "series.csv"
    path.write_text(",close,volume\n2024-01-02,10.5,100\n2024-01-03 00:00:00,,200\n2024-01-04,11.25,\n")
    for schema in (None, "close double, volume bigint"):
        rows = read_series_csv(spark, str(path), schema=schema).orderBy("date").collect()
        assert [r.date for r in rows] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
        assert [r.close for r in rows] == [10.5, None, 11.25]
        assert [r.volume for r in rows] == [100, 200, None]


def test_named_first_column_is_the_date_too(spark, tmp_path):
    path = tmp_path / "named.csv"
    path.write_text("Date,close\n2023-12-29,9.0\n")
    rows = read_series_csv(spark, str(path), schema="close double").collect()
    assert rows[0].asDict() == {"date": dt.date(2023, 12, 29), "close": 9.0}


def test_missing_and_empty_files_fail(spark, tmp_path):
    with pytest.raises(Exception):
        read_series_csv(spark, str(tmp_path / "absent.csv"))
    empty = tmp_path / "empty.csv"
    empty.write_text(",close\n")
    with pytest.raises(EmptySeriesError):
        read_series_csv(spark, str(empty), schema="close double")


def test_write_table_refuses_empty_and_round_trips_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0, 5), ("A", dt.date(2024, 1, 3), None, 6), ("B", dt.date(2024, 1, 2), 0.1, None)],
        "symbol string, date date, close double, volume bigint",
    )
    with pytest.raises(EmptySeriesError):
        sinks.write_table(df.where("false"), str(tmp_path / "never"))
    for fmt in ("parquet", "csv"):
        back = sinks.write_table(df, str(tmp_path / fmt), fmt=fmt)
        assert back.columns == df.columns
        assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        sinks.write_table(df, str(tmp_path / "x"), fmt="json")
