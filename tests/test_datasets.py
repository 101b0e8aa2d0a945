"""Training-data jobs against reference SQL, plus split and scaling vectors."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest
from tidemark.operators import datasets
from tidemark.operators.alignment import indicator_panel
from tidemark.plans import features
from tidemark.sources.bars import current_bars

KEY = ["symbol", "date"]


def _series(spark, n):
    start = dt.date(2020, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), float(i + 1), 10 * (i + 1)) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint")


def test_split_counts_use_double_floors(spark):
    split = datasets.chronological_split(_series(spark, 90))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 13, "test": 15}


def test_minmax_fits_on_training_rows(spark):
    rows = spark.createDataFrame(
        [("S", dt.date(2020, 1, d), float(v), 1) for d, v in [(1, 2.0), (2, 4.0), (3, 5.0)]],
        "symbol string, date date, close double, volume bigint",
    )
    split = rows.selectExpr("*", "CASE WHEN date < DATE'2020-01-03' THEN 'train' ELSE 'test' END AS split")
    stats = datasets.fit_minmax(split, ["close"])
    scaled = datasets.apply_minmax(split, stats, ["close"]).orderBy("date").collect()
    assert [r.close_scaled for r in scaled] == [0.0, 1.0, 1.5]
    back = datasets.inverse_scale(
        datasets.apply_minmax(split, stats, ["close"]), stats, "close", "close_scaled", "restored"
    ).orderBy("date").collect()
    assert [r.restored for r in back] == [2.0, 4.0, 5.0]


def test_windows_count(spark):
    rows = _series(spark, 32).selectExpr("*", "'train' AS split", "close AS t")
    assert datasets.sequence_windows(rows, ["close"], ["t"]).count() == 3
    assert datasets.next_step_windows(rows, ["close"]).count() == 2
