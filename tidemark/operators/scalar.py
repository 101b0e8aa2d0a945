"""Row-wise features: log price, calendar parts, ratios and candle measures.

Everything here is a projection (no shuffle) except the interaction terms,
which reuse the per-symbol lag and 7-row mean.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import div
from tidemark.functions.windows import by_symbol, trailing

KEY_COLS = ("symbol", "date")


def log_price_columns(price: str = "close") -> list[Column]:
    return [F.log1p(price).alias("price_log")]


def calendar_columns(date: str = "date") -> list[Column]:
    """Calendar parts with Monday = 0, ISO week, and calendar-day boundary flags."""
    d = F.col(date)
    month_end = d == F.last_day(d)
    return [
        F.weekday(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        month_end.cast("int").alias("is_month_end"),
        (month_end & (F.month(d) % 3 == 0)).cast("int").alias("is_quarter_end"),
    ]


def cyclical_columns(date: str = "date") -> list[Column]:
    d = F.col(date)
    month_angle = F.lit(2 * math.pi) * F.month(d) / F.lit(12.0)
    weekday_angle = F.lit(2 * math.pi) * F.weekday(d) / F.lit(7.0)
    return [
        F.sin(month_angle).alias("month_sin"),
        F.cos(month_angle).alias("month_cos"),
        F.sin(weekday_angle).alias("day_of_week_sin"),
        F.cos(weekday_angle).alias("day_of_week_cos"),
    ]


def interaction_columns(price: str = "close") -> list[Column]:
    w = by_symbol()
    l1, l7 = F.lag(price, 1).over(w), F.lag(price, 7).over(w)
    s7 = F.avg(price).over(trailing(7))
    return [
        (l1 * l1).alias("price_lag1_squared"),
        (l7 * l7).alias("price_lag7_squared"),
        (s7 * s7).alias("price_sma7_squared"),
        (l1 * l7).alias("price_lag1_lag7_interact"),
        (l1 * s7).alias("price_lag1_sma7_interact"),
    ]


def price_volume_ratio_columns(price: str = "close", volume: str = "volume") -> list[Column]:
    v = F.col(volume).cast("double")
    return [
        div(F.col(price), v + F.lit(1.0)).alias("price_to_volume"),
        div(v, F.col(price) + F.lit(0.1)).alias("volume_price_ratio"),
    ]


def candle_columns() -> list[Column]:
    o, h, l_, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return [
        (h - l_).alias("daily_range"),
        (c - o).alias("open_close_change"),
        (c - l_).alias("close_to_low"),
        (h - c).alias("high_to_close"),
        (F.lit(100.0) * div(h - l_, l_)).alias("daily_range_pct"),
        (F.lit(100.0) * div(c - o, o)).alias("open_close_pct"),
        (F.lit(100.0) * div(c - l_, l_)).alias("close_to_low_pct"),
        (F.lit(100.0) * div(h - c, c)).alias("high_to_close_pct"),
    ]


def _select(bars: DataFrame, cols: list[Column]) -> DataFrame:
    return bars.select(*KEY_COLS, *cols)


def log_price(bars: DataFrame) -> DataFrame:
    return _select(bars, log_price_columns())


def calendar_features(bars: DataFrame) -> DataFrame:
    return _select(bars, calendar_columns())


def cyclical_features(bars: DataFrame) -> DataFrame:
    return _select(bars, cyclical_columns())


def interaction_features(bars: DataFrame) -> DataFrame:
    return _select(bars, interaction_columns())


def price_volume_ratios(bars: DataFrame) -> DataFrame:
    return _select(bars, price_volume_ratio_columns())


def candle_features(bars: DataFrame) -> DataFrame:
    return _select(bars, candle_columns())
