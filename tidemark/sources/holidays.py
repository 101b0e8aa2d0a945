"""Holiday tables of exchanges: one ``date`` column, one row per closed day that may fall on a weekday.

Any exchange's table can be stored and read the same way; the Danish one is
built from its rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

#: Month and day of Danish holidays with a fixed date.
DANISH_FIXED = ((1, 1), (6, 5), (12, 24), (12, 25), (12, 26), (12, 31))
#: Days counted from Easter Sunday, with the first and last year in which the exchange closed.
DANISH_FROM_EASTER = ((-3, None, None), (-2, None, None), (1, None, None), (39, None, None), (50, None, None), (40, 2009, None), (26, None, 2023))


def easter_sunday(year: int) -> dt.date:
    """Western Easter: the Sunday after the first full moon of the church calendar from 21 March on."""
    century = year // 100
    moon = (19 * (year % 19) + century - century // 4 - (century - (century + 8) // 25 + 1) // 3 + 15) % 30
    moon -= (moon == 29) or (moon == 28 and year % 19 > 10)
    full = dt.date(year, 3, 21) + dt.timedelta(moon)
    return full + dt.timedelta(6 - full.weekday() or 7)


def danish_holidays(first_year: int, last_year: int) -> list[dt.date]:
    """Closed days of the Copenhagen exchange; those on a weekend are not moved."""
    days = set()
    for year in range(first_year, last_year + 1):
        days |= {dt.date(year, month, day) for month, day in DANISH_FIXED}
        for offset, first, last in DANISH_FROM_EASTER:
            if (first or year) <= year <= (last or year):
                days.add(easter_sunday(year) + dt.timedelta(offset))
    return sorted(days)


def holiday_table(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(day,) for day in days], "date date")
