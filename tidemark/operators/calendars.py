"""Trading calendars: flag open days and step forward by trading days.

Holiday rules are column expressions (:mod:`tidemark.functions.holidays`), so
flagging a table or finding the n-th open day after a date is a projection.
Only the explicit calendar table, one row per day, uses an ordered window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.holidays import is_trading_day, is_weekday, nth_open_day_after
from tidemark.functions.joins import broadcast_if_small
from tidemark.functions.windows import by_symbol

HORIZONS = (1, 3, 7)


def trading_calendar(bounds: DataFrame, start: str = "start", end: str = "end", holidays: bool = True) -> DataFrame:
    """One row per calendar day in ``[start, end]`` of the one-row ``bounds``:
    ``date, is_trading_day, ordinal`` (trading days so far, inclusive)."""
    days = bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias("date"))
    open_ = is_trading_day(F.col("date"), holidays).cast("int")
    # One row per calendar day: a single ordered partition stays small.
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    flagged = days.select("date", open_.alias("is_trading_day"))
    return flagged.select("date", "is_trading_day", F.sum(F.col("is_trading_day").cast("long")).over(run).alias("ordinal"))


def flag_trading_days(df: DataFrame, date: str = "date", holidays: bool = True) -> DataFrame:
    return df.withColumn("is_trading_day", is_trading_day(F.col(date), holidays))


def add_trading_days(
    lasts: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    date: str = "last_date",
) -> DataFrame:
    """For each row and ``n`` in ``horizons``: the n-th open day after ``date``,
    the n-th weekday ignoring holidays, and ``date + n`` calendar days."""
    expanded = lasts.withColumn("n", F.explode(F.array(*[F.lit(h) for h in horizons])))
    d, n = F.col(date), F.col("n")
    return expanded.select(
        *lasts.columns,
        "n",
        nth_open_day_after(d, n, holidays=True).alias("target_date"),
        nth_open_day_after(d, n, holidays=False).alias("weekday_date"),
        F.date_add(d, n).alias("calendar_date"),
    )


def audit_trading_days(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Days on which a symbol's bars disagree with an exchange's calendar: ``symbol, date, problem``.

    ``holidays`` (date) names the exchange's closed days besides weekends.
    ``missing`` is an open day without a bar between the symbol's first and
    last, ``no_close`` a bar on an open day without a close, ``closed_day`` a bar
    on a closed day.  Gaps are listed from each bar to the next one, so no
    calendar is built per symbol.
    """
    bars = bars.select("symbol", "date", "close", F.lead("date").over(by_symbol()).alias("following"))
    gap = F.when(F.date_diff("following", "date") > 1, F.sequence(F.date_add("date", 1), F.date_sub("following", 1)))
    own = F.struct("date", F.when(F.col("close").isNull(), "no_close").otherwise("bar").alias("state"))
    between = F.transform(F.coalesce(gap, F.array().cast("array<date>")), lambda day: F.struct(day.alias("date"), F.lit("missing").alias("state")))
    days = bars.select("symbol", F.explode(F.concat(F.array(own), between)).alias("day")).select("symbol", "day.*")
    # One row per holiday: bounded by the calendar, and checked before broadcasting.
    closed = broadcast_if_small(holidays.select("date").distinct().withColumn("holiday", F.lit(True)))
    is_open = is_weekday(F.col("date")) & F.col("holiday").isNull()
    problem = F.when(is_open & (F.col("state") != "bar"), F.col("state")).when(~is_open & (F.col("state") != "missing"), "closed_day")
    return days.join(closed, "date", "left").select("symbol", "date", problem.alias("problem")).where("problem is not null")
