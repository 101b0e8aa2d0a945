"""Trading calendar jobs: the calendar over the bars' dates, trading-day flags,
and forecast dates a number of trading days ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.holidays import is_trading_day
from tidemark.jobs.series import bars_of
from tidemark.operators import calendars
from tidemark.session import run_folder
from tidemark.sources.bars import current_bars, with_bars
from tidemark.sources.holidays import danish_holidays, holiday_table
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table


def trading_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day from the first to the last bar date, flagged, with a running trading-day ordinal."""
    fetches = read_table(spark, tables_dir, "bar_fetches")
    bounds = fetches.agg(F.min("date").alias("start"), F.max("date").alias("end"))
    return calendars.trading_calendar(bounds)


def flag_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each bar whose date is a weekend or US federal holiday."""
    return bars_of(spark, tables_dir).select("symbol", "date", is_trading_day(F.col("date")).alias("is_trading_day"))


def add_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast dates 1, 3 and 7 trading days after each symbol's last bar."""
    lasts = bars_of(spark, tables_dir).groupBy("symbol").agg(F.max("date").alias("last_date"))
    out = calendars.add_trading_days(lasts)
    return out.select("symbol", F.col("n").cast("int").alias("n"), "last_date", "target_date", "weekday_date", "calendar_date")


# Reference SQL helpers (DuckDB): observed US federal holidays for the years in ``years(y)``.
def _observed(d: str) -> str:
    return f"(CASE dayofweek({d}) WHEN 6 THEN {d} - 1 WHEN 0 THEN {d} + 1 ELSE {d} END)"


def _nth(month: int, isodow: int, n: int) -> str:
    d1 = f"make_date(y, {month}, 1)"
    if n == -1:
        last = f"last_day({d1})"
        return f"({last} - CAST((isodow({last}) - {isodow} + 7) % 7 AS INTEGER))"
    return f"({d1} + CAST((({isodow} - isodow({d1}) + 7) % 7) + {7 * (n - 1)} AS INTEGER))"


HOLIDAYS_CTE = "hol AS (\n" + "\nUNION ALL\n".join(
    [
        f"SELECT {_observed('make_date(y, 1, 1)')} AS date FROM years",
        f"SELECT {_observed('make_date(y, 6, 19)')} AS date FROM years WHERE y >= 2021",
        f"SELECT {_observed('make_date(y, 7, 4)')} AS date FROM years",
        f"SELECT {_observed('make_date(y, 11, 11)')} AS date FROM years",
        f"SELECT {_observed('make_date(y, 12, 25)')} AS date FROM years",
        f"SELECT {_nth(1, 1, 3)} AS date FROM years WHERE y >= 1986",
        f"SELECT {_nth(2, 1, 3)} AS date FROM years",
        f"SELECT {_nth(5, 1, -1)} AS date FROM years",
        f"SELECT {_nth(9, 1, 1)} AS date FROM years",
        f"SELECT {_nth(10, 1, 2)} AS date FROM years",
        f"SELECT {_nth(11, 4, 4)} AS date FROM years",
    ]
) + "\n)"

TRADING_CALENDAR_SQL = (
    """WITH bounds AS (SELECT min(date) AS s, max(date) AS e FROM bar_fetches),
years AS (SELECT CAST(y AS INTEGER) AS y FROM bounds, range(year(s), year(e) + 2) t(y)),
"""
    + HOLIDAYS_CTE
    + """,
days AS (SELECT CAST(d AS DATE) AS date FROM bounds, range(s::TIMESTAMP, e::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT date, CAST(is_open AS INTEGER) AS is_trading_day,
  CAST(sum(CAST(is_open AS BIGINT)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ordinal
FROM (SELECT date, isodow(date) <= 5 AND date NOT IN (SELECT date FROM hol) AS is_open FROM days)
"""
)

FLAG_TRADING_DAYS_SQL = with_bars(
    """SELECT symbol, date, isodow(date) <= 5 AND date NOT IN (SELECT date FROM hol) AS is_trading_day FROM b""",
    "years AS (SELECT CAST(y AS INTEGER) AS y FROM (SELECT min(date) AS s, max(date) AS e FROM b), range(year(s), year(e) + 2) t(y))",
    HOLIDAYS_CTE,
)

ADD_TRADING_DAYS_SQL = with_bars(
    """
SELECT l.symbol, CAST(ns.n AS INTEGER) AS n, l.last_date, o.date AS target_date, k.date AS weekday_date,
  l.last_date + CAST(ns.n AS INTEGER) AS calendar_date
FROM lasts l CROSS JOIN ns
LEFT JOIN ranked o ON o.symbol = l.symbol AND o.n = ns.n AND o.open_rank = ns.n
LEFT JOIN ranked k ON k.symbol = l.symbol AND k.n = ns.n AND k.weekday_rank = ns.n
""",
    "lasts AS (SELECT symbol, max(date) AS last_date FROM b GROUP BY symbol)",
    "ns AS (SELECT unnest([1, 3, 7]) AS n)",
    "years AS (SELECT CAST(y AS INTEGER) AS y FROM (SELECT min(last_date) AS s, max(last_date) AS e FROM lasts), range(year(s), year(e) + 2) t(y))",
    HOLIDAYS_CTE,
    """cal AS (
  SELECT CAST(d AS DATE) AS date, isodow(d) <= 5 AS weekday,
         isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM hol) AS open
  FROM (SELECT min(last_date) AS s, max(last_date) AS e FROM lasts),
       range(s::TIMESTAMP, e::TIMESTAMP + INTERVAL 40 DAY, INTERVAL 1 DAY) t(d)
)""",
    """ranked AS (
  SELECT l.symbol, ns.n, c.date,
    CASE WHEN c.open THEN row_number() OVER (PARTITION BY l.symbol, ns.n, c.open ORDER BY c.date) END AS open_rank,
    CASE WHEN c.weekday THEN row_number() OVER (PARTITION BY l.symbol, ns.n, c.weekday ORDER BY c.date) END AS weekday_rank
  FROM lasts l CROSS JOIN ns JOIN cal c ON c.date > l.last_date AND c.date <= l.last_date + 40
)""",
)


def audit_trading_days(spark: SparkSession, tables_dir: str, holidays: str | None = None) -> DataFrame:
    """Check every symbol's bars against an exchange's holidays.

    ``holidays`` is the path of a Parquet table with a ``date`` column.  Without it, the Danish table for the years of the
    bars is written and used.
    """
    bars = current_bars(read_table(spark, tables_dir, "bar_fetches"), keep_null_close=True)
    if holidays is None:
        first, last = read_table(spark, tables_dir, "bar_fetches").agg(F.year(F.min("date")), F.year(F.max("date"))).first()
        days = danish_holidays(first, last) if first else []
        table = overwrite_table(holiday_table(spark, days), f"{run_folder(spark, 'audit_trading_days')}/holidays")
    else:
        table = spark.read.parquet(holidays)
    return calendars.audit_trading_days(bars, table)


AUDIT_TRADING_DAYS_SQL = with_bars(
    """SELECT symbol, date, problem FROM (
  SELECT span.symbol, span.date, CASE
    WHEN NOT closed AND c.symbol IS NULL THEN 'missing'
    WHEN NOT closed AND c.close IS NULL THEN 'no_close'
    WHEN closed AND c.symbol IS NOT NULL THEN 'closed_day' END AS problem
  FROM (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM current_bars GROUP BY symbol) AS span
  JOIN days ON days.date = span.date
  LEFT JOIN current_bars AS c ON c.symbol = span.symbol AND c.date = span.date)
WHERE problem IS NOT NULL""",
    """easter AS (
  SELECT y, make_date(y, (n // 31)::INT, (n % 31 + 1)::INT) AS sunday FROM (
    SELECT y, h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n FROM (
      SELECT *, (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l FROM (
        SELECT *, (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h FROM (
          SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM generate_series(1990, 2040) AS g(y)))))
)""",
    """days AS (
  SELECT d::DATE AS date, isodow(d) > 5
    OR strftime(d, '%m-%d') IN ('01-01', '06-05', '12-24', '12-25', '12-26', '12-31')
    OR date_diff('day', sunday, d::DATE) IN (-3, -2, 1, 39, 50)
    OR (date_diff('day', sunday, d::DATE) = 40 AND y >= 2009)
    OR (date_diff('day', sunday, d::DATE) = 26 AND y <= 2023) AS closed
  FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS g(d) JOIN easter ON y = year(d)
)""",
)
