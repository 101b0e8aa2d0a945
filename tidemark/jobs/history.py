"""History and dashboard jobs over each symbol's newest bars, plus bar resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.series import bars_of
from tidemark.jobs.sqltext import W, div, full, pct, rows
from tidemark.operators import summaries
from tidemark.sources.bars import with_bars

ROWS = summaries.HISTORY_ROWS


def price_history(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """Each symbol's last N daily bars as history rows, the close as price (null closes kept)."""
    return summaries.price_history(bars_of(spark, tables_dir, keep_null_close=True), rows_)


_CUT_ALL = f"""cut AS (
  SELECT * FROM current_bars
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= {ROWS}
)"""
_CUT_B = f"""cut AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= {ROWS}
)"""

PRICE_HISTORY_SQL = with_bars(
    "SELECT symbol, strftime(date, '%Y-%m-%d') AS date, close AS price, open, high, low, volume FROM cut", _CUT_ALL
)


def history_overlays(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """7- and 30-row means of the price that restart their warm-up at the cut."""
    return summaries.history_overlays(bars_of(spark, tables_dir, keep_null_close=True), rows_)


HISTORY_OVERLAYS_SQL = with_bars(
    f"SELECT symbol, date, close AS price, {full('avg', 'close', 7)} AS ma_7, {full('avg', 'close', 30)} AS ma_30 FROM cut {W}",
    _CUT_ALL,
)


def volatility_series(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """14-row volatility of percent returns over the cut, incomplete rows dropped."""
    return summaries.volatility_series(bars_of(spark, tables_dir, keep_null_close=True), rows_)


_VOL_CTE = f"""vol AS (
  SELECT symbol, date, price, open, high, low, volume, ret, {full('stddev_samp', 'ret', 14)} AS volatility FROM (
    SELECT symbol, date, close AS price, open, high, low, volume, {pct('close', 'lag(close) OVER w')} AS ret FROM cut {W}
  ) {W}
)"""

VOLATILITY_SERIES_SQL = with_bars(
    """SELECT symbol, date, price, ret, volatility FROM vol
WHERE price IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND volume IS NOT NULL AND ret IS NOT NULL AND volatility IS NOT NULL""",
    _CUT_ALL,
    _VOL_CTE,
)


def dashboard_view(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """The default dashboard: last 90 bars with both moving averages and the volatility series."""
    return summaries.dashboard_view(bars_of(spark, tables_dir, keep_null_close=True), rows_)


DASHBOARD_VIEW_SQL = with_bars(
    f"""SELECT v.symbol, v.date, v.price, {full('avg', 'v.price', 7)} AS ma_7, {full('avg', 'v.price', 30)} AS ma_30,
  CASE WHEN price IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND volume IS NOT NULL AND ret IS NOT NULL THEN volatility END AS volatility
FROM vol v WINDOW w AS (PARTITION BY v.symbol ORDER BY v.date)""",
    _CUT_ALL,
    _VOL_CTE,
)


def period_summary(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """Dashboard figures over each symbol's last N bars."""
    return summaries.period_summary(bars_of(spark, tables_dir), rows_)


PERIOD_SUMMARY_SQL = with_bars(
    f"""SELECT symbol, n_rows, latest_date, latest_close, first_close, latest_close - first_close AS change,
  100 * {div('latest_close - first_close', 'first_close')} AS pct_change,
  highest_close, lowest_close, mean_close, latest_volume
FROM (
  SELECT symbol, count(*) AS n_rows, max(date) AS latest_date,
    first(close ORDER BY date DESC) AS latest_close, first(close ORDER BY date) AS first_close,
    max(close) AS highest_close, min(close) AS lowest_close, avg(close) AS mean_close,
    first(volume ORDER BY date DESC) AS latest_volume
  FROM cut GROUP BY symbol
)""",
    _CUT_B,
)


def trailing_risk_return(spark: SparkSession, tables_dir: str, rows_: int = ROWS) -> DataFrame:
    """The 30-row return and the latest 14-row return volatility over each symbol's last N bars."""
    return summaries.trailing_risk_return(bars_of(spark, tables_dir), rows_)


TRAILING_RISK_RETURN_SQL = with_bars(
    f"""SELECT symbol, return_30, volatility_14 FROM (
  SELECT symbol, date, {pct('close', 'lag(close, 29) OVER w')} AS return_30,
    CASE WHEN count(*) OVER (PARTITION BY symbol) >= 15 THEN 100 * stddev_samp(r) OVER {rows(14)} END AS volatility_14,
    row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS newest
  FROM (SELECT *, {div('close', 'lag(close) OVER w')} - 1 AS r FROM cut {W}) {W}
) WHERE newest = 1""",
    _CUT_B,
)


def scoring_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each symbol has the 30 current bars its newest scoring window needs."""
    return summaries.scoring_readiness(bars_of(spark, tables_dir))


SCORING_READINESS_SQL = with_bars(
    "SELECT symbol, count(*) AS n_rows, count(*) >= 30 AS ready, max(date) AS last_date FROM b GROUP BY symbol"
)


def resample_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly bars from the daily bars, dated by each period's last bar."""
    return summaries.resample_bars(bars_of(spark, tables_dir))


RESAMPLE_BARS_SQL = with_bars(
    "\nUNION ALL\n".join(
        f"""SELECT symbol, '{name}' AS interval, max(date) AS date, first(open ORDER BY date) AS open,
  max(high) AS high, min(low) AS low, first(close ORDER BY date DESC) AS close,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM b GROUP BY symbol, {period}"""
        for name, period in (("weekly", "date_trunc('week', date)"), ("monthly", "date_trunc('month', date)"))
    )
)
