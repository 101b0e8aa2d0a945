"""Jobs over each instrument's current daily bars: returns, rolling statistics
and row-wise features.

All start from the current bars (newest fetch per symbol and date, rows
without a close dropped) and add one feature family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.windows import whole_series_partitions
from tidemark.jobs.sqltext import W, div, full, pct, rows
from tidemark.operators import returns, scalar
from tidemark.sources.bars import current_bars, dedupe_fetches, with_bars
from tidemark.sources.tables import read_table


def bars_of(spark: SparkSession, tables_dir: str, keep_null_close: bool = False) -> DataFrame:
    return current_bars(read_table(spark, tables_dir, "bar_fetches"), keep_null_close)


def series_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bars with every symbol whole in one partition of bounded size.

    The fetches are shuffled once: repeated ones are dropped where the windows over the symbol's bars then run.
    """
    fetches = read_table(spark, tables_dir, "bar_fetches")
    return current_bars(whole_series_partitions(fetches, fetches.count()))


# --- dedupe -----------------------------------------------------------------


def dedupe_bar_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per symbol and date, the newest fetch winning, with the fetch count."""
    return dedupe_fetches(read_table(spark, tables_dir, "bar_fetches"))


DEDUPE_BAR_FETCHES_SQL = """
SELECT symbol, date, open, high, low, close, volume, fetched_at, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol, date) AS n_fetches,
         row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) AS rn
  FROM bar_fetches)
WHERE rn = 1
"""


# --- returns ----------------------------------------------------------------


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percent change of the close, zero on each symbol's first bar."""
    return returns.daily_return(bars_of(spark, tables_dir))


DAILY_RETURN_SQL = with_bars(f"""
SELECT symbol, date,
  CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE {pct('close', 'lag(close) OVER w')} END AS pct_change
FROM b {W}
""")


def return_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-row deviation of percent returns, warm-up filled with the series mean."""
    return returns.return_volatility(bars_of(spark, tables_dir))


RETURN_VOLATILITY_SQL = with_bars(
    """
SELECT symbol, date, coalesce(v, avg(v) OVER (PARTITION BY symbol)) AS volatility_14d FROM (
  SELECT symbol, date, """ + full("stddev_samp", "r", 14) + f""" AS v FROM (
    SELECT symbol, date,
      CASE WHEN isinf(x) THEN NULL ELSE x END AS r
    FROM (SELECT symbol, date, {pct('close', 'lag(close) OVER w')} AS x FROM b {W})
  ) {W}
)
""")


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days since each symbol's previous bar, with its percent change."""
    return returns.trading_gaps(bars_of(spark, tables_dir))


TRADING_GAPS_SQL = with_bars(f"""
SELECT symbol, date,
  coalesce(CAST(date - lag(date) OVER w AS INTEGER), 0) AS days_since_last_trading,
  1 AS is_trading_day,
  {pct('close', 'lag(close) OVER w')} AS pct_change
FROM b {W}
""")


def lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close 1, 3, 7, 14, 21 and 30 rows earlier."""
    return returns.lags(bars_of(spark, tables_dir))


LAGS_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"lag(close, {k}) OVER w AS close_lag_{k}" for k in returns.LAGS)
    + f" FROM b {W}"
)


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means of the close over partial windows of 7..90 rows."""
    return returns.sma(bars_of(spark, tables_dir))


SMA_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"avg(close) OVER {rows(n)} AS close_sma_{n}" for n in returns.SMA_PERIODS)
    + f" FROM b {W}"
)


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential averages of the close with spans 7, 14, 30, 60 and 90."""
    return returns.ema(bars_of(spark, tables_dir))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing sample deviation of the close over partial windows."""
    return returns.price_volatility(bars_of(spark, tables_dir))


PRICE_VOLATILITY_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"stddev_samp(close) OVER {rows(n)} AS close_volatility_{n}" for n in returns.VOLATILITY_PERIODS)
    + f" FROM b {W}"
)


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of the close over 1..30 rows."""
    return returns.rate_of_change(bars_of(spark, tables_dir))


RATE_OF_CHANGE_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"{pct('close', f'lag(close, {k}) OVER w')} AS price_roc_{k}" for k in returns.ROC_PERIODS)
    + f" FROM b {W}"
)


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close minus the close 3..30 rows earlier."""
    return returns.momentum(bars_of(spark, tables_dir))


MOMENTUM_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"close - lag(close, {k}) OVER w AS price_momentum_{k}" for k in returns.MOMENTUM_PERIODS)
    + f" FROM b {W}"
)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute and fractional close changes over 1, 3 and 7 rows."""
    return returns.price_changes(bars_of(spark, tables_dir))


PRICE_CHANGES_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"close - lag(close, {k}) OVER w AS price_diff_{k}d" for k in returns.CHANGE_PERIODS)
    + ", "
    + ", ".join(f"{div('close', f'lag(close, {k}) OVER w')} - 1 AS price_pct_change_{k}d" for k in returns.CHANGE_PERIODS)
    + f" FROM b {W}"
)


def volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing volume mean, deviation and rate of change over 3..30 rows."""
    return returns.volume_stats(bars_of(spark, tables_dir))


VOLUME_STATS_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(
        f"avg(volume::DOUBLE) OVER {rows(n)} AS volume_sma_{n}, "
        f"stddev_samp(volume::DOUBLE) OVER {rows(n)} AS volume_std_{n}, "
        f"{pct('volume::DOUBLE', f'lag(volume, {n}) OVER w')} AS volume_roc_{n}"
        for n in returns.VOLUME_PERIODS
    )
    + f" FROM b {W}"
)


def forward_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future close, today-over-future change and its flag for 1, 3 and 7 rows ahead."""
    return returns.forward_labels(bars_of(spark, tables_dir))


FORWARD_LABELS_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(
        f"t{k} AS price_target_{k}d, c{k} AS price_change_{k}d, CASE WHEN c{k} > 0 THEN 1 ELSE 0 END AS price_direction_{k}d"
        for k in returns.HORIZONS
    )
    + " FROM (SELECT symbol, date, "
    + ", ".join(
        f"lead(close, {k}) OVER w AS t{k}, {pct('close', f'lead(close, {k}) OVER w')} AS c{k}" for k in returns.HORIZONS
    )
    + f" FROM b {W})"
)


def drop_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose 1, 3 and 7 row ahead closes all exist."""
    return returns.drop_unlabeled(bars_of(spark, tables_dir))


DROP_UNLABELED_SQL = with_bars(
    "SELECT * FROM (SELECT symbol, date, "
    + ", ".join(f"lead(close, {k}) OVER w AS price_target_{k}d" for k in returns.HORIZONS)
    + f" FROM b {W}) WHERE "
    + " AND ".join(f"price_target_{k}d IS NOT NULL" for k in returns.HORIZONS)
)


# --- row-wise features --------------------------------------------------------


def log_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural log of one plus the close."""
    return scalar.log_price(bars_of(spark, tables_dir))


LOG_PRICE_SQL = with_bars("SELECT symbol, date, ln(1 + close) AS price_log FROM b")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and month/quarter boundary flags of each bar date."""
    return scalar.calendar_features(bars_of(spark, tables_dir))


CALENDAR_FEATURES_SQL = with_bars("""
SELECT symbol, date,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(week(date) AS INTEGER) AS week_of_year,
  CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(year(date) AS INTEGER) AS year,
  CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN date = last_day(date) AND month(date) % 3 = 0 THEN 1 ELSE 0 END AS is_quarter_end
FROM b
""")


def cyclical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine encodings of month and weekday."""
    return scalar.cyclical_features(bars_of(spark, tables_dir))


CYCLICAL_FEATURES_SQL = with_bars("""
SELECT symbol, date,
  sin(2 * pi() * month(date) / 12.0) AS month_sin,
  cos(2 * pi() * month(date) / 12.0) AS month_cos,
  sin(2 * pi() * (isodow(date) - 1) / 7.0) AS day_of_week_sin,
  cos(2 * pi() * (isodow(date) - 1) / 7.0) AS day_of_week_cos
FROM b
""")


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squares and products of the 1- and 7-row lags and the 7-row mean."""
    return scalar.interaction_features(bars_of(spark, tables_dir))


INTERACTION_FEATURES_SQL = with_bars(f"""
SELECT symbol, date, l1 * l1 AS price_lag1_squared, l7 * l7 AS price_lag7_squared,
  s7 * s7 AS price_sma7_squared, l1 * l7 AS price_lag1_lag7_interact, l1 * s7 AS price_lag1_sma7_interact
FROM (SELECT symbol, date, lag(close) OVER w AS l1, lag(close, 7) OVER w AS l7,
             avg(close) OVER {rows(7)} AS s7 FROM b {W})
""")


def price_volume_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close over volume plus one, and volume over close plus 0.1."""
    return scalar.price_volume_ratios(bars_of(spark, tables_dir))


PRICE_VOLUME_RATIOS_SQL = with_bars(f"""
SELECT symbol, date,
  {div('close', 'volume::DOUBLE + 1')} AS price_to_volume,
  {div('volume::DOUBLE', 'close + 0.1')} AS volume_price_ratio
FROM b
""")


def candle_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle range and body measures, absolute and in percent."""
    return scalar.candle_features(bars_of(spark, tables_dir))


CANDLE_FEATURES_SQL = with_bars(f"""
SELECT symbol, date,
  high - low AS daily_range, close - open AS open_close_change,
  close - low AS close_to_low, high - close AS high_to_close,
  100 * {div('high - low', 'low')} AS daily_range_pct,
  100 * {div('close - open', 'open')} AS open_close_pct,
  100 * {div('close - low', 'low')} AS close_to_low_pct,
  100 * {div('high - close', 'close')} AS high_to_close_pct
FROM b
""")
