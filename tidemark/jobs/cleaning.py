"""Gap filling, imputation, clipping and data-quality profiles of the current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.series import bars_of
from tidemark.jobs.sqltext import W, pct
from tidemark.operators import cleaning, summaries
from tidemark.sources.bars import with_bars

FILLED = ("open", "high", "low", "volume")
KEY = ("symbol", "date")


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry each symbol's last known open, high, low and volume forward."""
    return cleaning.forward_fill(bars_of(spark, tables_dir).select(*KEY, *FILLED), FILLED)


_RUN = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

FORWARD_FILL_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER {_RUN} AS {c}" for c in FILLED)
    + f" FROM b {W}"
)


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward fill, then leading gaps take the first later known value."""
    return cleaning.backward_fill(bars_of(spark, tables_dir).select(*KEY, *FILLED), FILLED)


BACKWARD_FILL_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER {_RUN}, first_value({c} IGNORE NULLS) OVER {_ALL}) AS {c}"
        for c in FILLED
    )
    + f" FROM b {W}"
)


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward, then backward, then zero for columns with no value in the symbol."""
    return cleaning.fill_gaps(bars_of(spark, tables_dir).select(*KEY, *FILLED), FILLED)


FILL_GAPS_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER {_RUN}, first_value({c} IGNORE NULLS) OVER {_ALL}, 0) AS {c}"
        for c in FILLED
    )
    + f" FROM b {W}"
)


def mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing open, high and low take the mean of the symbol's whole series."""
    cols = ("open", "high", "low")
    return cleaning.mean_fill(bars_of(spark, tables_dir).select(*KEY, *cols), cols)


MEAN_FILL_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY symbol)) AS {c}" for c in ("open", "high", "low"))
    + " FROM b"
)


def _volume_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = bars_of(spark, tables_dir).select(
        *KEY, cleaning.volume_change().alias("x"), cleaning.train_flag(0.7).alias("_train")
    )
    return cleaning.median_impute(staged, "x")


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume changes with infinities and gaps replaced by the exact median of the training rows."""
    return _volume_changes(spark, tables_dir).select(*KEY, "x", "x_imputed", "median")


_VOLUME_CHANGE_CTE = f"""
vc AS (
  SELECT symbol, date, CASE WHEN isinf(x0) THEN NULL ELSE x0 END AS x,
    row_number() OVER w <= floor(count(*) OVER (PARTITION BY symbol) * 0.7::DOUBLE) AS train
  FROM (SELECT symbol, date, {pct('volume::DOUBLE', 'lag(volume) OVER w')} AS x0 FROM b {W}) {W}
),
imp AS (
  SELECT symbol, date, x, train, median(CASE WHEN train THEN x END) OVER (PARTITION BY symbol) AS median FROM vc
)"""

MEDIAN_IMPUTE_SQL = with_bars(
    "SELECT symbol, date, x, coalesce(x, median) AS x_imputed, median FROM imp", _VOLUME_CHANGE_CTE
)


def clip_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed volume changes clipped to +-1e10 where the training range exceeds it."""
    clipped = cleaning.clip_extremes(_volume_changes(spark, tables_dir), "x_imputed")
    return clipped.select(*KEY, "value", "clipped")


CLIP_EXTREMES_SQL = with_bars(
    """
SELECT symbol, date,
  CASE WHEN xi IS NULL THEN NULL WHEN clipped THEN least(greatest(xi, -1e10), 1e10) ELSE xi END AS value,
  clipped
FROM (
  SELECT symbol, date, xi, coalesce(
    min(CASE WHEN train THEN xi END) OVER (PARTITION BY symbol) < -1e10
    OR max(CASE WHEN train THEN xi END) OVER (PARTITION BY symbol) > 1e10, false) AS clipped
  FROM (SELECT symbol, date, train, coalesce(x, median) AS xi FROM imp)
)
""",
    _VOLUME_CHANGE_CTE,
)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and infinite values per symbol and column of the current bars (null closes kept)."""
    return summaries.missing_profile(bars_of(spark, tables_dir, keep_null_close=True))


MISSING_PROFILE_SQL = with_bars(
    "\nUNION ALL\n".join(
        f"""SELECT symbol, '{c}' AS "column", count(*) AS n_rows, count(*) - count({c}) AS n_missing,
  100.0 * (count(*) - count({c})) / count(*) AS pct_missing,
  {f"count(*) FILTER (WHERE isinf({c}))" if c != "volume" else "CAST(0 AS BIGINT)"} AS n_infinite
FROM current_bars GROUP BY symbol"""
        for c in ("open", "high", "low", "close", "volume")
    )
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, exact median, count and date range of close and volume per symbol."""
    return summaries.column_profile(bars_of(spark, tables_dir))


COLUMN_PROFILE_SQL = with_bars(
    "\nUNION ALL\n".join(
        f"""SELECT symbol, '{c}' AS feature, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max,
  median({c}::DOUBLE) AS median, count({c}) AS n, min(date) AS first_date, max(date) AS last_date
FROM b GROUP BY symbol"""
        for c in ("close", "volume")
    )
)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve date, price and OHLCV columns of a stored table whose names vary in case."""
    from tidemark.operators.columns import normalize_columns as normalize

    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/bar_fetches.parquet")
    renamed = raw.select(*[F.col(c).alias(c.capitalize()) for c in raw.columns])
    return normalize(renamed)
