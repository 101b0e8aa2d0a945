"""Market context jobs: the indicator panel, the combined and preprocessed stage
tables, context features, and the full feature table.

Stage jobs write their table under a fresh run folder of the shared root
(``spark.checkpoint.dir``) and return it read back, which cuts the lineage
and lets a later stage restart from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.windows import whole_series_partitions
from tidemark.jobs.series import bars_of, series_of
from tidemark.jobs.sqltext import W, div, pct, rows
from tidemark.operators import alignment, indicators, summaries
from tidemark.operators.cleaning import fill_gaps
from tidemark.plans import features
from tidemark.session import run_folder
from tidemark.sources.bars import with_bars
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table

PANEL = alignment.PANEL_INDICATORS
COMBINED_COLUMNS = (
    "symbol", "date", "open", "high", "low", "close", "volume", *PANEL, "is_trading_day",
)


def panel_of(spark: SparkSession, tables_dir: str, causal: bool = False) -> DataFrame:
    return alignment.indicator_panel(read_table(spark, tables_dir, "indicator_quotes"), causal=causal)


def combined_of(spark: SparkSession, tables_dir: str, panel: DataFrame | None = None) -> DataFrame:
    return features.combine(series_of(spark, tables_dir), panel if panel is not None else panel_of(spark, tables_dir))


def stored_panel(spark: SparkSession, tables_dir: str, out: str, causal: bool = False) -> DataFrame:
    """Write the panel once under ``out`` and read it back: its size check and its join then read a small file."""
    return overwrite_table(panel_of(spark, tables_dir, causal), f"{out}/panel")


# --- panel ------------------------------------------------------------------


def build_indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the five market indicator closes by date, fill forward then backward, and write the panel table."""
    out = run_folder(spark, "build_indicator_panel")
    return overwrite_table(panel_of(spark, tables_dir), f"{out}/panel")


_ALL_ORDERED = "(ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_RUN_ORDERED = "(ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

PANEL_CTE = (
    "wide AS (SELECT date, "
    + ", ".join(f"max(value) FILTER (WHERE indicator = '{n}') AS {n}" for n in PANEL)
    + " FROM indicator_quotes WHERE indicator IN ("
    + ", ".join(f"'{n}'" for n in PANEL)
    + ") GROUP BY date),\npanel AS (SELECT date, "
    + ", ".join(
        f"coalesce(last_value({n} IGNORE NULLS) OVER {_RUN_ORDERED}, first_value({n} IGNORE NULLS) OVER {_ALL_ORDERED}) AS {n}"
        for n in PANEL
    )
    + ", 1 AS is_trading_day FROM wide)"
)

BUILD_INDICATOR_PANEL_SQL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"


# --- combined -----------------------------------------------------------------

_FILL_RUN = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FILL_ALL = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _fill_sql(c: str, zero: str = "0") -> str:
    return f"coalesce(last_value({c} IGNORE NULLS) OVER {_FILL_RUN}, first_value({c} IGNORE NULLS) OVER {_FILL_ALL}, {zero}) AS {c}"


COMBINED_CTE = (
    "combined AS (SELECT symbol, date, "
    + ", ".join(_fill_sql(c) for c in ("open", "high", "low", "close", "volume", *PANEL, "is_trading_day"))
    + f" FROM (SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, "
    + ", ".join(f"p.{n}" for n in PANEL)
    + f", p.is_trading_day FROM b LEFT JOIN panel p ON b.date = p.date) {W})"
)


def combine_market_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each symbol's daily bars to the panel on the day, fill gaps per symbol, and write the combined table.

    The date overlap and the missing values per symbol and column before the
    fill are written beside it as the stage's log tables.
    """
    out = run_folder(spark, "combine_market_data")
    # The current bars feed three outputs: write them once instead of deduplicating three times.
    bars = overwrite_table(bars_of(spark, tables_dir), f"{out}/current_bars")
    quotes = read_table(spark, tables_dir, "indicator_quotes")
    panel = stored_panel(spark, tables_dir, out)
    combined = features.combine(whole_series_partitions(bars, bars.count()), panel)
    unfilled = features.combine(bars, panel, fill=False)
    overwrite_table(alignment.date_overlap(bars, quotes), f"{out}/log_date_overlap")
    overwrite_table(summaries.missing_profile(unfilled, COMBINED_COLUMNS[2:]), f"{out}/log_missing")
    return overwrite_table(combined, f"{out}/combined")


COMBINE_MARKET_DATA_SQL = with_bars("SELECT * FROM combined", PANEL_CTE, COMBINED_CTE)


def date_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: its bar dates, the panel's dates and the dates in both."""
    return alignment.date_overlap(bars_of(spark, tables_dir), read_table(spark, tables_dir, "indicator_quotes"))


DATE_OVERLAP_SQL = with_bars(
    """
SELECT b.symbol, count(*) AS bar_dates, (SELECT count(*) FROM pd) AS panel_dates, count(pd.date) AS common
FROM b LEFT JOIN pd ON b.date = pd.date GROUP BY b.symbol
""",
    "pd AS (SELECT DISTINCT date FROM indicator_quotes WHERE indicator IN (" + ", ".join(f"'{n}'" for n in PANEL) + "))",
)


# --- preprocessed ---------------------------------------------------------------


def preprocess_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the daily percent return and 14-row return volatility to the combined table and write it."""
    out = run_folder(spark, "preprocess_series")
    pre = features.preprocess(combined_of(spark, tables_dir, stored_panel(spark, tables_dir, out)))
    written = overwrite_table(pre, f"{out}/preprocessed")
    return written.select("symbol", "date", "close", "pct_change", "volatility_14d")


PREPROCESSED_CTE = f"""pre AS (
  SELECT *, coalesce(v, avg(v) OVER (PARTITION BY symbol)) AS volatility_14d FROM (
    SELECT *, CASE WHEN count(r) OVER {rows(14)} = 14 THEN stddev_samp(r) OVER {rows(14)} END AS v FROM (
      SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE {pct('close', 'lag(close) OVER w')} END AS pct_change,
        CASE WHEN isinf({pct('close', 'lag(close) OVER w')}) THEN NULL ELSE {pct('close', 'lag(close) OVER w')} END AS r
      FROM combined {W}
    ) {W}
  )
)"""

PREPROCESS_SERIES_SQL = with_bars(
    "SELECT symbol, date, close, pct_change, volatility_14d FROM pre", PANEL_CTE, COMBINED_CTE, PREPROCESSED_CTE
)


# --- context features --------------------------------------------------------------


def relative_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close relative to the benchmark index level on the same combined row."""
    combined = combined_of(spark, tables_dir)
    return combined.select("symbol", "date", *indicators.relative_strength_columns())


RELATIVE_STRENGTH_SQL = with_bars(
    f"SELECT symbol, date, {div('close', 'spy')} AS relative_strength_spy FROM combined", PANEL_CTE, COMBINED_CTE
)


def rolling_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-row Pearson correlation of each symbol's close with the spy and europe levels."""
    combined = combined_of(spark, tables_dir)
    return combined.select("symbol", "date", *indicators.rolling_correlation_columns())


def _corr_sql(other: str, name: str) -> str:
    sd = f"stddev_samp(close) OVER {rows(30)} * stddev_samp({other}) OVER {rows(30)}"
    return (
        f"CASE WHEN row_number() OVER w >= 30 AND {sd} <> 0 "
        f"THEN covar_samp(close, {other}) OVER {rows(30)} / ({sd}) END AS {name}"
    )


ROLLING_CORRELATION_SQL = with_bars(
    f"SELECT symbol, date, {_corr_sql('spy', 'corr_spy_30d')}, {_corr_sql('europe', 'corr_vgk_30d')} FROM combined {W}",
    PANEL_CTE,
    COMBINED_CTE,
)


def macro_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP quarter change, inflation mean, yield proxy, currency and oil changes per bar."""
    quotes = read_table(spark, tables_dir, "indicator_quotes")
    combined = combined_of(spark, tables_dir)
    macro = alignment.pivot_indicators(quotes, alignment.MACRO_INDICATORS)
    joined = alignment.join_panel(combined, macro, fill=False)
    filled = fill_gaps(joined, list(alignment.MACRO_INDICATORS))
    return filled.select("symbol", "date", *indicators.macro_feature_columns())


MACRO_FEATURES_SQL = with_bars(
    f"""
SELECT symbol, date,
  {pct('gdp', 'lag(gdp, 63) OVER w')} AS gdp_qoq_change,
  CASE WHEN row_number() OVER w >= 126 THEN avg(inflation) OVER {rows(126)} END AS inflation_sma_6m,
  {pct('treasury_etf', 'lag(treasury_etf, 30) OVER w')} AS treasury_yield_proxy_change,
  {pct('eurusd', 'lag(eurusd, 30) OVER w')} AS eurusd_change_30d,
  {pct('crude_oil_etf', 'lag(crude_oil_etf, 30) OVER w')} AS oil_change_30d
FROM macro {W}
""",
    PANEL_CTE,
    COMBINED_CTE,
    """macro_raw AS (
  SELECT date, max(value) FILTER (WHERE indicator = 'gdp') AS gdp, max(value) FILTER (WHERE indicator = 'inflation') AS inflation
  FROM indicator_quotes WHERE indicator IN ('gdp', 'inflation') GROUP BY date
)""",
    "macro AS (SELECT c.symbol, c.date, c.treasury_etf, c.eurusd, c.crude_oil_etf, "
    + _fill_sql("gdp")
    + ", "
    + _fill_sql("inflation")
    + " FROM (SELECT c.*, m.gdp, m.inflation FROM combined c LEFT JOIN macro_raw m ON c.date = m.date) c "
    + "WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date))",
)


# --- full feature table ------------------------------------------------------------


def build_features(spark: SparkSession, tables_dir: str, causal: bool = False) -> DataFrame:
    """Derive the 124-column feature and label table per symbol and write it."""
    out = run_folder(spark, "build_features")
    pre = features.preprocess(combined_of(spark, tables_dir, stored_panel(spark, tables_dir, out)))
    table = features.feature_table(pre, causal=causal)
    return overwrite_table(table, f"{out}/features")


def feature_table_of(spark: SparkSession, tables_dir: str, causal: bool = False, out: str | None = None) -> DataFrame:
    """The feature table as a lazy plan (not written); with ``out``, the panel is stored there first."""
    panel = stored_panel(spark, tables_dir, out, causal) if out else panel_of(spark, tables_dir, causal)
    return features.features_from_bars(series_of(spark, tables_dir), panel, causal)

