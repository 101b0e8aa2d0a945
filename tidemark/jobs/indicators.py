"""Technical indicator jobs over each instrument's current daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.series import bars_of
from tidemark.jobs.sqltext import W, div, full, rows
from tidemark.operators import indicators
from tidemark.sources.bars import with_bars


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative strength index over 7, 14 and 21 rows (simple means of gains and losses)."""
    return indicators.rsi(bars_of(spark, tables_dir))


RSI_SQL = with_bars(
    "SELECT symbol, date, "
    + ", ".join(
        f"CASE WHEN row_number() OVER w >= {n} AND (avg(gain) OVER {rows(n)} + avg(loss) OVER {rows(n)}) <> 0 "
        f"THEN 100 * avg(gain) OVER {rows(n)} / (avg(gain) OVER {rows(n)} + avg(loss) OVER {rows(n)}) END AS close_rsi_{n}"
        for n in indicators.RSI_PERIODS
    )
    + f""" FROM (
  SELECT symbol, date, greatest(d, 0) AS gain, greatest(-d, 0) AS loss FROM (
    SELECT symbol, date, coalesce(close - lag(close) OVER w, 0) AS d FROM b {W})
) {W}"""
)


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram from span 12, 26 and 9 exponential averages."""
    return indicators.macd(bars_of(spark, tables_dir))


def adx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average directional index with the plus and minus directional indicators."""
    return indicators.adx(bars_of(spark, tables_dir))


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands over 20 and 30 rows with percent-b and bandwidth."""
    return indicators.bollinger(bars_of(spark, tables_dir))


def _bollinger_sql(n: int) -> str:
    mid, s = full("avg", "close", n), full("stddev_samp", "close", n)
    up, lo = f"({mid} + 2 * {s})", f"({mid} - 2 * {s})"
    return (
        f"{mid} AS price_bb_mid_{n}, {up} AS price_bb_upper_{n}, {lo} AS price_bb_lower_{n}, "
        f"{div(f'close - {lo}', f'{up} - {lo}')} AS price_bb_pct_b_{n}, "
        f"{div(f'{up} - {lo}', mid)} AS price_bb_bandwidth_{n}"
    )


BOLLINGER_SQL = with_bars(
    "SELECT symbol, date, " + ", ".join(_bollinger_sql(n) for n in indicators.BOLLINGER_PERIODS) + f" FROM b {W}"
)


def atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average true range over 14 complete rows."""
    return indicators.atr(bars_of(spark, tables_dir))


ATR_SQL = with_bars(
    "SELECT symbol, date, "
    + full("avg", "tr", 14)
    + f""" AS atr_14 FROM (
  SELECT symbol, date,
    greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
  FROM b {W}
) {W}"""
)


def mfi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money flow index over 14 rows."""
    return indicators.mfi(bars_of(spark, tables_dir))


MFI_SQL = with_bars(f"""
SELECT symbol, date,
  CASE WHEN row_number() OVER w > 14 THEN
    100 - 100 / (1 + sum(pos) OVER {rows(14)} / (sum(neg) OVER {rows(14)} + 1e-9)) END AS mfi_14
FROM (
  SELECT symbol, date,
    CASE WHEN tp > ptp AND flow IS NOT NULL THEN flow ELSE 0 END AS pos,
    CASE WHEN tp < ptp AND flow IS NOT NULL THEN flow ELSE 0 END AS neg
  FROM (
    SELECT symbol, date, tp, lag(tp) OVER w AS ptp, tp * volume AS flow
    FROM (SELECT symbol, date, volume, (high + low + close) / 3.0 AS tp FROM b) {W}
  )
) {W}
""")


def stochastic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stochastic %K over 14 rows and its 3-row mean %D, warm-up filled with series means."""
    return indicators.stochastic(bars_of(spark, tables_dir))


STOCHASTIC_SQL = with_bars(f"""
SELECT symbol, date, stoch_k, coalesce(d0, avg(d0) OVER (PARTITION BY symbol)) AS stoch_d FROM (
  SELECT symbol, date, stoch_k,
    CASE WHEN row_number() OVER w >= 3 THEN avg(stoch_k) OVER {rows(3)} END AS d0
  FROM (
    SELECT symbol, date,
      coalesce(k0, avg(CASE WHEN NOT isinf(k0) THEN k0 END) OVER (PARTITION BY symbol)) AS stoch_k
    FROM (
      SELECT symbol, date,
        CASE WHEN count(low) OVER {rows(14)} = 14 AND count(high) OVER {rows(14)} = 14 THEN
          100 * {div(f'close - min(low) OVER {rows(14)}', f'max(high) OVER {rows(14)} - min(low) OVER {rows(14)}')} END AS k0
      FROM b {W}
    )
  ) {W}
)
""")


def obv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-balance volume."""
    return indicators.obv(bars_of(spark, tables_dir))


OBV_SQL = with_bars(f"""
SELECT symbol, date, sum(step) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv FROM (
  SELECT symbol, date,
    CASE WHEN close > lag(close) OVER w AND volume IS NOT NULL THEN volume::DOUBLE
         WHEN close < lag(close) OVER w AND volume IS NOT NULL THEN -volume::DOUBLE
         ELSE 0.0 END AS step
  FROM b {W}
) {W}
""")


def vpt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume price trend."""
    return indicators.vpt(bars_of(spark, tables_dir))


VPT_SQL = with_bars(f"""
SELECT symbol, date,
  CASE WHEN term IS NOT NULL THEN sum(term) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS vpt
FROM (SELECT symbol, date, volume * ({div('close', 'lag(close) OVER w')} - 1) AS term FROM b {W}) {W}
""")


def chaikin_money_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chaikin money flow over 20 rows."""
    return indicators.chaikin_money_flow(bars_of(spark, tables_dir))


CHAIKIN_MONEY_FLOW_SQL = with_bars(f"""
SELECT symbol, date,
  CASE WHEN count(mv) OVER {rows(20)} = 20 AND sum(volume::DOUBLE) OVER {rows(20)} <> 0
       THEN sum(mv) OVER {rows(20)} / sum(volume::DOUBLE) OVER {rows(20)} END AS chaikin_money_flow
FROM (
  SELECT symbol, date, volume,
    (CASE WHEN high = low THEN 0.0 ELSE {div('(close - low) - (high - close)', 'high - low')} END) * volume AS mv
  FROM b
) {W}
""")
