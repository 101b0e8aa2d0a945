"""Stage-table storage jobs: the stage sink and the header-CSV series exchange.

Both store the current bars (newest fetch per symbol and date, rows without a
close dropped) in a fresh run folder under the shared checkpoint folder and
continue from the stored files, so the result is exactly what a later stage
would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.series import bars_of
from tidemark.session import run_folder
from tidemark.sources import series_csv, sinks
from tidemark.sources.bars import with_bars

STAGE_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current bars through the stage sink (which refuses an empty table) and read them back."""
    bars = bars_of(spark, tables_dir).select(*STAGE_COLUMNS)
    return sinks.write_table(bars, f"{run_folder(spark, 'write_table')}/current_bars")


WRITE_TABLE_SQL = with_bars("SELECT symbol, date, open, high, low, close, volume FROM b")


def read_series_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current bars as header CSV, date first, and read them back with the series reader.

    The read takes the written schema, so it needs no inference pass; the
    result has ``date`` first, as every series file does.
    """
    bars = bars_of(spark, tables_dir).select(*STAGE_COLUMNS)
    path = f"{run_folder(spark, 'read_series_csv')}/bars_csv"
    series_csv.write_series_csv(bars, path)
    return series_csv.read_series_csv(spark, path, schema=series_csv.ddl_of(bars))


READ_SERIES_CSV_SQL = with_bars("SELECT date, symbol, open, high, low, close, volume FROM b")
