"""Table sinks: stage tables are Parquet (or header CSV) folders written whole.

``overwrite_table`` replaces the table at a path and returns it read back, so
the caller continues from the stored files instead of the full lineage.  The
write is a Spark job: a lost executor's tasks are retried and the output
commit is atomic per job.  ``write_table`` is the stage sink: it also
refuses an empty table, since an empty stage would silently empty every
later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder
from tidemark.sources.series_csv import EmptySeriesError, ddl_of, read_series_csv, write_series_csv


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema: an empty partitioned table has no file to infer one from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite a stage table at ``path`` unless ``df`` is empty; return the stored table.

    The rows are computed once, into a run folder, and checked there: a failed
    or empty stage leaves the table at ``path`` as it was.
    ``fmt`` is ``parquet`` or ``csv`` (header CSV with the date first, read
    back with the written schema, so no inference pass is needed).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown table format {fmt!r}; use 'parquet' or 'csv'")
    df = overwrite_table(df, run_folder(df.sparkSession, "staged_table"))
    if df.isEmpty():
        raise EmptySeriesError(f"refusing to write an empty table to {path}")
    if fmt == "parquet":
        return overwrite_table(df, path)
    write_series_csv(df, path)
    return read_series_csv(df.sparkSession, path, schema=ddl_of(df)).select(*df.columns)
