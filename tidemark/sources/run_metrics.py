"""Evaluation run metrics: one file per training run, one line per horizon.

The run time lives in the file name (``..._yyyyMMdd_HHmmss.csv``).  Reading
derives ``version`` and ``timestamp`` from it.  The metrics store only ever
grows: every write adds files, and readers take each version's newest write.  Rewriting a version so replaces it in one step, and no reader
sees it missing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_PREFIX = "seq2seq_evaluation_results_"
FILE_SUFFIX = ".csv"
STAMP_PATTERN = r"^\d{8}_\d{4}[0-5]\d$"
METRIC_COLUMNS = ("mse", "rmse", "mae", "r2")
STORE_SCHEMA = "horizon string, mse double, rmse double, mae double, r2 double, write_id string, version string"


def stamp_to_timestamp(stamp: Column) -> Column:
    """``yyyyMMdd_HHmmss`` text as a naive timestamp; null unless it matches exactly."""

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2))
    return F.when(F.coalesce(stamp.rlike(STAMP_PATTERN), F.lit(False)), ts)


def version_from_file_name(file_name: Column) -> Column:
    """The file name without the run-file prefix and the ``.csv`` suffix."""
    no_prefix = F.regexp_replace(file_name, "^" + FILE_PREFIX, "")
    return F.regexp_replace(no_prefix, r"\.csv$", "")


def version_after_results(file_name: Column) -> Column:
    """The text after the last ``results_`` and before ``.csv``."""
    return F.regexp_extract(file_name, r"^.*results_(.*?)\.csv", 1)


def read_run_metrics(lines: DataFrame) -> DataFrame:
    """Every run-file line with ``version`` and ``timestamp`` from its file name."""
    version = version_from_file_name(F.col("file_name"))
    return lines.select(
        "file_name",
        version.alias("version"),
        stamp_to_timestamp(version).alias("timestamp"),
        "horizon",
        *METRIC_COLUMNS,
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Rows whose timestamp equals the greatest non-null one (ties all kept).

    The maximum is a scalar subquery, so no join or single-partition window
    is needed.
    """
    newest = runs.agg(F.max("timestamp")).scalar()
    return runs.where(F.col("timestamp") == newest)


def flag_latest(runs: DataFrame) -> DataFrame:
    newest = runs.agg(F.max("timestamp")).scalar()
    return runs.withColumn("latest", F.coalesce(F.col("timestamp") == newest, F.lit(False)))


def format_version(run_time: Column) -> Column:
    return F.date_format(run_time, "yyyyMMdd_HHmmss")


def append_runs(rows: DataFrame, store_path: str) -> DataFrame:
    """Add runs (``version``, ``horizon`` and the metrics) to the store and return the whole store.

    A run has one row per horizon.  One task writes each version, so a version lies whole in one file; a file holds many.
    """
    write_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    out = rows.select("version", "horizon", *METRIC_COLUMNS, F.lit(write_id).alias("write_id"))
    out.repartition("version").write.mode("append").parquet(store_path)
    return read_store(rows.sparkSession, store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Every stored run: ``version, horizon`` and the metrics of each version's newest write.

    Stores that began with one folder per version (``version=...``) are read too.
    """
    newest = F.max("write_id").over(Window.partitionBy("version"))
    files = spark.read.schema(STORE_SCHEMA).parquet(store_path, recursiveFileLookup=True)
    folder = F.regexp_extract("_metadata.file_path", "/version=([^/]+)/[^/]+$", 1)
    for _ in ("the path", "the folder's name"):  # each has its own escapes
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    named = F.when(~folder.isin("", "__HIVE_DEFAULT_PARTITION__"), folder)
    stored = files.withColumn("version", F.coalesce("version", named)).withColumn("_newest", newest)
    return stored.where(F.col("write_id") == F.col("_newest")).select("version", "horizon", *METRIC_COLUMNS)


def read_run_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per run file under ``path`` (a folder or glob): ``file_name, readable, rows``.

    A readable file has the header ``Horizon,MSE,RMSE,MAE,R2`` and at least one
    line after it, all well formed; ``rows`` holds these lines, with null for
    an empty field.  Run files have a few lines, so each is read whole.  Files
    of no bytes hold nothing and have no row.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=f"{FILE_PREFIX}*{FILE_SUFFIX}")
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != "")
    entry = "horizon string, mse double, rmse double, mae double, r2 double, malformed string"
    parsed = F.transform(
        F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
        lambda line: F.from_csv(line, entry, {"columnNameOfCorruptRecord": "malformed"}),
    )
    staged = files.select(F.col("_metadata.file_name").alias("file_name"), lines.alias("lines")).withColumn("rows", parsed)
    headed = F.coalesce(F.lower(F.get("lines", F.lit(0))) == "horizon,mse,rmse,mae,r2", F.lit(False))
    sound = (F.size("rows") > 0) & F.forall("rows", lambda row: row["malformed"].isNull())
    return staged.select("file_name", (headed & sound).alias("readable"), "rows")


def import_run_files(spark: SparkSession, path: str, store_path: str) -> list[str]:
    """Add the run files under ``path`` to the store; returns the names of unreadable files, which are skipped.

    Importing a file again replaces its version's rows and no others.
    """
    files = read_run_files(spark, path)
    rows = files.where("readable").select(version_from_file_name(F.col("file_name")).alias("version"), F.inline("rows"))
    append_runs(rows, store_path)
    return [r.file_name for r in files.where("not readable").select("file_name").orderBy("file_name").toLocalIterator()]


def imported_runs(spark: SparkSession, store_path: str) -> DataFrame:
    """The store's rows with the file name and run time that belong to each version."""
    runs = read_store(spark, store_path).withColumn("version", F.coalesce("version", F.lit("")))
    name = F.concat(F.lit(FILE_PREFIX), "version", F.lit(FILE_SUFFIX))
    return runs.select(name.alias("file_name"), "version", stamp_to_timestamp(F.col("version")).alias("timestamp"), "horizon", *METRIC_COLUMNS)
