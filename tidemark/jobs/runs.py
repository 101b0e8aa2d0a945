"""Evaluation run reports: the metrics of every training run, the latest run,
per-horizon comparisons and radar scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.sqltext import div
from tidemark.session import run_folder
from tidemark.sources import run_metrics as rm
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table

METRICS = rm.METRIC_COLUMNS


def runs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rm.read_run_metrics(read_table(spark, tables_dir, "eval_runs"))


def read_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All run metric lines as one table, with version and timestamp from each file name."""
    return runs_of(spark, tables_dir)


RUNS_CTE = r"""runs AS (
  SELECT file_name, version,
    CASE WHEN regexp_full_match(version, '\d{8}_\d{6}') THEN try_strptime(version, '%Y%m%d_%H%M%S') END AS timestamp,
    horizon, mse, rmse, mae, r2
  FROM (SELECT *, regexp_replace(regexp_replace(file_name, '^seq2seq_evaluation_results_', ''), '\.csv$', '') AS version
        FROM eval_runs)
)"""

READ_RUN_METRICS_SQL = "WITH " + RUNS_CTE + "\nSELECT * FROM runs"


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metric rows of the most recent run; runs sharing the stamp are all kept."""
    return rm.latest_run(runs_of(spark, tables_dir))


LATEST_CTE = "latest AS (SELECT * FROM runs WHERE timestamp = (SELECT max(timestamp) FROM runs))"
LATEST_RUN_SQL = "WITH " + RUNS_CTE + ",\n" + LATEST_CTE + "\nSELECT * FROM latest"


def metric_history(spark: SparkSession, tables_dir: str, metric: str = "mse") -> DataFrame:
    """One metric per horizon across runs, in run time order."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    runs = runs_of(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return runs.select("horizon", "timestamp", "version", F.col(metric).alias("value")).orderBy("horizon", "timestamp")


METRIC_HISTORY_SQL = (
    "WITH " + RUNS_CTE
    + "\nSELECT horizon, timestamp, version, mse AS value FROM runs WHERE timestamp IS NOT NULL ORDER BY horizon, timestamp"
)


def horizon_comparison(spark: SparkSession, tables_dir: str, latest_only: bool = False) -> DataFrame:
    """Mean of each metric per horizon over all runs, or only the latest run."""
    runs = runs_of(spark, tables_dir)
    if latest_only:
        runs = rm.latest_run(runs)
    return runs.groupBy("horizon").agg(*[F.avg(m).alias(m) for m in METRICS])


HORIZON_COMPARISON_SQL = (
    "WITH " + RUNS_CTE
    + "\nSELECT horizon, avg(mse) AS mse, avg(rmse) AS rmse, avg(mae) AS mae, avg(r2) AS r2 FROM runs GROUP BY horizon"
)


def relative_scores(spark: SparkSession, tables_dir: str, latest_only: bool = True) -> DataFrame:
    """Radar scores per horizon: one minus MSE and RMSE relative to their maxima; MAE and R squared as they are.

    Each horizon contributes its row of least version text.  The maxima are
    scalar subqueries over the per-horizon rows.
    """
    from tidemark.functions.columns import div as col_div

    runs = runs_of(spark, tables_dir)
    if latest_only:
        runs = rm.latest_run(runs)
    first = runs.groupBy("horizon").agg(F.min(F.struct("version", *METRICS)).alias("r"))
    chosen = first.select("horizon", *[F.col(f"r.{m}").alias(m) for m in METRICS])
    max_mse = chosen.agg(F.max("mse")).scalar()
    max_rmse = chosen.agg(F.max("rmse")).scalar()
    return chosen.select(
        "horizon",
        (F.lit(1.0) - col_div(F.col("mse"), max_mse)).alias("mse_score"),
        (F.lit(1.0) - col_div(F.col("rmse"), max_rmse)).alias("rmse_score"),
        "mae",
        "r2",
    )


RELATIVE_SCORES_SQL = (
    "WITH " + RUNS_CTE + ",\n" + LATEST_CTE
    + """,
chosen AS (SELECT * FROM latest
  QUALIFY row_number() OVER (PARTITION BY horizon ORDER BY version NULLS FIRST, mse NULLS FIRST, rmse NULLS FIRST,
                             mae NULLS FIRST, r2 NULLS FIRST) = 1)
SELECT horizon, """
    + f"1 - {div('mse', '(SELECT max(mse) FROM chosen)')} AS mse_score, "
    + f"1 - {div('rmse', '(SELECT max(rmse) FROM chosen)')} AS rmse_score, mae, r2 FROM chosen"
)


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unify all run files into one metrics table with run time and version, and export the latest run.

    Writes the unified table and, beside it, the latest run's rows.
    """
    out = run_folder(spark, "metrics_report")
    lines = read_table(spark, tables_dir, "eval_runs")
    version = rm.version_after_results(F.col("file_name"))
    unified = lines.select("file_name", "horizon", *METRICS, version.alias("version")).withColumn(
        "timestamp", rm.stamp_to_timestamp(F.col("version"))
    )
    written = overwrite_table(rm.flag_latest(unified), f"{out}/metrics")
    overwrite_table(written.where("latest").drop("latest"), f"{out}/latest_run")
    return written


METRICS_REPORT_SQL = r"""WITH u AS (
  SELECT file_name, horizon, mse, rmse, mae, r2, version,
    CASE WHEN regexp_full_match(version, '\d{8}_\d{6}') THEN try_strptime(version, '%Y%m%d_%H%M%S') END AS timestamp
  FROM (SELECT *, regexp_extract(file_name, '^.*results_(.*?)\.csv', 1) AS version FROM eval_runs)
)
SELECT *, coalesce(timestamp = (SELECT max(timestamp) FROM u), false) AS latest FROM u"""


def write_run_metrics(
    spark: SparkSession, tables_dir: str, file_name: str | None = None, store: str | None = None
) -> DataFrame:
    """Append one run's per-horizon metrics to a metrics store under its version stamp.

    By default the run is the newest file (greatest stamp, then name); its run
    time is the stamp in its name.  ``store`` names the folder of a lasting
    store; runs add up there, and rewriting a version replaces only it.
    Returns the store.
    """
    runs = runs_of(spark, tables_dir)
    if file_name is None:
        dated = runs.where(F.col("timestamp").isNotNull())
        newest = dated.agg(F.max_by("file_name", F.struct("timestamp", "file_name"))).scalar()
        rows = runs.where(F.col("file_name") == newest)
    else:
        rows = runs.where(F.col("file_name") == F.lit(file_name))
    store = store or f"{run_folder(spark, 'write_run_metrics')}/metrics_store"
    return rm.append_runs(rows.withColumn("version", rm.format_version(F.col("timestamp"))), store)


WRITE_RUN_METRICS_SQL = (
    "WITH " + RUNS_CTE
    + """,
newest AS (SELECT arg_max(file_name, (timestamp, file_name)) AS f FROM runs WHERE timestamp IS NOT NULL)
SELECT strftime(timestamp, '%Y%m%d_%H%M%S') AS version, horizon, mse, rmse, mae, r2
FROM runs WHERE file_name = (SELECT f FROM newest)"""
)
