"""Forecast errors against realised closes, and reports over evaluation runs.

Metrics are one ``groupBy`` per (symbol, model version, horizon) over
prediction/actual pairs; partial aggregation combines map-side, so no group
is ever collected.  R squared uses ``SST = n * var_pop(y)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import div
from tidemark.functions.windows import by_symbol
from tidemark.operators.forecast import distinct_predictions

GROUP = ("symbol", "model_version", "horizon_days")
METRICS = ("mse", "rmse", "mae", "r2")


def prediction_pairs(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Pair each distinct prediction with the close ``horizon_days`` rows after its as-of bar.

    Rows are counted in the symbol's bar series, so weekends and holidays
    never shift the pairing.  Output: key columns, ``p``, ``y`` and ``base``
    (the as-of close).
    """
    numbered = bars.select("symbol", "date", "close", F.row_number().over(by_symbol()).alias("_rn"))
    base = numbered.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("base"), F.col("_rn").alias("_rn0"))
    preds = distinct_predictions(predictions).where(F.col("predicted_price").isNotNull())
    anchored = preds.join(base, ["symbol", "as_of"], "inner")
    target = numbered.select("symbol", F.col("_rn").alias("_rn_target"), F.col("close").alias("y"))
    anchored = anchored.withColumn("_rn_target", F.col("_rn0") + F.col("horizon_days"))
    paired = anchored.join(target, ["symbol", "_rn_target"], "inner")
    return paired.select(
        "symbol", "as_of", "horizon_days", "model_version", F.col("predicted_price").alias("p"), "y", "base"
    )


def r2_from(sse: Column, sst: Column) -> Column:
    """``1 - SSE/SST``; a constant actual gives 1 if exact, else 0."""
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)


def regression_metrics(pairs: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    e = F.col("p") - F.col("y")
    agg = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop("y")).alias("_sst"),
    )
    return agg.select(
        *group, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2_from(F.col("_sse"), F.col("_sst")).alias("r2")
    )


def percentage_metrics(pairs: DataFrame, ape: Column, group: Sequence[str]) -> DataFrame:
    """Errors with the mean of ``ape`` (absolute error as a share of the actual) in percent, from one aggregate."""
    e = F.col("p") - F.col("y")
    agg = pairs.groupBy(*group).agg(
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
        F.sum(e * e).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop("y")).alias("_sst"),
    )
    return agg.select(
        *group, "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", r2_from(F.col("_sse"), F.col("_sst")).alias("r2")
    )


def unscaled_metrics(pairs: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Price-unit errors with MAPE and R squared floored at zero."""
    errors = percentage_metrics(pairs, F.abs(div(F.col("p") - F.col("y"), F.col("y"))), group)
    return errors.withColumn("r2", F.greatest(F.lit(0.0), F.col("r2")))


def price_space_metrics(pairs: DataFrame, group: Sequence[str] = GROUP, floor: float = 1e-4) -> DataFrame:
    """Errors with a guarded percentage error (divisor at least ``floor``) and unfloored R squared."""
    return percentage_metrics(pairs, F.abs(F.col("p") - F.col("y")) / F.greatest(F.lit(floor), F.abs(F.col("y"))), group)


def last_close_baseline(pairs: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Model RMSE beside the RMSE of predicting the as-of close, and the skill ratio."""
    em, eb = F.col("p") - F.col("y"), F.col("base") - F.col("y")
    agg = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(em * em)).alias("model_rmse"),
        F.sqrt(F.avg(eb * eb)).alias("baseline_rmse"),
    )
    return agg.select(
        *group,
        "n",
        "model_rmse",
        "baseline_rmse",
        F.when(F.col("baseline_rmse") != 0, F.lit(1.0) - F.col("model_rmse") / F.col("baseline_rmse")).alias("skill"),
    )
