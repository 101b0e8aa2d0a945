"""Turning stored predictions into served forecasts.

Predictions and bars are both keyed by ``(symbol, date)``; joins use those
keys so the bar side keeps the partitioning of its dedup aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div, pct_change_from
from tidemark.functions.holidays import nth_open_day_after

HORIZONS = (1, 3, 7)
PREDICTION_KEY = ("symbol", "as_of", "horizon_days", "model_version")
MODEL_TYPE = "LSTM (Multi-horizon)"


def normalized_symbol(c: Column) -> Column:
    """Ticker as served: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def nearest_horizon(requests: DataFrame, horizons: Sequence[int] = HORIZONS, keep: Sequence[str] = ()) -> DataFrame:
    """Snap ``days_ahead`` to the nearest served horizon (the smaller on ties); null means all.

    ``keep`` names further request columns to carry along.
    """
    d = F.col("days_ahead")
    candidates = F.array(*[F.struct(F.abs(d - F.lit(h)).alias("dist"), F.lit(h).alias("h")) for h in horizons])
    nearest = F.array_min(candidates)["h"]
    chosen = F.when(d.isNull(), F.array(*[F.lit(h) for h in horizons])).otherwise(F.array(nearest))
    return requests.select(
        "request_id",
        normalized_symbol(F.col("symbol")).alias("symbol"),
        "days_ahead",
        F.explode(chosen).alias("horizon_days"),
        *keep,
    )


def move_limit(k: Column) -> Column:
    """Largest allowed move for a ``k``-day horizon: 5% for the first day, 3% a day after."""
    k = k.cast("double")
    return F.lit(0.05) * F.least(k, F.lit(1.0)) + F.lit(0.03) * F.greatest(F.lit(0.0), k - F.lit(1.0))


def clamp_to(pred: Column, base: Column, limit: Column) -> Column:
    """``pred`` limited to ``base * (1 +- limit)``; a null prediction stays null."""
    lo, hi = base * (F.lit(1.0) - limit), base * (F.lit(1.0) + limit)
    return F.when(pred.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(lo, F.least(pred, hi)))


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Rows equal in the key are copies; keep one."""
    return predictions.dropDuplicates(list(PREDICTION_KEY))


def clamp_forecast(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Clamp each prediction's move from the close on its as-of date."""
    base = bars.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("_base"))
    joined = distinct_predictions(predictions).join(base, ["symbol", "as_of"], "inner")
    clamped = clamp_to(F.col("predicted_price"), F.col("_base"), move_limit(F.col("horizon_days")))
    return joined.select(
        *PREDICTION_KEY,
        clamped.alias("clamped"),
        F.coalesce(clamped != F.col("predicted_price"), F.lit(False)).alias("clamped_flag"),
    )


def percent_to_price(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Read predictions as percent moves from the as-of close and convert them back."""
    base = bars.select("symbol", F.col("date").alias("as_of"), F.col("close").alias("_base"))
    joined = distinct_predictions(predictions).join(base, ["symbol", "as_of"], "inner")
    pct = pct_change_from(F.col("predicted_price"), F.col("_base"))
    return joined.select(
        *PREDICTION_KEY,
        pct.alias("pct"),
        (F.col("_base") * (F.lit(1.0) + pct / F.lit(100.0))).alias("price"),
    )


def daily_forecast(predictions: DataFrame, bars: DataFrame, horizons: Sequence[int] = HORIZONS, model_type: str = MODEL_TYPE) -> DataFrame:
    """The newest model's newest predictions per symbol, clamped, rounded and dated.

    The last price is the symbol's newest close; each forecast is dated the
    ``horizon``-th trading day after it.
    """
    latest_bar = bars.groupBy("symbol").agg(
        F.max("date").alias("last_price_date"), F.max_by("close", "date").alias("last_price")
    )
    newest_version = predictions.groupBy("symbol").agg(F.max("model_version").alias("model_version"))
    in_version = predictions.join(newest_version, ["symbol", "model_version"], "left_semi")
    newest_as_of = in_version.groupBy("symbol").agg(F.max("as_of").alias("as_of"))
    chosen = in_version.join(newest_as_of, ["symbol", "as_of"], "left_semi").where(
        F.col("horizon_days").isin(*horizons)
    )
    per_horizon = chosen.groupBy("symbol", "model_version", "horizon_days").agg(
        F.max("predicted_price").alias("_pred")
    )
    joined = per_horizon.join(latest_bar, "symbol", "inner")
    k = F.col("horizon_days")
    clamped = clamp_to(F.col("_pred"), F.col("last_price"), move_limit(k))
    return joined.select(
        "symbol",
        k.alias("horizon_days"),
        k.alias("trading_days"),
        F.bround(clamped, 2).alias("predicted_price"),
        nth_open_day_after(F.col("last_price_date"), k).alias("prediction_date"),
        "last_price",
        "last_price_date",
        F.lit(model_type).alias("model_type"),
        "model_version",
    )


def forecast_bands(forecasts: DataFrame, lower_step: float = 0.015, upper_step: float = 0.02) -> DataFrame:
    """Illustrative path: the last price at position 0, then each horizon's forecast
    with bands widening linearly with position (not a confidence interval)."""
    start = forecasts.groupBy("symbol").agg(
        F.max("last_price_date").alias("date"), F.max_by("last_price", "last_price_date").alias("price")
    ).select("symbol", F.lit(0).alias("position"), "date", "price")
    steps = forecasts.select(
        "symbol",
        F.row_number().over(Window.partitionBy("symbol").orderBy("horizon_days")).cast("int").alias("position"),
        F.col("prediction_date").alias("date"),
        F.col("predicted_price").alias("price"),
    )
    path = start.unionByName(steps)
    pos = F.col("position").cast("double")
    return path.select(
        "symbol",
        "position",
        "date",
        "price",
        (F.col("price") * (F.lit(1.0) - F.lit(lower_step) * pos)).alias("lower"),
        (F.col("price") * (F.lit(1.0) + F.lit(upper_step) * pos)).alias("upper"),
    )


def forecast_change(forecasts: DataFrame) -> DataFrame:
    change = F.col("predicted_price") - F.col("last_price")
    return forecasts.select(
        "symbol",
        "horizon_days",
        change.alias("change"),
        (F.lit(100.0) * div(change, F.col("last_price"))).alias("pct_change"),
    )


def answer_requests(snapped: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Match snapped requests to forecast rows; unknown symbols are answered ``found = false``."""
    f = forecasts.select("symbol", "horizon_days", "predicted_price", "prediction_date", "last_price", F.lit(True).alias("_found"))
    joined = snapped.join(f, ["symbol", "horizon_days"], "left")
    return joined.select(
        "request_id",
        "horizon_days",
        "symbol",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "predicted_price",
        "prediction_date",
        "last_price",
    )
