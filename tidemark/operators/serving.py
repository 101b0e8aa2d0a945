"""What stored predictions were worth once their prices were known.

Intervals learned from earlier errors, the choice of the model version to
serve, and a replay of the forecasts that requests were answered with.
Nothing here looks at a bar or a version before it was known.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.windows import by_symbol
from tidemark.operators.forecast import distinct_predictions, nearest_horizon
from tidemark.sources.run_metrics import stamp_to_timestamp

#: Versions whose errors differ by less than this share count as equally good.
TIE = 1e-9
SECONDS_A_DAY = 86_400
#: Days per block of the as-of join between requests and forecasts.
BLOCK_DAYS = 30


def with_actuals(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Every distinct prediction with ``actual``, the close ``horizon_days`` rows after its as-of bar, and its date
    ``known_on``; both are null while there is no such row."""
    numbered = bars.select("symbol", "date", "close", F.row_number().over(by_symbol()).alias("_place"))
    start = numbered.select("symbol", F.col("date").alias("as_of"), F.col("_place").alias("_start"))
    end = numbered.select("symbol", F.col("_place").alias("_end"), F.col("close").alias("actual"), F.col("date").alias("known_on"))
    anchored = distinct_predictions(predictions).join(start, ["symbol", "as_of"], "left")
    return anchored.withColumn("_end", F.col("_start") + F.col("horizon_days")).join(end, ["symbol", "_end"], "left").drop("_start", "_end")


INTERVALS = (
    "symbol string, model_version string, horizon_days int, as_of date, predicted_price double, "
    "n_calibration bigint, lower double, upper double, covered boolean"
)


def forecast_intervals(predictions: DataFrame, bars: DataFrame, tenths: int = 9) -> DataFrame:
    """An interval around every prediction that holds the price in ``tenths`` of ten cases.

    Its half width is a split-conformal quantile of the errors that the same model version made for the same symbol and
    horizon and that were known on the as-of date: the r-th smallest of n, with r = tenths * (n + 1) / 10 rounded up.
    Without that many errors it is null.  A task holds one symbol's predictions of one version and horizon, at most one
    a day.
    """

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("as_of", ignore_index=True)
        errors = (rows["predicted_price"] - rows["actual"]).abs()
        usable = errors.notna() & rows["known_on"].notna()
        arriving = sorted(zip(rows["known_on"][usable], errors[usable], strict=True))
        known: list[float] = []
        counts, widths, taken = [], [], 0
        for as_of in rows["as_of"]:
            upto = bisect_right(arriving, as_of, lo=taken, key=lambda event: event[0])
            for _, error in arriving[taken:upto]:
                insort(known, error)
            taken, n = upto, len(known)
            rank = -(-tenths * (n + 1) // 10)
            counts.append(n)
            widths.append(known[rank - 1] if rank <= n else None)
        width = pd.Series(widths, dtype="float64")
        covered = (errors <= width).astype("boolean").mask(errors.isna() | width.isna())
        return rows.assign(n_calibration=counts, lower=rows["predicted_price"] - width, upper=rows["predicted_price"] + width, covered=covered)[
            [field.split()[0] for field in INTERVALS.split(", ")]
        ]

    return with_actuals(predictions, bars).groupBy("symbol", "model_version", "horizon_days").applyInPandas(measure, INTERVALS)


def promote_models(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """The errors of every symbol's model versions on the cases that all of them predicted, and which one to serve.

    A case is an as-of date and horizon with a known price.  The least RMSE serves; among equals, and without common
    cases, the newest version does.
    """
    versions = predictions.select("symbol", "model_version").distinct()
    counted = versions.groupBy("symbol").agg(F.count(F.lit(1)).alias("_versions"))
    error = F.col("predicted_price") - F.col("actual")
    scored = with_actuals(predictions, bars).where(error.isNotNull())
    cases = scored.groupBy("symbol", "as_of", "horizon_days").agg(F.collect_list(F.struct("model_version", (error * error).alias("square"))).alias("_scores"))
    common = cases.join(counted, "symbol").where(F.size("_scores") == F.col("_versions")).select("symbol", F.inline("_scores"))
    errors = common.groupBy("symbol", "model_version").agg(F.count(F.lit(1)).alias("n_common"), F.sqrt(F.avg("square")).alias("rmse"))
    judged = versions.join(errors, ["symbol", "model_version"], "left").withColumn("_least", F.min("rmse").over(Window.partitionBy("symbol")))
    equal = F.coalesce(F.col("rmse") - F.col("_least") <= TIE * F.col("rmse"), F.lit(True))
    served = F.max(F.when(equal, F.col("model_version"))).over(Window.partitionBy("symbol"))
    return judged.select(
        "symbol", "model_version", F.coalesce("n_common", F.lit(0)).alias("n_common"), "rmse", (F.col("model_version") == served).alias("serving")
    )


def served_forecasts(predictions: DataFrame, until: int) -> DataFrame:
    """Which prediction was the newest one from when to when, per symbol and horizon, in seconds since 1970 (UTC).

    A prediction can be served from the day after its as-of date, once its model version exists; the greatest as-of date
    wins, then the greatest version.  Spans end at ``until`` at the latest and are repeated for each block of days that
    they touch.
    """
    made = stamp_to_timestamp(F.col("model_version"))
    made = F.unix_date(made.cast("date")) * SECONDS_A_DAY + F.hour(made) * 3600 + F.minute(made) * 60 + F.second(made)
    ready = predictions.where(F.col("predicted_price").isNotNull() & made.isNotNull()).withColumn(
        "_from", F.greatest((F.unix_date("as_of") + 1) * SECONDS_A_DAY, made).cast("long")
    )
    order = Window.partitionBy("symbol", "horizon_days").orderBy("_from")
    spans = ready.select(
        "symbol",
        "horizon_days",
        "_from",
        F.coalesce(F.lead("_from").over(order), F.lit(until + 1)).alias("_to"),
        F.max(F.struct("as_of", "model_version", "predicted_price", "actual")).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_served"),
    ).where((F.col("_from") < F.col("_to")) & (F.col("_from") <= until))
    return spans.withColumn("_block", F.explode(F.sequence(_block(F.col("_from")), _block(F.least(F.col("_to") - 1, F.lit(until))))))


def _block(seconds):
    return F.floor(seconds / (BLOCK_DAYS * SECONDS_A_DAY)).cast("long")


def audit_served_forecasts(requests: DataFrame, predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """What every forecast request could be told when it arrived, beside the price that came.

    ``status`` is ``no_forecast``, ``pending`` (the price is not known yet) or ``scored``.  Requests meet only the
    forecasts of their own block of days, so a much requested symbol spreads over its blocks.
    """
    arrived = F.floor(F.unix_micros("requested_at") / 1_000_000).cast("long")
    until = requests.agg(F.max(arrived)).first()[0] or 0
    asked = nearest_horizon(requests, keep=("requested_at",)).withColumn("_at", arrived)
    spans = served_forecasts(with_actuals(predictions, bars), until)
    here = asked.withColumn("_block", _block(F.col("_at"))).alias("r")
    same = ["symbol", "horizon_days", "_block"]
    matched = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in same] + [F.col("s._from") <= F.col("r._at"), F.col("r._at") < F.col("s._to")]
    found = here.join(spans.alias("s"), matched, "left").select("r.request_id", "r.horizon_days", "r.symbol", "s._served.*")
    status = F.when(F.col("as_of").isNull(), "no_forecast").when(F.col("actual").isNull(), "pending").otherwise("scored")
    return found.select(
        "request_id", "horizon_days", "symbol", status.alias("status"), "as_of", "model_version", "predicted_price", "actual",
        (F.col("predicted_price") - F.col("actual")).alias("error"),
    )
