"""Scoring with a recurrent network that was trained elsewhere.

The network is delivered as one JSON file::

    {"version": "20250101_120000", "length": 30,
     "state": [[...]], "input": [[...]], "bias": [...],
     "outputs": {"1": {"state": [...], "last": [...], "bias": 0.0}, ...}}

It reads ``length`` rows of inputs, oldest first, from a state of zeros:
``h = tanh(state @ h + input @ x + bias)``.  The output for a horizon is
``state @ h + last @ x + bias`` after the last row.  Tasks score their windows in
batches with NumPy, so any file of this form can replace another.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidemark.functions.windows import by_symbol
from tidemark.operators.datasets import TRAIN, scaled, split_column, unscaled

BATCH = 4096


class Network(NamedTuple):
    version: str
    length: int
    horizons: tuple[int, ...]
    state: np.ndarray
    input: np.ndarray
    bias: np.ndarray
    out_state: np.ndarray
    out_last: np.ndarray
    out_bias: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """One output per window and horizon; ``windows`` has the shape (n, length, inputs)."""
        h = np.zeros((len(windows), len(self.bias)))
        for row in range(self.length):
            h = np.tanh(h @ self.state.T + windows[:, row] @ self.input.T + self.bias)
        return h @ self.out_state.T + windows[:, -1] @ self.out_last.T + self.out_bias


def read_network(spark: SparkSession, path: str) -> Network:
    text = spark.read.text(path, wholetext=True).first()[0]
    given = json.loads(text)
    outputs = {int(k): out for k, out in given["outputs"].items()}
    horizons = tuple(sorted(outputs))
    part = lambda name: np.array([outputs[k][name] for k in horizons], float)
    weights = [np.array(given[name], float) for name in ("state", "input", "bias")]
    return Network(given["version"], int(given["length"]), horizons, *weights, part("state"), part("last"), part("bias"))


def _predictor(network: Network) -> Callable:
    def load() -> Callable[[np.ndarray], np.ndarray]:
        return network.predict

    return load


def scaled_inputs(bars: DataFrame) -> DataFrame:
    """``symbol, date, x, low, high``: close and volume scaled to the symbol's training range, with the close's range.

    A missing volume takes the median of the training volumes, and 0 if there are none.
    """
    rows = bars.select("symbol", "date", "close", F.col("volume").cast("double").alias("volume"), split_column().alias("split"))
    names = [(f, c) for c in ("close", "volume") for f in ("min", "max")]
    ranges = [getattr(F, f)(c).alias(f"{c}_{f}") for f, c in names]
    fitted = rows.where(F.col("split") == TRAIN).groupBy("symbol").agg(*ranges, F.median("volume").alias("median"))
    volume = scaled(F.coalesce("volume", "median"), F.col("volume_min"), F.col("volume_max"))
    close = scaled(F.col("close"), F.col("close_min"), F.col("close_max"))
    x = F.array(close, F.coalesce(volume, F.lit(0.0)))
    return rows.join(fitted, "symbol").select("symbol", "date", x.alias("x"), F.col("close_min").alias("low"), F.col("close_max").alias("high"))


def score_history(bars: DataFrame, network: Network) -> DataFrame:
    """``symbol, as_of, horizon_days, predicted_price, model_version`` for every bar that ends a full window."""
    rows = scaled_inputs(bars)
    window = F.flatten(F.collect_list("x").over(by_symbol().rowsBetween(1 - network.length, 0)))
    inputs = network.input.shape[1]
    predict = predict_batch_udf(
        _predictor(network), return_type=ArrayType(DoubleType()), batch_size=BATCH, input_tensor_shapes=[[network.length, inputs]]
    )
    windows = rows.select("symbol", "date", "low", "high", window.alias("window")).where(F.size("window") == network.length * inputs)
    outputs = windows.select("symbol", "date", "low", "high", predict("window").alias("outputs"))
    answers = F.arrays_zip(F.array(*map(F.lit, network.horizons)).alias("horizon_days"), F.col("outputs").alias("output"))
    return outputs.select("symbol", F.col("date").alias("as_of"), "low", "high", F.inline(answers).alias("horizon_days", "output")).select(
        "symbol",
        "as_of",
        "horizon_days",
        unscaled(F.col("output"), F.col("low"), F.col("high")).alias("predicted_price"),
        F.lit(network.version).alias("model_version"),
    )
