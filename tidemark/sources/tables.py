"""Declared schemas of the stored market tables and a reader for them.

Reading with a declared schema avoids inference, fails fast on a drifted
file and lets Spark push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BAR_FETCHES = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

MARKET_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("symbol", StringType()),
    ("function", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

INDICATOR_QUOTES = _schema(
    ("indicator", StringType()),
    ("date", DateType()),
    ("value", DoubleType()),
)

EVAL_RUNS = _schema(
    ("file_name", StringType()),
    ("horizon", StringType()),
    ("mse", DoubleType()),
    ("rmse", DoubleType()),
    ("mae", DoubleType()),
    ("r2", DoubleType()),
)

MODEL_PREDICTIONS = _schema(
    ("symbol", StringType()),
    ("as_of", DateType()),
    ("horizon_days", IntegerType()),
    ("predicted_price", DoubleType()),
    ("model_version", StringType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("symbol", StringType()),
    ("days_ahead", IntegerType()),
    ("requested_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "bar_fetches": BAR_FETCHES,
    "market_payloads": MARKET_PAYLOADS,
    "indicator_quotes": INDICATOR_QUOTES,
    "eval_runs": EVAL_RUNS,
    "model_predictions": MODEL_PREDICTIONS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
