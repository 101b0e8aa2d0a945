"""Resolve the date, price and OHLCV columns of tables whose names vary.

Feeds name columns ``Close`` or ``close``, ``Date`` or ``timestamp``.  The
resolution looks only at the schema and ends in one ``select`` with aliases.
A table with no usable date or price column is an error rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted names, in order of preference.
DATE_NAMES = ("Date", "date", "datetime", "time", "timestamp")
PRICE_NAMES = ("Close", "close", "price", "Price")
BAR_FIELDS = ("open", "high", "low", "close", "volume")


def _find(columns: list[str], names) -> str | None:
    for n in names:
        if n in columns:
            return n
    return None


def normalize_columns(df: DataFrame, since: str = "1980-01-01") -> DataFrame:
    """``symbol?, date, open, high, low, close, volume`` with lower-case names.

    Dates are parsed, dropped when unparseable or before ``since``, and
    truncated to the day.
    """
    cols = df.columns
    date_col = _find(cols, DATE_NAMES)
    if date_col is None:
        raise ValueError(f"no date column among {DATE_NAMES}: {cols}")
    price_col = _find(cols, PRICE_NAMES)
    if price_col is None:
        raise ValueError(f"no price column among {PRICE_NAMES}: {cols}")
    lower = {c.lower(): c for c in reversed(cols)}
    out = []
    if "symbol" in lower:
        out.append(F.col(lower["symbol"]).alias("symbol"))
    date_value = F.to_date(F.col(date_col).cast("string").try_cast("timestamp"))
    out.append(date_value.alias("date"))
    for field in BAR_FIELDS:
        if field == "close":
            out.append(F.col(price_col).try_cast("double").alias("close"))
        elif field in lower:
            dtype = "bigint" if field == "volume" else "double"
            out.append(F.col(lower[field]).try_cast(dtype).alias(field))
    resolved = df.select(*out)
    return resolved.where(F.col("date") >= F.lit(since).cast("date"))
