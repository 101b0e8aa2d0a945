"""Training data free of look-ahead: chronological splits, scaling and windows.

Statistics are fitted on each series' training rows only and applied to all
of its rows.  Fitted statistics are one row per symbol, produced by a
``groupBy("symbol")`` over data the split window already partitioned by
symbol, so joining them back needs no further shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import pct_change_from
from tidemark.functions.windows import by_symbol, running, whole_series

KEY_COLS = ("symbol", "date")
TRAIN, VALIDATION, TEST = "train", "validation", "test"
SEQUENCE_LENGTH = 30
HORIZONS = (1, 3, 7)


def split_column(train: float = 0.7, validation: float = 0.15, key="symbol", counted: Column | None = None) -> Column:
    """``train`` for rows ``1..floor(0.7 n)``, ``validation`` for the next
    ``floor(0.15 n)``, ``test`` for the rest (floors in double arithmetic).

    With ``counted``, only rows where it is not null have a place."""
    counted = F.lit(1) if counted is None else counted
    n = F.count(counted).over(whole_series(key)).cast("double")
    rn = F.count(counted).over(running(key))
    n_train = F.floor(n * F.lit(float(train)))
    n_val = F.floor(n * F.lit(float(validation)))
    return F.when(rn <= n_train, F.lit(TRAIN)).when(rn <= n_train + n_val, F.lit(VALIDATION)).otherwise(F.lit(TEST))


def chronological_split(df: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    return df.select(
        "*",
        F.row_number().over(by_symbol()).cast("int").alias("row_number"),
        split_column(train, validation).alias("split"),
    )


def fit_minmax(split_df: DataFrame, features: Sequence[str], split: str = "split") -> DataFrame:
    """Training ``min`` and ``max`` per symbol and feature (long form)."""
    aggs = []
    for c in features:
        t = F.when(F.col(split) == TRAIN, F.col(c).cast("double"))
        aggs += [F.min(t).alias(f"{c}__min"), F.max(t).alias(f"{c}__max")]
    wide = split_df.groupBy("symbol").agg(*aggs)
    stats = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                for c in features
            ]
        )
    ).alias("s")
    return wide.select("symbol", stats).select("symbol", "s.feature", "s.min", "s.max")


def _wide_stats(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    return stats.groupBy("symbol").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("min"))).alias(f"{c}__min") for c in features],
        *[F.max(F.when(F.col("feature") == c, F.col("max"))).alias(f"{c}__max") for c in features],
    )


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; a zero range divides by 1.  No clamping."""
    rng = hi - lo
    return F.when(rng == 0, x - lo).otherwise((x - lo) / rng)


def unscaled(y: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return F.when(rng == 0, y + lo).otherwise(y * rng + lo)


def apply_minmax(df: DataFrame, stats: DataFrame, features: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``{feature}{suffix}`` scaled with the symbol's fitted statistics."""
    joined = df.join(_wide_stats(stats, features), "symbol", "left")
    cols = [
        scaled(F.col(c).cast("double"), F.col(f"{c}__min"), F.col(f"{c}__max")).alias(f"{c}{suffix}") for c in features
    ]
    return joined.select(*df.columns, *cols)


def inverse_scale(df: DataFrame, stats: DataFrame, feature: str, scaled_col: str, out: str) -> DataFrame:
    """Map scaled values back with the symbol's statistics for ``feature``.

    A symbol without statistics keeps the value unchanged.
    """
    s = stats.where(F.col("feature") == feature).select("symbol", F.col("min").alias("_lo"), F.col("max").alias("_hi"))
    joined = df.join(s, "symbol", "left")
    value = F.when(F.col("_lo").isNull() & F.col("_hi").isNull(), F.col(scaled_col)).otherwise(
        unscaled(F.col(scaled_col), F.col("_lo"), F.col("_hi"))
    )
    return joined.select(*[c for c in df.columns if c != out], value.alias(out))


def percent_targets(bars: DataFrame, horizons: Sequence[int] = HORIZONS, price: str = "close") -> DataFrame:
    """Conventional forward returns ``100 * (c[+k] / c - 1)`` with the base close kept."""
    w = by_symbol()
    return bars.select(
        *KEY_COLS,
        F.col(price).alias("base_close"),
        *[pct_change_from(F.lead(price, k).over(w), F.col(price)).alias(f"pct_target_{k}d") for k in horizons],
    )


def sequence_windows(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    split: str = "split",
) -> DataFrame:
    """One sample per row with ``length - 1`` earlier rows in the same symbol and split.

    ``x`` is the window's feature rows oldest first; ``y`` the last row's
    targets.  A split of ``m`` rows gives ``m - length + 1`` samples.  Windows
    are built last and never shuffled: they are ``length`` times wider than a row.
    """
    w = by_symbol(["symbol", split])
    frame = w.rowsBetween(1 - length, 0)
    row = F.array(*[F.col(c).cast("double") for c in features])
    staged = df.select(
        *KEY_COLS,
        split,
        F.collect_list(row).over(frame).alias("x"),
        F.array(*[F.col(c).cast("double") for c in targets]).alias("y"),
    )
    return staged.where(F.size("x") == length)


def next_step_windows(
    df: DataFrame,
    features: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    split: str = "split",
) -> DataFrame:
    """Windows labelled by the whole next feature row in the same split (``m - length`` samples)."""
    w = by_symbol(["symbol", split])
    frame = w.rowsBetween(1 - length, 0)
    row = F.array(*[F.col(c).cast("double") for c in features])
    staged = df.select(
        *KEY_COLS,
        split,
        F.collect_list(row).over(frame).alias("x"),
        F.lead(row, 1).over(w).alias("y"),
    )
    return staged.where((F.size("x") == length) & F.col("y").isNotNull())


def numeric_features(df: DataFrame, exclude: Sequence[str] = (), drop_patterns: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order, minus ``exclude`` and names containing a pattern."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal")
    out = []
    for name, dtype in df.dtypes:
        if name in exclude or not dtype.startswith(numeric):
            continue
        if any(p in name.lower() for p in drop_patterns):
            continue
        out.append(name)
    return out


def select_features(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Model inputs: every numeric non-target column in table order, next to the key."""
    cols = numeric_features(df, exclude=[*KEY_COLS, *targets])
    return df.select(*KEY_COLS, *cols)

