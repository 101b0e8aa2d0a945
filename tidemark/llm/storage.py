"""Intermediate tables in the shared folder, so that a lost executor never costs more than one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return it read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """``df`` with a number in ``column`` that no other row has: the id, if all rows have one of their own.

    Otherwise it is a stored copy with numbers of its own, which stay the same for every use.  Rows can so be told apart,
    and dropped, whatever their ids are.
    """
    ids = df.select(F.col(id_col).cast("bigint").alias("id")).groupBy("id").count()
    repeated = ids.where("count > 1 or id is null")
    if repeated.isEmpty():
        return df.withColumn(column, F.col(id_col).cast("bigint"))
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered")
