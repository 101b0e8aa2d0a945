"""Header CSV series files: the first column is the date, whatever its header.

Series tables are often exchanged as header CSV written from a date-indexed
frame, so the date sits in the first column under an empty or arbitrary
name.  ``read_series_csv`` names that column ``date`` and casts it; the
other columns keep their header names.  A missing path fails (Spark raises
on it) and so does an empty file, because every later stage needs rows.

Pass ``schema`` (the columns after the date, as DDL) on large inputs: it
avoids the extra inference pass over the whole file set and fails fast on a
malformed row.  Without it, types are inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

DATE_FORMAT = "yyyy-MM-dd"


class EmptySeriesError(ValueError):
    """A series file or table that holds no rows."""


def read_series_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read header CSV whose first column is the date; returns ``date`` first, then the other columns."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        rest = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = reader.schema(StructType([StructField("date", StringType(), True), *rest.fields]))
    else:
        reader = reader.option("inferSchema", True).option("dateFormat", DATE_FORMAT)
    df = reader.csv(path)
    first = df.columns[0]
    df = df.withColumnRenamed(first, "date").withColumn("date", F.to_date(F.col("date").cast("string")))
    if df.isEmpty():
        raise EmptySeriesError(f"series file {path} holds no rows")
    return df


def write_series_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV, the ``date`` column first."""
    ordered = df.select("date", *[c for c in df.columns if c != "date"])
    ordered.write.mode("overwrite").option("header", True).option("dateFormat", DATE_FORMAT).csv(path)


def ddl_of(df: DataFrame, skip: str = "date") -> str:
    """The DDL of ``df``'s columns other than ``skip``, for reading its CSV back without inference."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != skip)
