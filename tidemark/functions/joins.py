"""Broadcast only behind a size check.

A side is marked for broadcast when its measured size is under a bound;
beyond it the join is left to the planner, which shuffles both sides.  The
check counts the side's rows (one small job) and estimates bytes from the
schema, so it holds for any input, not only the inputs the code expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

BROADCAST_MAX_BYTES = 64 * 1024 * 1024
STRING_WIDTH = 32


def row_width(df: DataFrame) -> int:
    """Rough bytes per row: 8 per fixed-width field, ``STRING_WIDTH`` per string or binary field."""
    return sum(STRING_WIDTH if isinstance(f.dataType, (StringType, BinaryType)) else 8 for f in df.schema.fields)


def broadcast_if_small(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``small`` with a broadcast hint if its estimated size is at most ``max_bytes``, else unchanged."""
    if small.count() * row_width(small) <= max_bytes:
        return F.broadcast(small)
    return small
