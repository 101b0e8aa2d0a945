"""Column-level helpers shared by all operators."""

from tidemark.functions.columns import div, finite_or_null, is_infinite, pct_change_from
from tidemark.functions.joins import broadcast_if_small
from tidemark.functions.windows import (
    by_symbol,
    full,
    newest_first,
    running,
    trailing,
    whole_series,
)

__all__ = [
    "broadcast_if_small",
    "by_symbol",
    "div",
    "finite_or_null",
    "full",
    "is_infinite",
    "newest_first",
    "pct_change_from",
    "running",
    "trailing",
    "whole_series",
]
