"""Small text helpers for the reference SQL (DuckDB dialect) kept beside each job.

The reference SQL states what a job returns in a second engine, and the tests
compare the two.  DuckDB raises on integer division by zero and gives NaN for
0/0, so divisions spell out the IEEE cases the jobs implement.
"""

from __future__ import annotations


def div(num: str, den: str) -> str:
    """``num / den`` as double; x/0 is +-infinity, 0/0 is null."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({num}) < 0 THEN '-inf'::DOUBLE END) ELSE ({num})::DOUBLE / ({den}) END)"
    )


def pct(num: str, den: str) -> str:
    """``100 * (num / den - 1)`` with :func:`div` semantics."""
    return f"(100 * ({div(num, den)} - 1))"


W = "WINDOW w AS (PARTITION BY symbol ORDER BY date)"


def rows(n: int) -> str:
    """A trailing frame of ``n`` rows on window ``w``."""
    return f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def full(agg: str, expr: str, n: int) -> str:
    """``agg(expr)`` over ``n`` trailing rows, only when all ``n`` are non-null."""
    return f"(CASE WHEN count({expr}) OVER {rows(n)} = {n} THEN {agg}({expr}) OVER {rows(n)} END)"
