"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of each ``window`` consecutive
hashes the smallest is kept, the rightmost on ties.  Two texts that share a
passage of ``window + gram - 1`` characters therefore share a fingerprint, and
its position tells where.  Texts shorter than ``gram`` have one hash of the
whole text; empty and null texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.text import rolling_hashes

GRAM, WINDOW = 12, 32
FINGERPRINT = "array<struct<hash:int,position:int>>"


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (31 bits) and the character positions of their runs."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    least = (rolling_hashes(codes, min(gram, len(codes))) >> np.uint64(33)).astype(np.int32)
    hashes, at = least, np.arange(len(least), dtype=np.int32)
    width, covered = min(window, len(least)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = least[step:] <= least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        covered += step
    kept = at[np.concatenate([[True], at[1:] != at[:-1]])]
    return hashes[kept], kept


def fingerprinter(gram: int = GRAM, window: int = WINDOW):
    """A column function from a text to its fingerprint, an array of (hash, position) in text order."""

    @F.arrow_udf(FINGERPRINT)
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [winnow(text or "", gram, window) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(kept) for _, kept in found)], dtype=np.int32)
        hashes, positions = (pa.array(np.concatenate(x) if x else [], pa.int32()) for x in (list(zip(*found, strict=True)) or [(), ()]))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([hashes, positions], ["hash", "position"]))

    return fingerprint


def likeness(left: Column, right: Column) -> Column:
    """Shared share (Jaccard) of two arrays of fingerprint hashes; two empty ones are alike."""
    shared = F.size(F.array_intersect(left, right))
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)
