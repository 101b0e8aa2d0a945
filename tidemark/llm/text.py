"""Text helpers shared by the document operators.

Words are runs of bytes other than space and the controls 0x09-0x0D.  Python's
``bytes.split`` cuts at exactly these, and ``bytes.lower`` changes A-Z only,
so operators work on UTF-8 bytes and never decode.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` is the fast path, right only for texts without other letters.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of ``text``; null counts as the empty text."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words; empty when there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = words[:n].copy()
    for k in range(1, width):
        mixed *= _STEP
        mixed += words[k : k + n]
    mixed ^= mixed >> _SHIFT
    mixed *= _FINAL
    mixed ^= mixed >> _SHIFT
    return mixed


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` in ``column``, one row at least."""
    lengths = np.array(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    part = np.cumsum(lengths) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
