"""Removal of passages that a document with a smaller id already has.

A passage is a run of ``WINDOW`` words.  The index holds non-overlapping
blocks of ``BLOCK`` words; a run of 13 words contains a whole block of 7
wherever it starts, so probing the index with every rolling run of 7 words
finds each repeat.  Around the hits, the runs of 13 words are compared by
64-bit hashes with the smallest id that has them, and overlapping repeats grow
into maximal ones.  Repeats are judged on the input, not on what is left.

Documents are dealt to chunks of a few megabytes by id.  Chunks and index
buckets exchange sorted hashes packed to a few bytes each, so a passage that
occurs millions of times costs one entry per chunk, and no task holds more
than a chunk and its answers or a bucket.

Null texts have no words.  Rows repeating an id do not repeat each other; null
ids count as larger than all others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import rolling_hashes, utf8, word_hashes

WINDOW = 13
BLOCK = 7
CHUNK_BYTES = 6_000_000
BUCKET_WORDS = 3_000_000
#: Words with the white space behind them.
_SPACED = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_LAST_ID = 2**63 - 1
HASHES = "bucket bigint, chunk bigint, hashes binary, ids binary, several binary, block binary"


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as the first one and the differences, in byte planes that compress well."""
    steps = np.diff(values)
    width = (int(steps.max()).bit_length() + 7) // 8 if len(steps) else 0
    planes = steps.view(np.uint8).reshape(-1, 8)[:, :width].T
    return values[:1].tobytes() + bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    first, width = np.frombuffer(data, np.uint64, 1), data[8]
    if not width:
        return first
    planes = np.frombuffer(data, np.uint8, offset=9).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    return np.cumsum(np.concatenate([first, steps.view(np.uint64).ravel()]), dtype=np.uint64)


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def _in_sorted(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``within`` of each value, -1 where absent."""
    if not len(within):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(within, values), len(within) - 1)
    return np.where(within[at] == values, at, -1)


class _Layout:
    """How many bits of a block hash are kept, and how hashes are dealt to buckets."""

    def __init__(self, n_bytes: int):
        words = max(n_bytes // 5, 1)
        self.chunks = -(-n_bytes // CHUNK_BYTES) or 1
        self.bucket_bits = max(words // BUCKET_WORDS, 1).bit_length()
        #: Enough for few chance hits among all words; a chance hit costs time and never changes the result.
        self.drop = np.uint64(64 - min(63, words.bit_length() + 16))

    def anchors(self, words: np.ndarray) -> np.ndarray:
        return rolling_hashes(words, BLOCK) >> self.drop

    def cut(self, values: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
        """The part of sorted values that each bucket gets."""
        bucket = (values >> np.uint64(bits - self.bucket_bits)).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield int(bucket[start]), slice(start, end)


def _batch(rows: list[tuple]) -> pa.Table:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in HASHES.split(", ")])


def _offer_anchors(layout: _Layout) -> Callable[[pa.Table], pa.Table]:
    """Every rolling run of each document of a chunk, with marks on index blocks and on runs of several documents."""

    def run(docs: pa.Table) -> pa.Table:
        rolling, blocks = [], []
        for text in docs["text"]:
            anchors = layout.anchors(word_hashes(text.as_py()))
            rolling.append(np.unique(anchors))
            blocks.append(anchors[::BLOCK])
        values, count = np.unique(np.concatenate(rolling), return_counts=True)
        block = np.zeros(len(values), bool)
        block[np.searchsorted(values, np.concatenate(blocks))] = True
        chunk = docs["chunk"][0].as_py()
        parts = layout.cut(values, 64 - int(layout.drop))
        return _batch([(b, chunk, pack(values[s]), None, _bits(count[s] > 1), _bits(block[s])) for b, s in parts])

    return run


def _find_shared(bucket: pa.Table) -> pa.Table:
    """For each chunk, its runs that are an index block somewhere and occur in another document."""
    rows = bucket.to_pylist()
    values = [unpack(row["hashes"]) for row in rows]
    every = np.concatenate(values)
    several = np.concatenate([_flags(row["several"], len(v)) for row, v in zip(rows, values, strict=True)])
    block = np.concatenate([_flags(row["block"], len(v)) for row, v in zip(rows, values, strict=True)])
    known, at = np.unique(every, return_inverse=True)
    shared = (np.bincount(at) > 1) | (np.bincount(at, several) > 0)
    shared &= np.bincount(at, block) > 0
    hits = np.split(shared[at], np.cumsum([len(v) for v in values])[:-1])
    return _batch([(row["bucket"], row["chunk"], pack(v[h]), None, None, None) for row, v, h in zip(rows, values, hits, strict=True) if h.any()])


def _answers(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes (and ids) that all buckets sent to a chunk, sorted by hash."""
    rows = sorted(rows.to_pylist(), key=lambda row: row["bucket"])
    hashes = np.concatenate([np.empty(0, np.uint64), *(unpack(row["hashes"]) for row in rows)])
    return hashes, np.concatenate([np.empty(0, np.int64), *(np.frombuffer(row["ids"] or b"", np.int64) for row in rows)])


def _covers(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``width`` from one of the flagged starts."""
    change = np.zeros(n + 1, np.int32)
    change[: len(starts)] += starts
    change[width : width + len(starts)] -= starts
    return np.cumsum(change[:n]) > 0


def _offer_windows(layout: _Layout) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The runs of ``WINDOW`` words around shared anchors, with the smallest id that has each."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        shared, _ = _answers(answers)
        windows, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text, own in zip(docs["text"], docs["id"].to_pylist(), strict=True) if len(shared) else ():
            words = word_hashes(text.as_py())
            if len(words) < WINDOW:
                continue
            hit = _in_sorted(layout.anchors(words), shared) >= 0
            hits = np.concatenate([[0], np.cumsum(hit)])
            near = hits[WINDOW - BLOCK + 1 :] > hits[: BLOCK - WINDOW - 1]
            found = np.unique(rolling_hashes(words, WINDOW)[near])
            windows.append(found)
            owners.append(np.full(len(found), own, np.int64))
        windows, owners = np.concatenate(windows), np.concatenate(owners)
        order = np.lexsort((owners, windows))
        windows, owners = windows[order], owners[order]
        first = np.concatenate([[True], windows[1:] != windows[:-1]])[: len(windows)]
        several = np.diff(np.append(np.flatnonzero(first), len(windows))) > 1
        windows, owners = windows[first], owners[first]
        chunk = docs["chunk"][0].as_py() if len(docs) else 0
        return _batch([(b, chunk, pack(windows[s]), owners[s].tobytes(), _bits(several[s]), None) for b, s in layout.cut(windows, 64)])

    return run


def _find_first(bucket: pa.Table) -> pa.Table:
    """For each chunk, its repeated windows and the smallest id of all that have them."""
    rows = bucket.to_pylist()
    values = [unpack(row["hashes"]) for row in rows]
    own = [np.frombuffer(row["ids"], np.int64) for row in rows]
    known, at = np.unique(np.concatenate(values), return_inverse=True)
    least = np.full(len(known), _LAST_ID)
    np.minimum.at(least, at, np.concatenate(own))
    firsts = np.split(least[at], np.cumsum([len(v) for v in values])[:-1])
    answers = []
    for row, value, first, ids in zip(rows, values, firsts, own, strict=True):
        repeated = (first < ids) | _flags(row["several"], len(ids))
        if repeated.any():
            answers.append((row["bucket"], row["chunk"], pack(value[repeated]), first[repeated].tobytes(), None, None))
    return _batch(answers)


def _remove(layout_kept: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Cut the words that a window of a smaller id covers."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        windows, first = _answers(answers)
        n_words, n_removed, texts = [], [], []
        for text, own in zip(docs["text"], docs["id"].to_pylist(), strict=True):
            text = text.as_py()
            words = text.split()
            gone = np.zeros(len(words), bool)
            if len(words) >= WINDOW and len(windows):
                at = _in_sorted(rolling_hashes(word_hashes(text), WINDOW), windows)
                gone = _covers((at >= 0) & (first[at] < own), WINDOW, len(words))
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            if gone.any():
                parts = _SPACED.findall(text) if layout_kept else words
                words = [part for part, cut in zip(parts, gone.tolist(), strict=True) if not cut]
                texts.append((b"" if layout_kept else b" ").join(words))
            else:
                texts.append(text if layout_kept else b" ".join(words))
        columns = [docs["row"].combine_chunks(), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary())]
        return pa.table(columns, ["row", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_layout: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut from its text, and the counts ``n_words`` and ``n_removed``.

    With ``keep_layout`` the white space between kept words stays as it was;
    otherwise kept words are joined by one space.  Null texts become empty.
    Columns of ``docs`` that are named like the counts are replaced.
    """
    text = utf8(F.col(text_col))
    layout = _Layout(docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0])
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    number = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST_ID))
    dealt = docs.select(F.struct(*others).alias("row"), number.alias("id"), text.alias("text"), F.pmod(F.xxhash64(number), F.lit(layout.chunks)).alias("chunk"))
    chunks = dealt.groupBy("chunk")

    anchors = chunks.applyInArrow(_offer_anchors(layout), HASHES)
    shared = anchors.groupBy("bucket").applyInArrow(_find_shared, HASHES)
    windows = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(_offer_windows(layout), HASHES)
    first = windows.groupBy("bucket").applyInArrow(_find_first, HASHES)
    row = dealt.schema["row"].dataType.simpleString()
    result = chunks.cogroup(first.groupBy("chunk")).applyInArrow(_remove(keep_layout), f"row {row}, n_words bigint, n_removed bigint, kept binary")
    columns = [F.col("kept").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c in others or c == text_col]
    return result.select(*columns, "n_words", "n_removed")
