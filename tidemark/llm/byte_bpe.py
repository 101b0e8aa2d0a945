"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by the split pattern, and each piece is merged on its own.  A
segment tree over the piece's byte positions holds, at each node, the lowest
``rank, position`` of the pairs below it, so its root names the leftmost pair
of minimum rank.  Merging a pair changes three leaves (the pair, its left
neighbour and the position that dies) and their paths to the root.

Short pieces are merged many at a time: their trees are the rows of one array
and each step makes one merge in every row.  Each Python worker remembers the
pieces it has merged.  Null texts encode as the empty list; null ids decode to
empty bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``PATTERN`` for texts of ASCII and Latin letters only, where ``re`` can run it in half the time.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
_FAST = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_BEYOND_FAST = re.compile(rf"[^\x00-\x1b\x20-\x7f{_LETTERS}]")
_FULL = regex.compile(PATTERN)

NONE = np.int64(2**62)
_POSITION = np.int64(2**32 - 1)
#: Longest piece merged in the shared array; each longer one gets a tree of its own.
ROW_BYTES = 64
CACHED_PIECES = 400_000


class ByteBPE:
    """Encoder and decoder for one file of base64 tokens and their ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    # -- merging ---------------------------------------------------------

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece, by a segment tree in plain lists."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        none, find = int(NONE), self.pairs.get

        def pair(left: int, right: int) -> int:
            rank = find(ids[left] << 32 | ids[right]) if right >= 0 else None
            return none if rank is None else rank << 32 | left

        tree = [none] * (2 * width)
        tree[width : width + n] = [pair(i, after[i]) for i in range(n)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(position: int, value: int) -> None:
            node = position + width
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            rank, left = tree[1] >> 32, tree[1] & int(_POSITION)
            gone = after[left]
            ids[left], after[left] = rank, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = left
            ids[gone] = -1
            update(gone, none)
            update(left, pair(left, after[left]))
            if before[left] >= 0:
                update(before[left], pair(before[left], left))
        return [i for i in ids if i >= 0]

    def _pair_values(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, exists: np.ndarray) -> np.ndarray:
        """Rank and position of each adjacent pair of ids; ``NONE`` where no token joins them."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(exists & (self.pair_keys[at] == key), self.pair_ranks[at] << 32 | position, NONE)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of short pieces, each as little-endian 32-bit integers."""
        n, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = 1 << int(lengths.max() - 1).bit_length() if n else 1
        column = np.arange(width)
        inside = column < lengths[:, None]
        ids = np.full((n, width), -1, np.int64)
        ids[inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(column + 1 < lengths[:, None], column + 1, -1)
        before = np.broadcast_to(column - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._pair_values(ids, np.roll(ids, -1, axis=1), column, after >= 0)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        flat, row = tree.ravel(), np.flatnonzero(tree[:, 1] < NONE)

        def update(rows: np.ndarray, positions: np.ndarray, values: np.ndarray | np.int64) -> None:
            start, node = rows * (2 * width), positions + width
            flat[start + node] = values
            while width > 1 and node[0] > 1:
                node = node >> 1
                child = start + 2 * node
                flat[start + node] = np.minimum(flat[child], flat[child + 1])

        while len(row):
            top = tree[row, 1]
            left = top & _POSITION
            gone = after[row, left]
            following = after[row, gone]
            ids[row, left], ids[row, gone], after[row, left] = top >> 32, -1, following
            linked = following >= 0
            before[row[linked], following[linked]] = left[linked]
            update(row, gone, NONE)
            update(row, left, self._pair_values(ids[row, left], ids[row, following], left, linked))
            previous = before[row, left]
            has = previous >= 0
            if has.any():
                r, p, here = row[has], previous[has], left[has]
                update(r, p, self._pair_values(ids[r, p], ids[r, here], p, np.ones(len(r), bool)))
            row = row[tree[row, 1] < NONE]
        live = ids >= 0
        ends = (np.cumsum(live.sum(axis=1)) * 4).tolist()
        joined = ids[live].astype("<i4").tobytes()
        return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, pieces: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > ROW_BYTES:
                self.known[piece] = np.array(self.merge(raw), "<i4").tobytes()
            else:
                by_width.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for group in by_width.values():
            names, raws = zip(*group, strict=True)
            self.known.update(zip(names, self.merge_many(list(raws)), strict=True))

    # -- whole texts -----------------------------------------------------

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = [(_FULL if _BEYOND_FAST.search(text) else _FAST).findall(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self._learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(name: str) -> ByteBPE:
    return ByteBPE.from_file(SparkFiles.get(name))


def _shipped(df: DataFrame, ranks_file: str) -> str:
    """Send the ranks file to the workers; returns the name they find it by."""
    df.sparkSession.sparkContext.addFile(ranks_file)
    return ranks_file.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` (array of int) of every text."""
    name = _shipped(docs, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in batches:
            for part in slices(batch, "text", max_bytes=1_500_000):
                encoded = bpe.encode(part["text"].to_pylist())
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decoder(df: DataFrame, ranks_file: str):
    """A column function from an array of ids to the bytes they stand for."""
    name = _shipped(df, ranks_file)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        return pa.array((bpe.decode(row.as_py() or ()) for row in ids), pa.binary(), size=len(ids))

    return decode_ids
