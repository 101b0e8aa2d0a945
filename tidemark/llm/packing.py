"""Packing of tokenized documents into fixed-length training sequences.

Documents end with an end token and are cut into pieces of at most ``size``
tokens.  Packing looks at lengths only: shortest-pack-first places the length
histogram, longest length first, each time into the shortest pack with room,
and yields patterns of lengths with counts.  A piece finds its place by its
rank among the pieces of its length, so only the histogram (``size`` numbers)
and the patterns pass through the driver.

Null texts count as empty: they are one piece of the end token alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.text import slices

SEQUENCE = 2048
CACHED_WORDS = 1_200_000
#: Pieces of one length that are ranked in one task.
RANKED = 500_000
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordEncoder:
    """Token ids of texts; remembers the ids of each run between blanks, since no token crosses one."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = list(set().union(*cut).difference(self.known))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def cut_documents(docs: DataFrame, tokenizer_file: str, end_token: int = 1, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document: doc_id, start, length, ids_crc32, doc_tokens (with the end token)."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), end_token.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), _encoder(name).encode(part["text"].to_pylist()), strict=True):
                ids += end
                n = len(ids) // 4
                rows += [(doc_id, at, min(size, n - at), crc32(ids[4 * at : 4 * (at + size)]), n) for at in range(0, n, size)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).mapInArrow(run, PIECE)


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fit ``size``, and how many sequences follow each."""
    packs: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    shortest = size + 1
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left:
            total = next((t for t in range(shortest, size - length + 1) if packs[t]), None)
            if total is None:
                placed.append((length, (length,), left))
                break
            pattern, count = packs[total].pop()
            used = min(left, count)
            if used < count:
                packs[total].append((pattern, count - used))
            placed.append((total + length, (*pattern, length), used))
            left -= used
            if total + length <= size - length:  # may take the same length again
                packs[total + length].append(placed.pop()[1:])
        for total, pattern, count in placed:
            packs[total].append((pattern, count))
        shortest = next((t for t in range(1, size + 1) if packs[t]), size + 1)
    return [pack for total in packs for pack in total]


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (doc_id, start, length and more) with the ``sequence_id`` and ``offset`` of each."""
    pieces = stored(pieces, "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {length: [] for length in histogram}
    taken, sequence = dict.fromkeys(histogram, 0), 0
    for pattern, count in pack_lengths(histogram, size):
        offset = 0
        for length in pattern:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    places = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    groups = sum(histogram.values()) // RANKED + 1
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("dealt")) - F.col("n")
    counts = dealt.groupBy("length", "dealt").agg(F.count("*").alias("n")).select("length", "dealt", before.alias("before"))
    order = Window.partitionBy("length", "dealt").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order)).join(counts, ["length", "dealt"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("rank") - 1).alias("rank"))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        found = np.zeros((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            rows = lengths == length
            first, sequence, offset = places[int(length)]
            slot = np.searchsorted(first, ranks[rows], side="right") - 1
            found[:, rows] = sequence[slot] + ranks[rows] - first[slot], offset[slot]
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
