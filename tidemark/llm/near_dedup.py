"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its distinct 5-word shingles (with fewer words, the
whole sequence is one shingle), after lower-casing A-Z.  Two documents are
linked when their sets overlap by at least ``percent`` of their union.

Each permutation gives two signature values, the smallest and the largest
hash.  The 256 values of 128 permutations are cut into bands, narrower and more
of them for a lower ``percent``: 32 bands of 8 values for 85, 42 of 6 for 80.
Documents with equal sets are one class from the start.  Classes that share a band form a cluster, and
every link inside a cluster is confirmed on the sets themselves.  Clusters too
large for one task are cut into blocks, and each pair of blocks is a task.

Null texts count as empty.  Documents without words are linked with nothing.
Rows with a null id are linked with nothing either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.components import connected_components
from tidemark.llm.storage import numbered, stored
from tidemark.llm.text import rolling_hashes, utf8, word_hashes

SHINGLE = 5
PERCENT = 85
PERMUTATIONS = 128
#: Share of the pairs at the threshold that may have no band in common.
MISSED = 1 / 15_000
#: Shingles of one block of a cluster; a task holds two blocks at most.
BLOCK_SHINGLES = 1_500_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, 2 * PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_OFFSETS = _RANDOM.integers(0, 2**63, 2 * PERMUTATIONS, np.uint64)


def band_width(percent: int) -> int:
    """Signature values in a band: as many as ``MISSED`` allows for pairs that overlap by ``percent``.

    Both values of a permutation agree when its smallest and its largest hash
    are of shared shingles.  That is rarest in small sets, so all sizes up to 100
    are tried.  Where no pair of values is sure enough, a band is a single value.
    """
    sizes = np.arange(2, 101)
    shared = -(-percent * sizes // 100)
    both = (shared * (shared - 1) / (sizes * (sizes - 1))).min()
    fitting = [n for n in range(1, PERMUTATIONS + 1) if (1 - both**n) ** (PERMUTATIONS // n) <= MISSED]
    return 2 * max(fitting) if fitting else 1


def shingle_set(text: bytes, width: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = word_hashes(text.lower())
    return np.unique(rolling_hashes(words, min(width, len(words)))) if len(words) else words


def band_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """One hash per band of ``width`` values of the min-max signature of a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), 4096):
        permuted = _FACTORS * values[start : start + 4096] + _OFFSETS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    bands = 2 * PERMUTATIONS // width
    signature = np.stack([low, high], axis=1).astype(np.uint64).ravel()[: bands * width].reshape(bands, width)
    mixed = (signature * _BAND_FACTORS[:width]).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS[:bands]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _sketch(percent: int):
    """Size, key and bands of each document's set."""
    width = band_width(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_hashes(shingles, width) if len(shingles) else None)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the lowest index of the sets it is linked with, directly or through others.

    An index from shingles to sets gives all links of one set at once.  Sets
    are expanded from the most typical on, skipping those already linked; then
    only groups apart from the largest still need their skipped sets expanded,
    because any link between two groups touches one of these.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    group = np.arange(n)
    if n < 2:
        return group
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    count = np.bincount(token)
    holders = np.repeat(np.arange(n), sizes)[np.argsort(token, kind="stable")]
    start, ends = np.cumsum(count) - count, np.cumsum(sizes)
    expanded = np.zeros(n, bool)

    def expand(i: int) -> None:
        own = token[ends[i] - sizes[i] : ends[i]]
        lengths = count[own]
        places = np.arange(lengths.sum()) + np.repeat(start[own] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(holders[places], minlength=n)
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        expanded[i] = True
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        reached[linked] = True

    reached = np.zeros(n, bool)
    typical = np.add.reduceat(count[token], ends - sizes) / sizes
    for i in np.argsort(-typical, kind="stable"):
        if not reached[i]:
            expand(i)
    skipped = np.flatnonzero(~expanded)
    if len(skipped):
        largest = np.bincount(group[skipped]).argmax()
        for i in skipped[group[skipped] != largest]:
            expand(i)
    return group


def _confirm(percent: int):
    """Group the documents of each tile; rows come sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (split, _), members in groupby(((r[0], r[1:4], r[4], shingle_set(r[5])) for r in rows), lambda r: r[:2]):
            ids, sets = zip(*sorted(((m[2], m[3]) for m in members), key=lambda m: m[0]), strict=True)
            least = np.array(ids)[linked_groups(list(sets), percent)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(least), pa.array([split] * len(ids))], ["a", "b", "split"])

    return run


def find_near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group of near copies: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links; that document is kept.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), utf8(F.col(text_col)).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(percent), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"), "sketches")
    classes = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
    classes = stored(classes.agg(F.min("doc_id").alias("a"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    members = classes.select("a", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(members.join(shared.drop("n"), "band").where("a > b").select("a", "b").distinct())

    members = classes.select("a", "n_shingles").join(clusters, F.col("a") == F.col("node"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("a"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    tiles = members.select("a", "component", "blocks", "block", other).select(
        "a", (F.col("blocks") > 1).alias("split"), "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )
    tiles = stored(tiles, "tiles")
    held = texts.join(broadcast_if_small(tiles), F.col("doc_id") == F.col("a")).select("split", "component", "one", "two", "a", "text")
    dealt = held.repartition("component", "one", "two").sortWithinPartitions("split", "component", "one", "two")
    links = stored(dealt.mapInArrow(_confirm(percent), "a bigint, b bigint, split boolean"), "links")
    whole = links.where("not split").select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
    groups = whole.union(connected_components(links.where("split").select("a", "b")))

    named = classes.select("set_key", "a").join(groups, F.col("a") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "a").alias("component_id"))
    linked = sketches.drop("bands").join(named, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies; columns are unchanged.

    The row with the smallest id stays.  If ids are null or repeated, rows are told apart by a number instead, so different
    texts that share an id stay apart.
    """
    rows = numbered(docs, id_col, "__row")
    dropped = find_near_copies(rows, percent, "__row", text_col).where(~F.col("kept")).select(F.col("doc_id").alias("__dropped"))
    return rows.join(dropped, F.col("__row") == F.col("__dropped"), "left_anti").drop("__row")
