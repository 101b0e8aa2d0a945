"""Exact deduplication on a sharded cuckoo index.

Texts are equal when they match after lower-casing A-Z.  Their SHA-256 digests
go through cuckoo tables: every map task folds its own rows first, so a text
that fills a third of the corpus leaves each task as one row, and each shard
then folds the survivors of its digests.  The index is a plain table
(``digest``, ``keep_id``, ``copies``) that later batches extend or shrink.

Null texts count as empty.  Null ids never win over other ids; a group with
null ids only keeps a null id.  Rows repeating an id share its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import numbered, stored
from tidemark.llm.text import ascii_lower

SLOTS = 4
MAX_KICKS = 200
#: Live digests that one shard or map task holds at most on average (about 200 bytes each).
SHARD_DIGESTS = 500_000
ENTRY = "digest binary, keep_id bigint, copies bigint"
INSERT, DELETE = 1, 0


class CuckooIndex:
    """Live digests in buckets of four slots, found by a 16-bit tag and confirmed by the stored digest.

    A digest has two buckets; the second follows from the first and the tag,
    so a record can move without rehashing its digest.  When moving records
    finds no free slot, the table doubles and refills from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * SLOTS)
        self.records: list[list | None] = [None] * (buckets * SLOTS)
        self.live = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int:
        tag, first, second = self._places(digest)
        for bucket in (first, second):
            start = bucket * SLOTS
            if tag in self.tags[start : start + SLOTS]:
                for slot in range(start, start + SLOTS):
                    if self.tags[slot] == tag and self.records[slot][0] == digest:
                        return slot
        return -1

    def get(self, digest: bytes) -> list | None:
        """The live record [digest, keep_id, copies], or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self.records[slot]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.tags[slot], self.records[slot] = 0, None
        self.live -= 1
        return True

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        """Insert a digest, or fold these copies into its live record; the largest id stays."""
        record = self.get(digest)
        if record is None:
            self._insert([digest, keep_id, copies])
            return
        if keep_id is not None and (record[1] is None or keep_id > record[1]):
            record[1] = keep_id
        record[2] += copies

    def _insert(self, record: list) -> None:
        tag, bucket, second = self._places(record[0])
        for start in (bucket * SLOTS, second * SLOTS):
            for slot in range(start, start + SLOTS):
                if not self.tags[slot]:
                    self.tags[slot], self.records[slot] = tag, record
                    self.live += 1
                    return
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            self.tags[slot], tag = tag, self.tags[slot]
            self.records[slot], record = record, self.records[slot]
            bucket = self._other(bucket, tag)
            for free in range(bucket * SLOTS, (bucket + 1) * SLOTS):
                if not self.tags[free]:
                    self.tags[free], self.records[free] = tag, record
                    self.live += 1
                    return
        homeless = [*self, record]
        self._clear(2 * (self.mask + 1))
        for each in homeless:
            self._insert(each)

    def __iter__(self) -> Iterator[list]:
        return (record for record in self.records if record is not None)


def _entries(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    rows = list(index)
    for start in range(0, len(rows), 50_000):
        digest, keep_id, copies = zip(*rows[start : start + 50_000], strict=True)
        yield pa.record_batch(
            [pa.array(digest, pa.binary()), pa.array(keep_id, pa.int64()), pa.array(copies, pa.int64())],
            ["digest", "keep_id", "copies"],
        )


def _fold(flush: bool):
    """Fold a partition's changes into one index; ``flush`` hands on partial results when memory is full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, keep_id, copies, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if change == DELETE:
                    index.delete(digest)
                else:
                    index.add(digest, keep_id, copies)
            if flush and index.live > SHARD_DIGESTS:
                yield from _entries(index)
                index = CuckooIndex()
        yield from _entries(index)

    return run


def content_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``digest`` of each row's lower-cased text."""
    text = ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def update_index(index: DataFrame | None, digests: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """The index after removing the ``deleted`` digests and then adding ``digests`` (doc_id, digest).

    Deleting a digest removes its whole group; deleting an absent one does nothing.
    """
    spark = digests.sparkSession
    new = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"), F.lit(INSERT).alias("change"))
    changes = new.mapInArrow(_fold(flush=True), ENTRY).withColumns({"change": F.lit(INSERT), "step": F.lit(2)})
    if deleted is not None:
        gone = deleted.select("digest").withColumns({"keep_id": F.lit(None).cast("bigint"), "copies": F.lit(0).cast("bigint"), "change": F.lit(DELETE), "step": F.lit(1)})
        changes = changes.unionByName(gone)
    if index is not None:
        old = index.select("digest", "keep_id", "copies").withColumns({"change": F.lit(INSERT), "step": F.lit(0)})
        changes = changes.unionByName(old)
    rows = digests.count() + (index.count() if index is not None else 0)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SHARD_DIGESTS))
    dealt = changes.repartition(shards, "digest")
    if index is not None or deleted is not None:
        dealt = dealt.sortWithinPartitions("step")
    return dealt.drop("step").mapInArrow(_fold(flush=False), ENTRY)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept, digest.

    The row with the largest id is kept.  One row comes back for every input row.
    """
    digests = stored(content_digests(docs, id_col, text_col), "content_digests")
    index = update_index(None, digests)
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts; columns are unchanged.

    The row with the largest id stays.  If ids are null or repeated, rows are told apart by a number instead, so such ids
    neither save a copy nor cost another text.
    """
    rows = numbered(docs, id_col, "__row")
    dropped = find_copies(rows, "__row", text_col).where(~F.col("kept")).select(F.col("doc_id").alias("__dropped"))
    return rows.join(dropped, F.col("__row") == F.col("__dropped"), "left_anti").drop("__row")
