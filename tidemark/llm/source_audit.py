"""How much the sources of one language differ in their words, and which words set a source apart.

Terms are runs of letters A-Z and non-ASCII characters, A-Z lower-cased.  A
language keeps the terms that at least ``LEAST_DOCS`` of its documents have.
They are found by refining prefixes: each level counts, per language, the
documents that have a term with a given byte prefix, drops prefixes with too few
documents, and extends the rest, until whole terms remain.  Rare terms, which are
most of them, thus leave with their prefixes and are never counted one by one.

Tasks learn the surviving prefixes from a bitmap of fixed size.  A prefix that
only shares its bit with a survivor is counted too and dropped by its own count.
Tasks add up their counts before the shuffle, so a source with a large share of
the documents costs no single task more.

Null texts, languages and sources count as empty.  Repeated rows are documents
of their own.  Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.storage import stored
from tidemark.llm.text import slices, utf8

LEAST_DOCS = 30
TOP_TERMS = 50
#: Prefix lengths in bytes of the levels before whole terms.
LEVELS = (6,)
#: Bits of the bitmap that tells tasks which prefixes survive.
BITS = 1 << 23
#: Counts that a task holds before it hands them on.
HELD = 400_000
#: Sources and terms that one task compares at a time.
SOURCES, TERMS = 64, 2048
_SEED = 42
#: Bytes of terms, A-Z lower-cased; every other byte becomes a space.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


class Survivors:
    """Which (lang, prefix) pairs of ``length`` bytes may have enough documents; whole terms if ``length`` is None."""

    def __init__(self, kept: DataFrame, length: int | None):
        slot = F.pmod(F.xxhash64("lang", "prefix"), F.lit(BITS)) + 1
        maps = kept.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        found = {r["bucket"]: bytes(r["bits"]) for r in maps.collect()}
        size = len(next(iter(found.values()), b"\0"))
        self.bits = b"".join(found.get(k + 1, bytes(size)) for k in range(BITS // (8 * size))) if found else bytes(BITS // 8)
        self.length = length

    def holds(self, lang: str, prefix: bytes) -> bool:
        slot = _signed(xxh64_intdigest(prefix, xxh64_intdigest(lang.encode(), _SEED))) % BITS
        return bool(self.bits[slot >> 3] >> (slot & 7) & 1)


class Sieve(dict):
    """Whether a prefix of one language survives, looked up once and then remembered for up to ``HELD`` prefixes."""

    def __init__(self, survivors: Survivors, lang: str):
        self.survivors, self.lang = survivors, lang

    def __missing__(self, prefix: bytes) -> bool:
        if len(self) >= HELD:
            self.clear()
        answer = self[prefix] = self.survivors.holds(self.lang, prefix)
        return answer


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")), utf8(F.col("text")).alias("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def _prefix_counter(length: int | None, parents: Survivors | None):
    """Documents per language and prefix of ``length`` bytes, for terms whose shorter prefix survived."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sieves = defaultdict(Counter), {}
        for lang, text in _rows(batches):
            found = set(terms(text))
            if parents:
                if lang not in sieves:
                    sieves[lang] = Sieve(parents, lang)
                alive, shorter = sieves[lang], parents.length
                found = [term for term in found if alive[term[:shorter]]]
            counts[lang].update({term[:length] for term in found} if length else found)
            if len(counts[lang]) > HELD:
                yield _prefix_batch(lang, counts.pop(lang))
        yield from (_prefix_batch(lang, held) for lang, held in counts.items())

    return run


def _prefix_batch(lang: str, counts: Counter) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.record_batch(columns, ["lang", "prefix", "docs"])


def frequent_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang`` and ``prefix`` (a whole term's bytes) of every term that ``least_docs`` documents of the language have."""
    texts, parents = docs.select("lang", "text"), None
    for length in (*LEVELS, None):
        counts = texts.mapInArrow(_prefix_counter(length, parents), "lang string, prefix binary, docs bigint")
        kept = counts.groupBy("lang", "prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        kept = stored(kept.select("lang", "prefix"), "frequent_terms")
        parents = Survivors(kept, length)
    return kept


def _term_counter(kept: Survivors):
    """Occurrences per language, source and term, for terms that may be kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sieves, held = defaultdict(Counter), {}, 0
        for lang, source, text in _rows(batches):
            if lang not in sieves:
                sieves[lang] = Sieve(kept, lang)
            group = counts[lang, source]
            held -= len(group)
            group.update(filter(sieves[lang].__getitem__, terms(text)))
            held += len(group)
            if held > HELD:
                yield from (_term_batch(*key, group) for key, group in counts.items())
                counts, held = defaultdict(Counter), 0
        yield from (_term_batch(*key, group) for key, group in counts.items())

    return run


def _term_batch(lang: str, source: str, counts: Counter) -> pa.RecordBatch:
    n = len(counts)
    columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string())]
    columns += [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.record_batch(columns, ["lang", "source", "term", "count"])


def _rate(count: Column | str, total: Column | str, n_terms: Column | str) -> Column:
    """A term's smoothed share in parts of 1,000,000,000, plus one; exact for any count."""
    columns = [F.col(c) if isinstance(c, str) else c for c in (count, total, n_terms)]
    count, total, n_terms = (c.cast("decimal(20,0)") for c in columns)
    return 1 + F.call_function("div", 1_000_000_000 * (count + 5), F.greatest(total + 5 * n_terms, F.lit(1)))


def _compare_sources(table: pa.Table) -> pa.Table:
    """Summed differences of all pairs between two blocks of sources, over the terms of one slice."""
    listed = table.filter(table["term"].is_null())
    names, blocks, base = listed["source"].to_pylist(), listed["block"].to_numpy(), listed["rate"].to_numpy()
    row = {name: k for k, name in enumerate(names)}
    used = table.filter(table["term"].is_valid())
    column, places = np.unique(np.array(used["term"].to_pylist(), object), return_inverse=True) if used.num_rows else ([], np.empty(0, int))
    rates = np.repeat(base[:, None], len(column), axis=1)
    rates[[row[name] for name in used["source"].to_pylist()], places] = used["rate"].to_numpy()
    lang, left, right = (table[name][0].as_py() for name in ("lang", "left", "right"))
    found = {name: [] for name in ("source", "item", "value", "base")}
    for one in np.flatnonzero(blocks == left):
        others = np.flatnonzero((blocks == right) & (np.arange(len(names)) != one))
        found["source"] += [names[one]] * len(others)
        found["item"] += [names[other] for other in others]
        found["value"] += np.abs(rates[others] - rates[one]).sum(axis=1).tolist()
        found["base"] += np.abs(base[others] - base[one]).tolist()
    n = len(found["source"])
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())
    columns = [pa.array(values, kind) for values, kind in zip(found.values(), types, strict=True)]
    return pa.table([pa.array([lang] * n, pa.string()), *columns, pa.array([len(column)] * n, pa.int64())], [*("lang", *found), "seen"])


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every ordered pair of sources of a language: the summed difference of their rates over all kept terms.

    Sources are compared in blocks and terms in slices.  Terms that no source of two blocks has add the same amount
    each, so only their number is needed.
    """
    n_slices = F.floor(F.col("n_terms") / TERMS) + 1
    within = Window.partitionBy("lang")
    groups = groups.select(
        "*",
        F.floor((F.row_number().over(within.orderBy("source")) - 1) / SOURCES).alias("block"),
        F.ceil(F.count("*").over(within) / SOURCES).alias("blocks"),
    )
    numbers = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    place = ["lang", "source", "block", "blocks"]
    listed = groups.select(
        *place, F.lit(None).cast("binary").alias("term"), _rate(F.lit(0), "total", "n_terms").alias("rate"), F.explode(numbers(n_slices)).alias("slice")
    )
    slice_of_term = F.pmod(F.xxhash64("term"), n_slices).alias("slice")
    used = counts.join(groups, ["lang", "source"]).select(*place, "term", _rate("count", "total", "n_terms").alias("rate"), slice_of_term)
    as_left = lambda k: F.struct(F.col("block").alias("left"), k.alias("right"))
    as_right = lambda k: F.struct(k.alias("left"), F.col("block").alias("right"))
    blocks = F.array_union(F.transform(numbers(F.col("blocks")), as_left), F.transform(numbers(F.col("blocks")), as_right))
    rows = listed.union(used).withColumn("pair", F.explode(blocks))
    rows = rows.select("lang", "slice", "pair.left", "pair.right", "source", "block", "term", "rate")
    schema = "lang string, source string, item string, value bigint, base bigint, seen bigint"
    parts = rows.groupBy("lang", "slice", "left", "right").applyInArrow(_compare_sources, schema)
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.max("base").alias("base"), F.sum("seen").alias("seen"))
    n_terms = groups.select("lang", "source", "n_terms")
    value = F.col("value") + (F.col("n_terms") - F.col("seen")) * F.col("base")
    return sums.join(n_terms, ["lang", "source"]).select("lang", "source", "item", value.alias("value"))


def _telling_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does; ``value`` is by how much."""
    of_term = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    rows = counts.join(groups, ["lang", "source"]).join(of_term, ["lang", "term"]).join(of_lang, "lang")
    more = _rate("count", "total", "n_terms") - _rate("all", "all_total", "n_terms")
    return rows.select("lang", "source", F.col("term").cast("string").alias("item"), more.alias("value")).where("value > 0")


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language of ``docs`` (lang, source, text).

    Rows of part ``pair`` have another source as ``item`` and the summed
    difference of term rates as ``value``, for all pairs.  Rows of part ``term``
    have a term that the source uses more than its language does, the ``top``
    first.  ``rank`` counts from 1 by falling value, then by item.
    """
    docs = _documents(docs)
    kept = frequent_terms(docs, least_docs)
    counts = docs.mapInArrow(_term_counter(Survivors(kept, None)), "lang string, source string, term binary, count bigint")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))
    counts = stored(counts.join(kept.withColumnRenamed("prefix", "term"), ["lang", "term"]).select("lang", "source", "term", "count"), "term_counts")
    known = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    groups = docs.select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = groups.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
    groups = stored(groups.select("lang", "source", known("total"), known("n_terms")), "source_totals")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(_pairs(counts, groups), "pair").union(ranked(_telling_terms(counts, groups), "term").where(F.col("rank") <= top))
