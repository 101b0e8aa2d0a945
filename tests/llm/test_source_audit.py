"""The audit of sources against plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(UPPER, UPPER.lower())


def audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    docs, counts, found = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {source: c for (own, source), c in counts.items() if own == lang}

        def rates(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        rate = {source: rates(c) for source, c in groups.items()}
        whole = rates(sum(groups.values(), Counter()))
        for source, p in rate.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in rate.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("blocks", [(64, 2048), (2, 5)])
def test_every_source_and_term(spark, monkeypatch, blocks):
    """Nulls, sources without terms, a language without kept terms, long and non-ASCII words, one large source."""
    monkeypatch.setattr(source_audit, "SOURCES", blocks[0])
    monkeypatch.setattr(source_audit, "TERMS", blocks[1])
    monkeypatch.setattr(source_audit, "HELD", 60)
    rng = random.Random(4)
    stems = ["a", "The", "été", "ÉTÉ", "interna", "internationally", "internationals", "x" * 300, "日本", "don't", "a1b", " nb", "é" * 9]
    words = stems + [rng.choice(stems) + rng.choice("abcdeü") * rng.randint(1, 4) for _ in range(60)]
    rows = []
    for _ in range(500):
        lang = rng.choices(["en", "fr", "de", None, ""], [9, 4, 1, 1, 1])[0]
        source = "hot" if rng.random() < 0.4 else rng.choice(["s1", "s2", "Z", "é", None, "", "s3"])
        text = " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 25)))
        rows.append((lang, source, rng.choice([text, text, text, text, text, None])))
    rows += [("en", "bare", "123 !"), ("it", "only", "una"), ("pt", "p1", "um"), ("pt", "p2", None), ("en", "long", "the " * 50_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, term string").repartition(7)
    found = source_audit.audit_sources(docs, least_docs=8, top=6)
    assert {tuple(r) for r in found.collect()} == audit(rows, 8, 6)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(docs).count() == 0
