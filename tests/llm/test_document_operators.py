"""Document operators on small made-up rows, compared with plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

from tidemark.llm import byte_bpe, exact_dedup, license_scan, near_dedup, packing, substring_dedup, toxicity
from tidemark.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, kept string, n_words int"


def _vocabulary() -> list[str]:
    return ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "theta\n", "iota", "kappa", "mu\t", "nu"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts with exact copies, near copies and shared passages, and odd rows (made up)."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"{rng.choice(_vocabulary())}{rng.randint(0, 60)}" for _ in range(n))
    texts = [words(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3].upper(), texts[3], texts[5] + " end", texts[7] + " x", "b " + texts[7]]
    texts += [words(20) + " " + texts[9][:300] + " " + words(20), None, "", " \n\t ", "one", "ONE", "a b c", "word " * 3000, "x" * 5000, "🙂 é b"]
    return [(k, text, "clash", k) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies(docs, rows):
    groups: dict[bytes, list[int]] = {}
    for k, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(k)
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t).digest()) for t, g in groups.items() for k in g}
    assert {(*r[:4], bytes(r[4])) for r in exact_dedup.find_copies(docs).collect()} == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_cuckoo_index_matches_a_dictionary():
    index, live, rng = exact_dedup.CuckooIndex(buckets=2), {}, random.Random(1)
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for step in range(20_000):
        digest = rng.choice(digests)
        if rng.random() < 0.3:
            assert index.delete(digest) == (live.pop(digest, None) is not None)
        else:
            index.add(digest, step, 1)
            live[digest] = (step, live.get(digest, (0, 0))[1] + 1)
    assert {r[0]: (r[1], r[2]) for r in index} == live and index.live == len(live)


def test_index_takes_deletions_and_later_batches(spark):
    rows = lambda *pairs: spark.createDataFrame([(k, t) for k, t in pairs], "doc_id bigint, text string")
    first = exact_dedup.update_index(None, exact_dedup.content_digests(rows((1, "a"), (2, "b"), (3, "a"))))
    gone = exact_dedup.content_digests(rows((0, "A")))
    later = exact_dedup.update_index(first, exact_dedup.content_digests(rows((9, "b"), (4, "a"))), deleted=gone)
    assert {(r.keep_id, r.copies) for r in later.collect()} == {(9, 2), (4, 1)}


def test_near_copies_match_all_pairs(docs, rows):
    def shingles(text):
        words = _lower(text).split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(text) for k, text, *_ in rows}
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    want = {(k, len(sets[k]), component[k], component[k] == k) for k in sets}
    assert {tuple(r) for r in near_dedup.find_near_copies(docs).collect()} == want


def test_pairs_at_the_threshold_share_a_band():
    """Short made-up texts and the same with one word more have bands in common."""
    for percent, n_words in ((80, 8), (85, 10), (50, 5)):
        width = near_dedup.band_width(percent)
        for k in range(3000):
            words = [f"w{k}x{i}" for i in range(n_words + 1)]
            one, two = (near_dedup.shingle_set(" ".join(w).encode()) for w in (words[:-1], words))
            assert 100 * len(np.intersect1d(one, two)) >= percent * len(two)
            assert set(near_dedup.band_hashes(one, width)) & set(near_dedup.band_hashes(two, width)), (percent, k)
    assert near_dedup.band_width(85) == 8


def test_links_survive_hubs_and_blocks(spark, monkeypatch):
    """Copies linked only through the text they come from stay one group, also when the group is cut into blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    texts = [base] + [[w if rng.random() > 0.012 else f"n{rng.random()}" for w in base] for _ in range(40)]
    sets = [near_dedup.shingle_set(" ".join(t).encode()) for t in texts]
    linked = near_dedup.linked_groups(sets)
    found = near_dedup.find_near_copies(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string"))
    groups: dict[int, int] = {}
    want = {k: groups.setdefault(g, k) for k, g in enumerate(linked.tolist())}
    assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeated_passages(docs, rows):
    first: dict[tuple, int] = {}
    want = {}
    for k, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), k) < k:
                gone.update(range(at, at + 13))
        want[k] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = substring_dedup.remove_repeats(docs, keep_layout=False)
    assert found.columns == ["doc_id", "text", "kept", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == want
    untouched = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).where("n_removed = 0").collect()}
    assert all(text == (rows[k][1] or "") for k, text in untouched.items())


def test_byte_pairs_match_the_public_encoder(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.ByteBPE.from_file(path)
    public = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    found = encoded.select("doc_id", "ids", byte_bpe.decoder(docs, path)("ids").alias("bytes")).collect()
    assert {r.doc_id: r.ids for r in found} == {k: public.encode_ordinary(t or "") for k, t, *_ in rows}
    assert {r.doc_id: bytes(r.bytes) for r in found} == {k: (t or "").encode() for k, t, *_ in rows}


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(packing.cut_documents(docs, path, size=64), size=64).collect()
    encoder = packing.WordEncoder(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for k, text in texts.items():
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == k)
        assert [s for s, *_ in own] == list(range(0, len(ids), 64)) and sum(n for _, n, _ in own) == len(ids)
        assert all(crc == zlib.crc32(raw[4 * s : 4 * (s + n)]) for s, n, crc in own)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 64


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    """Made-up insults in made-up texts: no sentence is labelled, only whole documents."""
    rng = random.Random(2)
    sentence = lambda bad: " ".join([f"w{rng.randint(0, 300)}x".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(8)] + ["grobbel"] * bad) + "."
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [" ".join(sentence(bad and n == 2) for n in range(5)) for bad in toxic]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k < 300] + [(901, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[k].score >= toxicity.THRESHOLD) == toxic[k] for k in range(300, 400))
    assert found[900].score == found[901].score < toxicity.THRESHOLD
    assert all("grobbel" in texts[k][s.start : s.end] for k in range(400) for s in found[k].sentences)
    nothing = toxicity.fit(docs, labels.where("false"))
    assert toxicity.score(docs, nothing).where("score > 0.01").count() == 0


def test_license_notices(spark):
    texts = [
        "Some words.\nReleased under the MIT License.",
        "This work is licensed under the GNU General Public License, version 2.",
        "The work is licensed under the GNU General Public License, version 3.",
        "A fishing licence costs money.",
        None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation.",
    ]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()}
    assert [found[k].licenses for k in range(6)] == [["MIT"], ["GPL-2.0"], ["GPL-3.0"], [], [], ["MIT"]]
    assert (found[2].notices[0].missing, found[2].notices[0].extra) == (["this"], ["the"]) or found[2].notices[0].missing == ["this"]


def test_short_license_notices_in_the_wording_of_others():
    """Made-up notices that begin like those of other licences."""
    finder = license_scan.NoticeFinder()
    found = lambda text: [n["license"] for n in finder.find(text)]
    for name, license in [("CC BY 4.0", "CC-BY-4.0"), ("CC BY-SA 4.0", "CC-BY-SA-4.0"), ("CC BY-NC 4.0", "CC-BY-NC-4.0"), ("the MIT License", "MIT"), ("the BSD License", "BSD"), ("the Apache License, Version 2.0", "Apache-2.0")]:
        for start in ("This work is licensed under", "This Source Code Form is licensed under"):
            assert found(f"{start} {name}.") == [license], (start, name)


GNU_HEADER = """    {0} is free software: you can redistribute it and/or modify
    it under the terms of the GNU {1} Public License as published by
    the Free Software Foundation, either version {2} of the License, or
    (at your option) any later version.

    {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {1} Public License for more details.
"""


@pytest.mark.parametrize(("license", "text"), [
    ("GPL-3.0", GNU_HEADER.format("This program", "General", "3")),
    ("GPL-2.0", GNU_HEADER.format("This program", "General", "2")),
    ("LGPL-3.0", GNU_HEADER.format("This library", "Lesser General", "3")),
    ("LGPL-2.1", GNU_HEADER.format("This library", "Lesser General", "2.1")),
    ("AGPL-3.0", GNU_HEADER.format("This program", "Affero General", "3")),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation."),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
    ("LGPL-3.0", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
    ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("MIT", "MIT License\n\nCopyright (c) 2020 Nobody"),
    ("MIT", "# The MIT License (MIT)\nCopyright (c) 2020 Nobody"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at'),
    ("BSD", "BSD 3-Clause License\n\nCopyright (c) 2020, Nobody"),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n=================================="),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Attribution 4.0 International\n\n====="),
    ("CC-BY-4.0", "This work is released under CC BY 4.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Proprietary", "Copyright 2020 Nobody. All rights\nreserved."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-NC-2.0", "Licensed under CC BY-NC 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("ISC", "ISC License\n\nCopyright (c) 2020 Nobody"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document\nunder the terms of the GNU Free Documentation License, Version 1.3\nor any later version published by the Free Software Foundation."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0"),
    ("Zlib", "SPDX-License-Identifier: Zlib"),
])
def test_standard_headers_and_headings(license, text):
    finder = license_scan.NoticeFinder()
    names = lambda text: {n["license"] for n in finder.find(text)}
    assert names(text) == {license}
    for mark in (" * ", "# ", "// "):
        assert names("\n".join(mark + line for line in text.split("\n"))) == {license}


def test_mentions_of_a_license_are_no_notices():
    finder = license_scan.NoticeFinder()
    for text in ("He studied at MIT and has a driving license.", "Many people find the MIT License easy to read.", "The GNU General Public License has 3 known versions and many readers.",
                 "This project is not released under the MIT License.", "It is no longer licensed under CC BY 4.0."):
        assert finder.find(text) == []


def test_identifier_lines_name_every_licence():
    found = license_scan.NoticeFinder().find("/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause */\nint x;")
    assert [n["license"] for n in found] == ["MIT", "Apache-2.0", "BSD"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert exact_dedup.find_copies(empty).count() == 0
    assert near_dedup.find_near_copies(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert byte_bpe.encode_texts(empty, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack(packing.cut_documents(empty, os.path.join(tokenizers, "word_bpe_49k.json"))).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
