"""License notices in documents, found by how well a known notice helps to compress them.

Sentences with a word typical of notices are candidates.  Each is compressed with
every template whose distinguishing words (names and version numbers) it has, as a
raw zstandard dictionary.  The template that saves most, and whose wording the
sentence keeps but for few words, names the licence; the differing words are returned.
A heading counts only when it stands alone, and no notice counts that is denied
("not released under ..").  Lines with an SPDX identifier name their licences
themselves.  Null texts have no notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

#: Licence, kind of GNU licence, version, and the date in its heading.
GNU = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
#: Creative Commons terms: the short and the long name.
COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Versions of these terms, and what their full names say of the country.
COMMONS_VERSIONS = (("4.0", " International"), ("3.0", " Unported"), ("2.5", " Generic"), ("2.0", " Generic"))
_COMMONS = tuple((f"CC-{short}-{version}", short, terms, version, scope) for version, scope in COMMONS_VERSIONS for short, terms in COMMONS)
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
#: Licence, the words that tell it from others, and a usual notice.
TEMPLATES = (
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "deal restriction", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    *((name, f"gnu {kind} {version}".lower(), f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version, _ in GNU),
    *((name, f"gnu {kind} {version}".lower(), f"{_FREE} {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, kind, version, _ in GNU),
    *((name, f"gnu {kind} {version}".lower(), f"{_FREE} {kind} Public License version {version} as published by the Free Software Foundation.") for name, kind, version, _ in GNU),
    ("BSD", "redistribution source binary", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "bsd", "Released under the BSD License."),
    ("BSD", "bsd-style", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"{short} {version}".lower(), f"Licensed under CC {short} {version}.") for name, short, _, version, _ in _COMMONS),
    *((name, f"commons {terms} {version}".lower(), f"This work is licensed under a Creative Commons {terms} {version}{scope} License.") for name, _, terms, version, scope in _COMMONS),
    ("CC0-1.0", "cc0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "waived copyright neighboring", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "isc", "Released under the ISC License."),
    ("ISC", "modify distribute fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "unencumbered domain", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "unlicense", "Released under the Unlicense."),
    ("BSL-1.0", "boost 1.0", "Distributed under the Boost Software License, Version 1.0."),
    *((f"EPL-{version}", f"eclipse {version}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {v}{version}") for version in ("1.0", "2.0") for v in ("v", "v. ", "")),
    *((f"GFDL-{version}", f"gnu documentation {version}", f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {version}") for version in ("1.1", "1.2", "1.3")),
    ("Proprietary", "rights reserved", "All rights reserved."),
)
#: The same for headings, which count only where they stand alone.
HEADINGS = (
    ("MIT", "mit license", "MIT License"),
    ("MIT", "mit license", "The MIT License (MIT)"),
    ("Apache-2.0", "apache 2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *((name, f"gnu {kind} {version}".lower(), f"GNU {kind} Public License Version {version}") for name, kind, version, _ in GNU),
    *((name, f"gnu {kind} {version}".lower(), f"GNU {kind} Public License Version {version}, {date}") for name, kind, version, date in GNU),
    *((name, f"gnu {kind} v{float(version)}".lower(), f"GNU {kind} Public License v{float(version)}") for name, kind, version, _ in GNU),
    ("BSD", "bsd license", "BSD License"),
    ("BSD", "bsd 3-clause", "BSD 3-Clause License"),
    ("BSD", "bsd 2-clause", "BSD 2-Clause License"),
    ("MPL-2.0", "mozilla 2.0", "Mozilla Public License Version 2.0"),
    *((name, f"{terms} {version}".lower(), f"{terms} {version}{scope}") for name, _, terms, version, scope in _COMMONS),
    *((name, f"commons {terms} {version}".lower(), f"Creative Commons {terms} {version}{scope} Public License") for name, _, terms, version, scope in _COMMONS),
    ("CC0-1.0", "cc0 universal", "CC0 1.0 Universal"),
    ("ISC", "isc license", "ISC License"),
    ("Unlicense", "unlicense", "The Unlicense"),
    ("BSL-1.0", "boost 1.0", "Boost Software License - Version 1.0"),
    ("BSL-1.0", "boost 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    *((f"EPL-{version}", f"eclipse v{version}", f"Eclipse Public License - v{version}") for version in ("1.0", "2.0")),
    *((f"EPL-{version}", f"eclipse {version}", f"Eclipse Public License - v {version}") for version in ("1.0", "2.0")),
    *((f"GFDL-{version}", f"gnu documentation {version}", f"GNU Free Documentation License Version {version}") for version in ("1.1", "1.2", "1.3")),
)
#: Lower-case words of which every template has at least one; single words, as a line may end between two.
SIGNS = ("licens", "licence", "permission", "redistribution", "reserved", "domain", "cc", "commons", "attribution", "waived")
MOST_DIFFERENT = 0.34
#: Words that, in a notice or shortly before it, say that the licence does not apply.
NEGATIONS = {"not", "never", "no", "isn", "aren", "wasn"}
#: A machine-readable line: licence names, joined by AND, OR and WITH.
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)")
_NAMES = re.compile(r"[A-Za-z0-9][\w.+-]*")
_SENTENCES = re.compile(r"""(?<=[.!?:])\s+(?=[A-Z"(©])|\n\s*\n""")
_WRAPPED = re.compile(r"(?<![.!?:\n])\n(?!\s*\n)")
#: What begins the lines of a comment in source code.
_COMMENT = re.compile(r"^[ \t]*(?:/?\*+/?|//+|#+|;+|%+|--+|<!--)(?=\s|$)", re.M)
_WORDS = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
NOTICES = "array<struct<license:string,sentence:string,saved:double,missing:array<string>,extra:array<string>>>"


class NoticeFinder:
    def __init__(self, templates: tuple[tuple[str, str, str], ...] = TEMPLATES, headings: tuple[tuple[str, str, str], ...] = HEADINGS):
        plain = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.alone = ZstdCompressor(**plain)
        self.identifier = ZstdCompressor(dict_data=ZstdCompressionDict(b"spdx-license-identifier: ", dict_type=DICT_TYPE_RAWCONTENT), **plain)
        self.templates = [
            (name, set(keys.split()), _WORDS.findall(text.lower()), ZstdCompressor(dict_data=ZstdCompressionDict(text.lower().encode(), dict_type=DICT_TYPE_RAWCONTENT), **plain), k >= len(templates))
            for k, (name, keys, text) in enumerate(templates + headings)
        ]

    def match(self, sentence: str) -> dict | None:
        """The notice that a sentence states, or None."""
        lower = sentence.lower()
        words = _WORDS.findall(lower)
        present = set(words)
        likely = [t for t in self.templates if t[1] <= present]
        if not likely:
            return None
        block = lower.encode()
        size = len(self.alone.compress(block))
        saved = sorted(((1 - len(t[3].compress(block)) / size, -k) for k, t in enumerate(likely)), reverse=True)
        for gain, k in saved:
            name, keys, template, _, alone = likely[-k]
            same = [m for m in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if m.size]
            start, end = (0, len(words)) if alone else (same[0].b, same[-1].b + same[-1].size)
            inside = words[start:end]
            missing = [w for w in template if w not in inside]
            extra = [w for w in inside if w not in template]
            denied = NEGATIONS & {*extra, *words[max(start - 3, 0) : start]}
            if keys <= set(inside) and not denied and len(missing) + len(extra) <= MOST_DIFFERENT * len(template):
                return {"license": name, "sentence": sentence, "saved": gain, "missing": missing, "extra": extra}
        return None

    def identifiers(self, text: str) -> list[dict]:
        """The licences that machine-readable lines name, whether or not there is a template for them."""
        found = []
        for line in _IDENTIFIER.finditer(text):
            block = line[0].lower().encode()
            saved = 1 - len(self.identifier.compress(block)) / len(self.alone.compress(block))
            for name in _NAMES.findall(re.sub(r"\bWITH\s+\S+", "", line[1])):
                if name not in ("AND", "OR"):
                    name = "BSD" if name.startswith("BSD-") else re.sub(r"(?:-only|-or-later|\+)$", "", name)
                    found.append({"license": name, "sentence": line[0].strip(), "saved": saved, "missing": [], "extra": []})
        return found

    def find(self, text: str) -> list[dict]:
        lower = text.lower()
        if not any(sign in lower for sign in SIGNS):
            return []
        sentences = [s.strip() for line in text.split("\n") for s in _SENTENCES.split(line)] + _SENTENCES.split(_WRAPPED.sub(" ", _COMMENT.sub("", text))) * ("\n" in text)
        candidates = dict.fromkeys(s for s in sentences if any(sign in s.lower() for sign in SIGNS))
        found: dict[tuple, dict] = {}
        for notice in [*self.identifiers(text), *filter(None, map(self.match, candidates))]:
            found.setdefault((notice["license"], *notice["missing"], *notice["extra"]), notice)
        return list(found.values())


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` (distinct, sorted) and ``notices`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder()
        words = pa.list_(pa.string())
        notice = pa.struct([("license", pa.string()), ("sentence", pa.string()), ("saved", pa.float64()), ("missing", words), ("extra", words)])
        for batch in batches:
            found = [finder.find(text) for text in batch["text"].to_pylist()]
            names = [sorted({n["license"] for n in notices}) for notices in found]
            yield pa.record_batch([batch["doc_id"], pa.array(names, words), pa.array(found, pa.list_(notice))], ["doc_id", "licenses", "notices"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id bigint, licenses array<string>, notices {NOTICES}")
