"""Licences that documents name or quote.

Sentences are normalised to lower-case words and mapped to identifiers of
known licence sentences.  The sequence of identifiers in a document is then
matched against ordered rules: a rule applies where its identifiers follow one
another, and what a rule has used is not used again by a later one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.files import read_table

# The GNU licences by the names that their notices use.
_GNU = {
    "gpl": r"(?:gnu general public licen[cs]e|(?:gnu )?gpl)",
    "lgpl": r"(?:gnu (?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl)",
    "agpl": r"(?:gnu affero general public licen[cs]e|(?:gnu )?agpl)",
}
# Conditions of Creative Commons licences, short and in full.
_CONDITIONS = {"BY": r"by|attribution", "NC": r"nc|non ?commercial", "ND": r"nd|no ?deriv(?:ative)?s?(?: works)?", "SA": r"sa|share ?alike"}
_ANY_CONDITION = "|".join(_CONDITIONS.values())

# Known licence sentences: identifier and pattern of the normalised sentence.  {v} is a version number, {version} one
# that may follow a word for it.
SENTENCES = (
    ("apache-name", r"apache (?:software )?licen[cs]e{version}"),
    ("apache-comply", r"you may not use this file except in compliance with the licen[cs]e"),
    ("apache-copy", r"you may obtain a copy of the licen[cs]e at"),
    ("mit-name", r"mit licen[cs]e"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc-grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"may (?:not )?be used to endorse or promote products"),
    ("bsd-name", r"bsd (?P<kind>[23]) clause licen[cs]e"),
    ("clause-name", r"(?P<kind>[23]) clause bsd licen[cs]e"),
    ("unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("boost-name", r"boost software licen[cs]e{version}"),
    ("boost-grant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("epl-name", r"eclipse public licen[cs]e{version}"),
    ("cc0-name", r"(?:cc0|creative commons zero)(?: ?v?1\.0)?|waived all copyright and related or neighbou?ring rights"),
    *((f"{kind}-grant", rf"under the terms (?:and conditions )?of the {name}(?! ?v?(?:ersion)? ?[0-9])") for kind, name in _GNU.items()),
    *((f"{kind}-name", rf"(?:under|terms of|conditions of|either|or) (?:the )?{name}{{version}}") for kind, name in _GNU.items()),
    *((f"{kind}-version", rf"version {{v}} of the {name}") for kind, name in _GNU.items()),
    ("gnu-version", r"version {v} of the licen[cs]e"),
    ("gnu-later", r"or (?:at your option )?any later version|(?<=[0-9] )or later"),
    ("mpl-name", r"(?:subject to|under) the (?:terms of the )?mozilla public licen[cs]e{version}"),
    ("cc-name", rf"under (?:an? |the )?(?:terms of the )?(?:cc|creative commons) (?P<kind>(?:by|attribution)(?: (?:{_ANY_CONDITION}))*)(?: licen[cs]e)?(?: cc by(?: nc| nd| sa)*)?{{version}}"),
)

# Ordered rules: licence and the sentences that state it, one after another.  {v} is the version that they name.
RULES = (
    *((kind.upper() + "-{v}-or-later", (f"{kind}-grant", "gnu-version", "gnu-later")) for kind in _GNU),
    *((kind.upper() + "-{v}-or-later", (f"{kind}-{how}", "gnu-later")) for kind in _GNU for how in ("name", "version")),
    *((kind.upper() + "-{v}", (f"{kind}-grant", "gnu-version")) for kind in _GNU),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-{v}", ("apache-name",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("BSD-{kind}-Clause", ("bsd-name",)),
    ("BSD-{kind}-Clause", ("clause-name",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-{v}", ("boost-name",)),
    ("BSL-1.0", ("boost-grant",)),
    ("EPL-{v}", ("epl-name",)),
    ("CC0-1.0", ("cc0-name",)),
    *((kind.upper() + "-{v}", (f"{kind}-{how}",)) for kind in _GNU for how in ("name", "version")),
    ("MPL-{v}", ("mpl-name",)),
    ("CC-{kind}-{v}", ("cc-name",)),
    ("{kind}", ("tag",)),
)

# Every rule has a sentence with one of these in it, so texts without them need no closer look.
_HINT = r"(?i)licen[cs]e|permission|redistribution|gpl|unencumbered|waived|creative\s+commons|(?<![a-z0-9])cc(?:0|[^a-z0-9]+(?:by|attribution))"
# Lines such as "SPDX-License-Identifier: MIT OR Apache-2.0" and "license = MIT" name licences by their standard identifiers.
_IDENTIFIER = (
    r"(?:MIT|ISC|Zlib|Unlicense|0BSD|BSD-[23]-Clause|(?:Apache|MPL|EPL|BSL|CC0|[AL]?GPL|CC-BY(?:-NC|-ND|-SA)*)-[0-9]+(?:\.[0-9]+)*(?:-only|-or-later|\+)?)(?![A-Za-z0-9])"
)
_TAG = re.compile(
    rf"""(?im)(?:SPDX-License-Identifier|^\W*licen[cs]e["']?)[ \t]*[:=][ \t]*["'(]*(?P<all>{_IDENTIFIER}(?:[ )]+(?:OR|AND)[ (]+{_IDENTIFIER})*)"""
)
# The full stop of an abbreviated version ends no sentence.
_BREAK = re.compile(r"\n\s*\n|(?!(?<=\b[vV])\.\s*[0-9])[.;:!?](?=\s|$)")
_OTHER = re.compile(r"(?:[^a-z0-9.]|\.(?![0-9])|(?<![0-9])\.)+")
_VERSION = r"(?P<v>[0-9]+(?:\.[0-9]+)*)"
_KNOWN = [(name, re.compile(rf"\b(?:{p.replace('{version}', ' ?(?:v(?:ersion)?)? ?{v}').replace('{v}', _VERSION)})\b")) for name, p in SENTENCES]


def licence_sentences(text: str) -> list[tuple[str, dict[str, str]]]:
    """Identifiers of the known sentences of a text in order, with the versions that they name.

    Lines that only wrap a sentence don't end it.  A licence named by its
    standard identifier counts as a sentence called ``tag``.
    """
    found, end = [], 0
    tags = [(m.start(), name) for m in _TAG.finditer(text) for name in re.findall(_IDENTIFIER, m["all"], re.I)][::-1]
    for sentence in _BREAK.split(text):
        end = text.index(sentence, end) + len(sentence)
        while tags and tags[-1][0] < end:
            found.append(("tag", {"kind": tags.pop()[1]}))
        plain = " ".join(_OTHER.sub(" ", sentence.lower()).split())
        hits = [(m.start(), name, {k: v for k, v in m.groupdict().items() if v}) for name, pattern in _KNOWN for m in pattern.finditer(plain)]
        found += [(name, named) for _, name, named in sorted(hits, key=lambda h: h[:2])]
    return found


def _conditions(words: str) -> str:
    return "-".join(short for short, pattern in _CONDITIONS.items() if re.search(rf"\b(?:{pattern})\b", words))


def match_rules(sentences: list[tuple[str, dict[str, str]]]) -> list[str]:
    """Licences in the order in which the text states them, each once."""
    names, licences = [name for name, _ in sentences], {}
    for licence, rule in RULES:
        for k in range(len(names) - len(rule) + 1):
            if tuple(names[k : k + len(rule)]) == rule:
                named = {key: value for _, groups in sentences[k : k + len(rule)] for key, value in groups.items()}
                version = named.get("v", "")
                version += ".0" if version and "." not in version else ""
                kind = named.get("kind", "")
                licences.setdefault(licence.format(v=version, kind=_conditions(kind) if "cc-name" in rule else kind), k)
                names[k : k + len(rule)] = [None] * len(rule)
    return sorted(licences, key=licences.get)


def licences_of(text: Column) -> Column:
    """``licences`` and the identifiers of known ``sentences`` in a text; both empty for null and for texts that state none."""
    kind = pa.struct([("licences", pa.list_(pa.string())), ("sentences", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [licence_sentences(t) if t else [] for t in texts.to_pylist()]
            yield pa.array([{"licences": match_rules(s), "sentences": [name for name, _ in s]} for s in found], type=kind)

    look = F.arrow_udf(scan, "licences array<string>, sentences array<string>").asNondeterministic()
    return look(F.when(text.rlike(_HINT), text))


def document_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", licences_of(F.col("text")).alias("found")).select("doc_id", "found.licences", "found.sentences")
