"""Phrase mining against plain counting of every sequence, and summaries that lose nothing frequent."""

import re
from collections import Counter

import numpy as np

from tableworks.llm import words
from tableworks.llm.phrases import Summary, collocations


def plain_collocations(rows, longest=5, least=100, top=2000):
    """Rows (lang, text) to result rows, by dictionaries of all sequences."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(found[i : i + n])) for i in range(len(found) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= least}
    covered = set()
    for (lang, phrase), a in frequent.items():
        for n in range(2, len(phrase)):
            covered.update((lang, phrase[i : i + n]) for i in range(len(phrase) - n + 1) if a >= frequent[lang, phrase[i : i + n]])
    out = {}
    for (lang, phrase), a in frequent.items():
        if len(phrase) > 1 and (lang, phrase) not in covered:
            cuts = [(1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            row = (" ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang], score)
            out.setdefault(lang, []).append(row)
    ranked = {lang: sorted(found, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top] for lang, found in out.items()}
    return {(lang, i + 1, *row) for lang, found in ranked.items() for i, row in enumerate(found)}


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_equals_plain_counting(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert as_set(collocations(docs)) == plain_collocations(rows)
    found = as_set(collocations(docs.repartition(7), least=12, top=50))
    assert found == plain_collocations(rows, least=12, top=50)
    assert found


def test_odd_rows(spark):
    """Nulls, empty texts, repeated rows, very common and very long texts, upper case beyond ASCII."""
    rows = [
        *[("en", "New York, new\tyork!  NEW  YORK\nnew. york")] * 40,
        *[(None, "Ünder über der der der der der der")] * 30,
        ("en", None),
        ("fr", ""),
        ("fr", " .,; "),
        ("en", "one two three. " * 200_000),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    assert as_set(collocations(docs)) == plain_collocations(rows)
    assert collocations(docs.limit(0)).count() == 0


def test_summary_keeps_what_is_frequent():
    """Merged summaries of skewed random numbers never lose one that reaches mass / capacity."""
    rng = np.random.default_rng(7)
    numbers = (rng.pareto(0.6, 400_000) * 50).clip(0, 1e9).astype(np.uint32)
    summary = Summary(capacity=4000)
    for part in np.array_split(numbers, 37):
        summary.add(*np.unique(part, return_counts=True))
    summary.merge()
    keys, counts = np.unique(numbers, return_counts=True)
    least = len(numbers) // 4000 + 1
    assert set(keys[counts >= least]) <= set(summary.reaching(least))
    assert len(summary.keys) <= 4000 and summary.error < least


def test_long_texts_are_cut_behind_breaks():
    import pyarrow as pa

    after = np.isin(np.arange(256), [ord(".")])
    long = "abc déf. " * 400_000
    parts, rows = words.cut_long(pa.array(["x", None, long, "y" * 3_000_000, "z"]), after)
    joined = {}
    for part, row in zip(parts.to_pylist(), rows.tolist()):
        joined.setdefault(row, []).append(part)
    assert ["".join(joined[i]) for i in range(5)] == ["x", "", long, "y" * 3_000_000, "z"]
    assert len(joined[2]) > 3 and all(p.endswith(".") for p in joined[2][:-1])
