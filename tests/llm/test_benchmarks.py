"""Benchmark passages against a search written with plain loops."""

import hashlib
import re

from tableworks.llm import benchmarks
from tableworks.llm.benchmarks import benchmark_contamination_job, cut_benchmark_passages, drop_contaminated, with_benchmark_hits


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    sizes = {len(k) for k in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_all_documents(spark, folder):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    found = [tuple(r)[:6] for r in benchmark_contamination_job(spark, folder).collect()]
    expected = plain(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert any(r[2] for r in expected)
    assert sorted(found, key=str) == expected


def items(spark, *rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_blocks_of_items_add_up(spark, documents, monkeypatch):
    monkeypatch.setattr(benchmarks, "BLOCK_WORDS", 3)
    known = [(1, "red green blue"), (2, "Green BLUE"), (3, None), (None, "sun"), (4, "?!"), (5, "été à nice"), (6, "blue")]
    docs = [(1, "A red-green, blue sky"), (2, "ÉTÉ été À nice été à nice"), (3, None), (4, "..."), (5, "sun"), (6, "x " * 50_000 + "green blue")]
    rows = with_benchmark_hits(documents(*docs), items(spark, *known), "f").collect()
    assert sorted([(r.doc_id, r.f.n_words, r.f.n_hit, len(r.f["items"])) for r in rows]) == [r[:4] for r in plain(docs, known)]


def test_remove_documents_or_passages(spark, documents):
    docs = documents((1, "say: Red green!"), (2, None), (3, "word " * 100 + "red green end"), (4, "fine")).selectExpr("*", "1 as found")
    known = items(spark, (1, "red GREEN"))
    kept = drop_contaminated(docs, known)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert {r.doc_id: r.text for r in cut_benchmark_passages(docs, known).collect()} == {1: "say: !", 2: None, 3: "word " * 100 + " end", 4: "fine"}


def test_empty_tables(spark, documents):
    assert drop_contaminated(documents(), items(spark, (1, "a"))).count() == 0
    assert drop_contaminated(documents((1, "a")), items(spark)).count() == 1
