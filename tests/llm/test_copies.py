"""Exact copies against a plain grouping of the same rows."""

import hashlib
from collections import defaultdict

import pytest

from tableworks.llm.copies import drop_copies, exact_copies, exact_copies_job


def plain(rows, best):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for t, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep, sha = best(known) if known else None, hashlib.sha256(t.encode()).hexdigest()
        kept_one = False
        for i in sorted(ids, key=lambda i: i != keep):
            out.append((i, keep, len(ids), i == keep and not kept_one, sha))
            kept_one = True
    return sorted(out, key=str)


def test_all_documents(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_copies_job(spark, folder).collect()), key=str) == plain(rows, max)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_large_group_over_many_partitions(spark, documents, keep, best):
    rows = [(i, "one text for all") for i in range(3000)] + [(None, "one text for all"), (5, "one text for all"), (7, None), (8, ""), (None, "alone"), (9, "x" * 300_000)]
    found = exact_copies(documents(*rows), keep=keep)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, best)


def test_rows_stay_whole(spark, documents):
    docs = documents((3, "a"), (1, "a"), (1, "a"), (2, None), (4, ""), (5, "b"), (5, "c"), (None, "d")).selectExpr("*", "1 as kept", "2 as id")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, "a"), (2, None), (5, "b"), (5, "c"), (None, "d")], key=str)


def test_no_rows(spark, documents):
    assert exact_copies(documents()).count() == 0
    assert drop_copies(documents()).count() == 0
