"""Near copies against a comparison of all pairs."""

import re
from random import Random

import pytest

from tableworks.llm import jaccard
from tableworks.llm.jaccard import drop_near_copies, near_copies, near_copies_job


def plain(rows, n, percent):
    """(doc_id, size of the set, smallest identifier that links lead to) by comparing every pair of distinct sets."""
    sets = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()))
    distinct = sorted({s for _, s in sets if s}, key=len)
    up = {s: s for s in distinct}

    def top(s):
        while up[s] is not s:
            s = up[s]
        return s

    for k, a in enumerate(distinct):
        for b in distinct[k + 1 :]:
            if 100 * len(a) < percent * len(b):
                break
            common = len(a & b)
            if 100 * common >= percent * (len(a) + len(b) - common):
                up[top(a)] = top(b)
    least = {}
    for i, s in sets:
        if s and i is not None:
            least[top(s)] = min(i, least.get(top(s), i))
    return sorted(((i, len(s), least.get(top(s)) if s else i) for i, s in sets), key=str)


def result(frame):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in frame.collect()), key=str)


def test_all_documents(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert result(near_copies_job(spark, folder)) == plain(rows, 4, 85)


@pytest.mark.parametrize("block", [4, 256])
def test_many_near_copies_in_blocks(spark, documents, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    random = Random(5)
    base = [f"w{k}" for k in range(80)]
    rows = []
    for i in range(60):
        w = list(base)
        for _ in range(random.randrange(5)):
            w[random.randrange(80)] = f"x{random.randrange(10**6)}"
        rows.append((i, " ".join(w)))
    rows += [(None, rows[3][1]), (3, rows[3][1]), (70, None), (71, ""), (72, " \n"), (73, "two words"), (74, "Two WORDS"), (75, "a"), (76, "long " * 60_000)]
    assert result(near_copies(documents(*rows))) == plain(rows, 5, 80)


def test_one_of_each_group_stays(spark, documents):
    text = " ".join(f"w{k}" for k in range(100))
    docs = documents((4, text), (2, text + " end"), (2, text + " end"), (9, "other words"), (7, None), (8, None), (None, "alone")).selectExpr("*", "1 as size", "2 as member")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 7, 8, 9]
    assert drop_near_copies(documents()).count() == 0
