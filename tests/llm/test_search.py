"""Ranked search against plain scoring of every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from tableworks.llm import search
from tableworks.llm.search import ranked_search, shared_terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, top=20):
    """Rows (doc_id, text) and (item_id, text) to the set of result rows."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    n, length = len(bags), sum(size for _, _, size in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out = set()
    for item, text in queries:
        scores = []
        for doc, bag, size in bags:
            m = 100 - 25 + 25 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag
            )
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_equals_plain_scoring(spark, folder, monkeypatch):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    wanted = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert result(ranked_search(docs.repartition(5), items)) == wanted
    monkeypatch.setattr(search, "BLOCK_WORDS", 500)
    assert result(ranked_search(docs, items)) == wanted


def test_odd_rows(spark, documents):
    """Ties, repeated terms, null and wordless texts on either side, very long texts, upper case beyond ASCII."""
    rows = [(3, "Red apple"), (1, "red APPLE"), (2, "red red red"), (4, None), (5, ""), (6, "?!"), (7, "Äpfel äpfel x_y"), (8, "green pear, " * 300_000)]
    items = [(1, "apple red red"), (2, "pear"), (3, None), (4, "..."), (5, "Äpfel"), (6, "unknown"), (7, "x Y red GREEN")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert result(ranked_search(documents(*rows), queries, top=3)) == plain_search(rows, items, top=3)
    assert ranked_search(documents(*rows).limit(0), queries).count() == 0
    assert ranked_search(documents(*rows), queries.limit(0)).count() == 0
    twice = ranked_search(documents((None, "red"), (1, "red"), (9, "blue")), queries.union(queries).filter("item_id = 1"))
    assert [(r.rank, r.doc_id) for r in twice.orderBy("rank").collect()] == [(1, 1), (2, None)]


def test_shared_terms_are_added_once():
    """Queries with many terms in common need far fewer additions, and get the same sums."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 40, 30).astype(np.uint64)
    queries = [(str(i), np.concatenate([common[: rng.integers(1, 31)], rng.integers(0, 1 << 40, 5).astype(np.uint64), common[:2]])) for i in range(60)]
    plan = shared_terms(queries)
    leaves = rng.integers(0, 1000, (len(plan.terms), 11))
    wanted = [leaves[np.searchsorted(plan.terms, q)].sum(axis=0) for _, q in queries]
    assert np.array_equal(plan.scores(leaves), wanted)
    assert plan.size - len(plan.terms) + len(plan.nodes) < 0.6 * sum(len(q) for _, q in queries)
