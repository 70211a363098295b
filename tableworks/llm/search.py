"""Ranked lexical search of all documents for many queries at once.

Queries on one subject share most of their words.  Before the search, sets of
terms that several queries share are mined and joined two by two, which gives
a graph: each node adds up the scores of two nodes before it.  A task scores
its documents for every term once, follows the graph, and thereby computes a
shared set once for all queries that use it.  Which sets are found changes the
time, never the result.

Documents are read twice, for the statistics of terms and for the search, and
never shuffled; each task hands on only its best documents of each query.
Queries are searched in blocks of ``BLOCK_WORDS`` words, so the plan that a
task holds is bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.words import ALPHANUMERIC, cut_long, words_of
from tableworks.session import durable
from tableworks.sources.files import read_table

TOP = 20
BLOCK_WORDS = 100_000
NEAR = 16  # a term is only paired with this many terms of similar frequency
CELLS = 8_000_000  # scores that a task holds at once

_BITS = 20
_LAST = np.iinfo(np.int64).max


@dataclass
class SharedTerms:
    """Queries as sums over a graph: leaves are terms, and each level adds up pairs of earlier nodes."""

    names: list[str | None]
    terms: np.ndarray  # hashes in order; leaf i is term i
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    nodes: np.ndarray | None = None  # what is left to add up for each query, one query after another
    first: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)

    def scores(self, leaves: np.ndarray) -> np.ndarray:
        """Score of each query (rows) for each document (columns), from those of each term."""
        found = np.empty((self.size, leaves.shape[1]), dtype=np.int64)
        found[: len(leaves)] = leaves
        at = len(leaves)
        for left, right in self.levels:
            np.add(found[left], found[right], out=found[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(found[self.nodes], self.first, axis=0)


def shared_terms(queries: list[tuple[str | None, np.ndarray]]) -> SharedTerms:
    """The graph for queries given as name and term hashes, repeats included; each has a term at least."""
    terms, places = np.unique(np.concatenate([t for _, t in queries]), return_inverse=True)
    bounds = np.cumsum([len(t) for _, t in queries])[:-1]
    bags = [Counter(p.tolist()) for p in np.split(places, bounds)]
    plan = SharedTerms([name for name, _ in queries], terms)
    total, size = len(places), len(terms)
    while True:
        spread = Counter(node for bag in bags for node in bag)
        pairs: Counter[tuple[int, int]] = Counter()
        for bag in bags:
            common = sorted((n for n in bag if spread[n] > 1), key=lambda n: (-spread[n], n))
            pairs.update((u, v) for i, u in enumerate(common) for v in common[i + 1 : i + 1 + NEAR])
        taken: set[int] = set()
        saved, left, right = 0, [], []
        for (u, v), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
            if n < 2:
                break
            if u not in taken and v not in taken:
                taken |= {u, v}
                saved += n - 1
                left.append(u)
                right.append(v)
        if saved * 200 < total or not saved:
            break
        joined = {u: (v, size + i) for i, (u, v) in enumerate(zip(left, right))}
        for bag in bags:
            for u, (v, node) in [(u, joined[u]) for u in bag if u in joined]:
                if both := min(bag[u], bag[v]):
                    bag.update({node: both})
                    bag.subtract({u: both, v: both})
        bags = [+bag for bag in bags]
        plan.levels.append((np.array(left), np.array(right)))
        size += len(left)
    plan.nodes = np.array([n for bag in bags for n in sorted(bag.elements())])
    plan.first = np.cumsum([0] + [bag.total() for bag in bags[:-1]])
    return plan


def _terms(text: str | None) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype=np.uint64), *(w.hashes for w in words_of(pa.array([text], type=pa.string()), ALPHANUMERIC))])


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; then text, term and count for all of ``terms`` that occur in it."""
    maybe = np.zeros(1 << _BITS, dtype=bool)
    maybe[terms >> np.uint64(64 - _BITS)] = True
    parts, rows = cut_long(texts, ALPHANUMERIC == 0)
    sizes = np.zeros(len(texts), dtype=np.int64)
    found, at = [np.empty(0, dtype=np.int64)], 0
    for words in words_of(parts, ALPHANUMERIC):
        n = len(words.first) - 1
        np.add.at(sizes, rows[at : at + n], np.diff(words.first))
        likely = np.flatnonzero(maybe[words.hashes >> np.uint64(64 - _BITS)])
        hashes = words.hashes[likely]
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        same = terms[place] == hashes
        text = rows[at + np.searchsorted(words.first, likely[same], side="right") - 1]
        found.append(text * len(terms) + place[same])
        at += n
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return sizes, pairs // len(terms), pairs % len(terms), counts


def _statistics(shared):
    """Per task: documents with words, all words, and for each term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        holding = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            sizes, _, term, _ = term_counts(batch.column(1), terms)
            holding[: len(terms)] += np.bincount(term, minlength=len(terms))
            holding[-2:] += np.count_nonzero(sizes), sizes.sum()
        yield pa.record_batch([pa.array(np.arange(len(holding))), pa.array(holding)], names=["place", "n"])

    return count


class Best:
    """The highest scores of each query so far, equal ones by identifier."""

    def __init__(self, top: int):
        self.top = top
        self.rows = np.empty((3, 0), dtype=np.int64)  # query, score, identifier

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, count = np.unique(self.rows[0], return_counts=True)
        least = np.ones(len(scores), dtype=np.int64)
        full = query[count == self.top]
        least[full] = self.rows[1][(np.cumsum(count) - 1)[count == self.top]]
        new, column = np.nonzero(scores >= least[:, None])
        rows = np.hstack([self.rows, np.stack([new, scores[new, column], ids[column]])])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, np.arange(rows.shape[1]) - starts < self.top]


def _search(shared, weights: np.ndarray, n_docs: int, n_words: int, top: int):
    """The best documents of a task for each query."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, best = shared.value, Best(top)
        step = max(1, CELLS // (plan.size + len(plan.nodes) + 2 * len(plan.names)))
        for batch in batches:
            ids = batch.column(0).fill_null(_LAST).to_numpy()
            sizes, text, term, count = term_counts(batch.column(1), plan.terms)
            length = np.array([75 + 25 * n * n_docs // n_words for n in sizes.tolist()]) if n_words else sizes
            points = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[text]))
            for start in range(0, len(ids), step):
                stop = min(start + step, len(ids))
                a, b = np.searchsorted(text, [start, stop])
                leaves = np.zeros((len(plan.terms), stop - start), dtype=np.int64)
                leaves[term[a:b], text[a:b] - start] = points[a:b]
                best.add(plan.scores(leaves), ids[start:stop])
        query, score, doc = best.rows
        names = pa.array(plan.names, type=pa.string()).take(pa.array(query))
        yield pa.record_batch([names, pa.array(doc, mask=doc == _LAST), pa.array(score)], names=["item_id", "doc_id", "score"])

    return find


def _blocks(queries: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Queries with terms, in blocks of about ``BLOCK_WORDS`` of them; only one block is held at a time."""
    block, size = [], 0
    for name, text in queries.toLocalIterator():
        terms = _terms(text)
        if len(terms):
            block.append((name, terms))
            size += len(terms)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked(docs: DataFrame, block: list[tuple[str | None, np.ndarray]], top: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(shared_terms(block))
    n_terms = len(shared.value.terms)
    rows = docs.mapInArrow(_statistics(shared), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    holding = {r["place"]: r["n"] for r in rows}
    n_docs, n_words = holding.get(n_terms, 0), holding.get(n_terms + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(n_terms)])
    found = docs.mapInArrow(_search(shared, weights, n_docs, n_words, top), "item_id string, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    best = durable(ranked.select("item_id", "rank", "doc_id", "score"))
    shared.destroy()
    return best


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``top`` documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, letter case of A-Z ignored.  A document scores, for each term of the
    query and each repeat of it, the term's weight times a share that grows
    with its occurrences and shrinks with the document's length.  Rare terms
    weigh more.  Equal scores are ranked by identifier, null last; documents
    that score nothing are left out.

    Null and wordless texts neither match nor count.  Every row of ``docs`` is
    a document, repeated ones too.  Queries with the same identifier are
    taken as one, their distinct texts joined.  Empty tables give no rows.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    merged = (
        queries.groupBy(F.col(f"`{query_id}`").cast("string").alias("name"))
        .agg(F.array_join(F.array_sort(F.collect_set(F.col(f"`{query_text}`"))), " ").alias("text"))
        .select("name", "text")
    )
    found = [_ranked(texts, block, top) for block in _blocks(merged)]
    none = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, none).withColumn("item_id", F.col("item_id").cast(queries.schema[query_id].dataType))


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
