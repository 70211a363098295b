"""Benchmark passages inside documents, and documents or texts without them.

The benchmark's items are cut into windows of consecutive words.  Their hashes
go to every task, where a bit table turns away nearly all positions of a
document at once; what is left is looked up and compared word for word.
Documents are read once and not shuffled.

The items are sent in blocks of ``BLOCK_WORDS`` words, for which a Python worker
needs about 200 MB, once for all its tasks.  A larger benchmark takes several
passes over the documents; each adds its hits to those of the passes before, so
neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.words import ALPHANUMERIC, words_of
from tableworks.session import durable
from tableworks.sources.files import read_table

WINDOW = 13
BLOCK_WORDS = 200_000
MIN_SHARE = 20

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,stop:int>>"
_BITS = 22


class Windows:
    """Windows of one block of items, looked up by hash and then by their words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.sizes: dict[int, np.ndarray] = {}
        self.items: dict[tuple[int, int], dict[tuple[bytes, ...], set[str]]] = {}
        for item, text in items:
            for words in words_of(pa.array([text]), ALPHANUMERIC):
                n = min(size, len(words.hashes))
                if not n:
                    continue
                plain = _WORD.findall(words.data.tobytes().lower())
                at, hashes = words.windows(n)
                for i, h in zip(at.tolist(), hashes.tolist()):
                    self.items.setdefault((n, h), {}).setdefault(tuple(plain[i : i + n]), set()).add(item)
        for n in sorted({n for n, _ in self.items}):
            self.sizes[n] = np.array(sorted(h for m, h in self.items if m == n), dtype=np.uint64)
        self.maybe = {n: np.zeros(1 << _BITS, dtype=bool) for n in self.sizes}
        for n, hashes in self.sizes.items():
            self.maybe[n][hashes >> np.uint64(64 - _BITS)] = True

    def find(self, words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, number of words and items of every window that occurs in ``words``."""
        for n, known in self.sizes.items():
            at, hashes = words.windows(n)
            likely = self.maybe[n][hashes >> np.uint64(64 - _BITS)]
            at, hashes = at[likely], hashes[likely]
            same = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for i, h in zip(at[same].tolist(), hashes[same].tolist()):
                stop = words.starts[i + n] if i + n < len(words.starts) else len(words.data)
                plain = tuple(_WORD.findall(words.data[words.starts[i] : stop].tobytes().lower())[:n])
                if items := self.items[n, h].get(plain):
                    yield i, n, items


def _scan(words, windows: Windows, before: list[dict | None]) -> list[dict]:
    """Hits of each text of a slice, with those of earlier blocks of items."""
    hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for i, n, found in windows.find(words):
        hit[i] += 1
        hit[i + n] -= 1
        items.setdefault(int(np.searchsorted(words.first, i, side="right")) - 1, set()).update(found)
    for k, old in enumerate(before):
        if old and old["items"]:
            items.setdefault(k, set()).update(old["items"])
            for span in old["spans"]:
                hit[words.first[k] + span["start"]] += 1
                hit[words.first[k] + span["stop"]] -= 1
    inside = np.cumsum(hit[:-1]) > 0
    out = []
    for k in range(len(words.first) - 1):
        a, b = int(words.first[k]), int(words.first[k + 1])
        spans = []
        if k in items:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[a:b], [False]]).astype(np.int8)))
            spans = [{"start": int(x), "stop": int(y)} for x, y in edges.reshape(-1, 2)]
        out.append({"n_words": b - a, "n_hit": sum(s["stop"] - s["start"] for s in spans), "items": sorted(items.get(k, ())), "spans": spans})
    return out


_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ]
)


_built: dict[str, Windows] = {}


def _windows(name: str, items, size: int) -> Windows:
    """The windows of a block, built by the first task of a worker that needs them."""
    if name not in _built:
        _built.clear()
        _built[name] = Windows(items.value, size)
    return _built[name]


def _finder(items, size: int):
    """Column function that adds the hits of one block of items, a broadcast list of (item, text)."""
    name = uuid.uuid4().hex

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = _windows(name, items, size)
        for texts, before in batches:
            old, at, parts = before.to_pylist(), 0, []
            for words in words_of(texts, ALPHANUMERIC):
                n = len(words.first) - 1
                parts.append(pa.array(_scan(words, windows, old[at : at + n]), type=_FOUND_TYPE))
                at += n
            yield pa.concat_arrays(parts) if parts else pa.array([], type=_FOUND_TYPE)

    return find.asNondeterministic()  # so that Spark evaluates it once, however many columns use it


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """Items with text, in blocks of about ``BLOCK_WORDS`` words; the benchmark streams through the driver."""
    rows = benchmark.select(F.col(f"`{item_column}`").cast("string"), F.col(f"`{text_column}`")).dropna()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text) // 5 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, name: str, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with a column ``name`` of ``n_words``, ``n_hit``, ``items`` and ``spans`` of the benchmark words in each text.

    Words are runs of letters and digits, letter case of A-Z ignored.  A word
    is hit when it lies in ``window`` consecutive words of an item, or in all
    words of an item that has fewer.  ``spans`` gives the hit words as ranges
    of word numbers.  Null and wordless texts have no hits; items without
    identifier or words match nothing, and items that share an identifier
    count as one.
    """
    found = F.lit(None).cast("struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,stop:int>>>")
    context = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark, item_column, item_text)
    shared = context.broadcast(next(blocks, []))
    docs = docs.withColumn(name, _finder(shared, window)(F.col(f"`{text_column}`"), found))
    for block in blocks:
        docs = durable(docs)
        shared.destroy()
        shared = context.broadcast(block)
        docs = docs.withColumn(name, _finder(shared, window)(F.col(f"`{text_column}`"), F.col(name)))
    return docs


def contaminated(found: Column, min_share: int = MIN_SHARE) -> Column:
    """Whether at least one word in ``min_share`` is hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * min_share >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", min_share: int = MIN_SHARE) -> DataFrame:
    """``docs`` without the documents that ``contaminated`` names; columns and other rows as they were."""
    found = "__found"
    return with_benchmark_hits(docs, benchmark, found, text_column).filter(~contaminated(F.col(found), min_share)).drop(found)


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if cuts:
            data = text.encode()
            words = [m.span() for m in _WORD.finditer(data.lower())]
            for cut in reversed(cuts):
                data = data[: words[cut["start"]][0]] + data[words[cut["stop"] - 1][1] :]
            text = data.decode()
        out.append(text)
    return pa.array(out, type=pa.string())


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every hit span removed from its text, from the first to the last hit word; no row is dropped."""
    text, found = F.col(f"`{text_column}`"), "__found"
    marked = with_benchmark_hits(docs, benchmark, found, text_column)
    return marked.withColumn(text_column, F.arrow_udf(_without_spans, "string")(text, F.col(found)["spans"])).drop(found)


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words, items and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("found")
    return with_benchmark_hits(docs, read_table(spark, folder, "benchmark"), "found").select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
        found["items"].alias("items"),
    )
