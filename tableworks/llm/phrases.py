"""Phrases whose words occur together more often than chance would have it.

Finding them needs exact counts of every frequent word sequence, but a corpus
has far more different sequences than memory holds, nearly all of them rare.
So documents are read twice:

1. Tasks count the sequences of their own texts and deal them by hash over as
   many partitions as the session shuffles into.  Each partition merges its
   counts into one Misra-Gries summary.  A summary that holds more than mass /
   threshold counters never loses a sequence that reaches the threshold; it
   has ``SLACK`` times as many, so little else survives.
2. The survivors become a bit table of bounded size, with which every task
   picks their occurrences out of its texts to be counted exactly, by their
   words.

Scores are then computed by joins among the frequent sequences alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.words import Words, byte_table, cut_long, mix, words_of
from tableworks.session import durable
from tableworks.sources.files import read_table

LONGEST = 5
LEAST = 100
TOP = 2000
SLACK = 4
FLUSH = 4_000_000  # sequences that a task counts before it hands on their counts
MAX_BITS = 30  # the bit table takes 128 MB at most

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD = re.compile(rb"[^ \t.,;:!?\n\x0b\x0c\r]+")
_IN_PHRASES = byte_table(lambda b: b not in b" \t" + _BREAKS, fold_case=True)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_COUNTS = "part int, mass long, keys binary, counts binary"
_SPREAD = 16


class Summary:
    """Misra-Gries counters of numbers: a number's true count is at most ``error`` above its counter."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.error = 0
        self.keys = np.empty(0, dtype=np.uint32)
        self.counts = np.empty(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts of other numbers, or the counters of another summary."""
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        if len(keys) > self.capacity:
            at = len(keys) - self.capacity - 1
            cut = int(np.partition(counts, at)[at])
            self.error += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def reaching(self, least: int) -> np.ndarray:
        """All numbers whose true count may be ``least`` or more."""
        self.merge()
        return self.keys[self.counts + self.error >= least]


def _group_number(group: str | None) -> np.uint64:
    return np.frombuffer(hashlib.blake2b((group or "").encode(), digest_size=8).digest(), dtype=np.uint64)[0]


def _pieces(texts: pa.Array, groups: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words slice by slice with pieces as their texts; per word, the row it comes from and its group's number."""
    names = groups.dictionary_encode()
    numbers = np.array([_group_number(g) for g in names.dictionary.to_pylist()], dtype=np.uint64)
    of_row = numbers[names.indices.to_numpy(zero_copy_only=False)]
    parts, rows = cut_long(texts, _IS_BREAK)
    at = 0
    for words in words_of(parts, _IN_PHRASES):
        n = len(words.first) - 1
        text_of = at + np.repeat(np.arange(n), np.diff(words.first))
        at += n
        if len(text_of):
            breaks = np.searchsorted(np.flatnonzero(_IS_BREAK[words.data]), words.starts)
            begins = np.concatenate([[True], (breaks[1:] != breaks[:-1]) | (text_of[1:] != text_of[:-1]), [True]])
            yield replace(words, first=np.flatnonzero(begins)), rows[text_of], of_row[rows[text_of]]


def _sequences(words: Words, numbers: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of all sequences of up to ``longest`` words; the hash covers the group too."""
    for n in range(1, longest + 1):
        at, hashes = words.windows(n)
        yield n, at, mix(hashes ^ numbers[at])


def _packed(hashes: list[np.ndarray], parts: int, mass: np.ndarray) -> pa.RecordBatch:
    """Counts of equal hashes, one row for each partition that has any; adds to each partition's ``mass``."""
    keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    mass += np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])
    filled = np.flatnonzero(np.diff(bounds))
    keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
    cut = [(int(bounds[p]), int(bounds[p + 1])) for p in filled]
    return pa.record_batch(
        [
            pa.array(filled, type=pa.int32()),
            pa.nulls(len(filled), pa.int64()),
            pa.array([keys[a:b].tobytes() for a, b in cut], type=pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in cut], type=pa.binary()),
        ],
        names=["part", "mass", "keys", "counts"],
    )


def _local_counts(parts: int, longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, hashes, waiting = np.zeros(parts, dtype=np.int64), [], 0
        for batch in batches:
            for words, _, numbers in _pieces(batch.column(1), batch.column(0)):
                for _, _, found in _sequences(words, numbers, longest):
                    hashes.append(found)
                    waiting += len(found)
                if waiting >= FLUSH:
                    yield _packed(hashes, parts, mass)
                    hashes, waiting = [], 0
        if waiting:
            yield _packed(hashes, parts, mass)
        filled = np.flatnonzero(mass)
        none = pa.nulls(len(filled), pa.binary())
        yield pa.record_batch([pa.array(filled, type=pa.int32()), pa.array(mass[filled]), none, none], names=["part", "mass", "keys", "counts"])

    return count


def _survivors(least: int):
    """Merge each partition's counts; its rows of ``mass`` come before its counts."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def result() -> pa.RecordBatch:
            keys = summary.reaching(least) if summary else np.empty(0, dtype=np.uint32)
            return pa.record_batch([pa.array(keys.astype(np.int64))], names=["key"])

        for batch in batches:
            for i in range(len(batch)):
                if batch.column(0)[i].as_py() != part:
                    yield result()
                    part, mass, summary = batch.column(0)[i].as_py(), 0, None
                if batch.column(1)[i].is_valid:
                    mass += batch.column(1)[i].as_py()
                    continue
                summary = summary or Summary(SLACK * mass // least + 1)
                keys, counts = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype=np.uint32) for c in (2, 3))
                summary.add(keys.copy(), counts.astype(np.int64))
        yield result()

    return merge


def _bit_table(keys: DataFrame) -> tuple[int, np.ndarray]:
    """Number of bits of an index and a table of bits set for the leading bits of each key (0 to 2 ** 32 - 1)."""
    keys = durable(keys)
    bits = min(MAX_BITS, max(20, (64 * keys.count()).bit_length()))
    index = F.shiftright("key", 32 - bits)
    rows = keys.groupBy(F.shiftright(index, 15).alias("at")).agg(F.bitmap_construct_agg(index.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    table = np.zeros((1 << (bits - 15), 1 << 12), dtype=np.uint8)
    for row in rows.toLocalIterator():
        table[row["at"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits, table.reshape(-1)


def _occurrences(shared, longest: int):
    """Per slice of texts, how often each sequence in the bit table occurs; a null phrase counts all words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, table = shared.value
        shift = np.uint64(32 - bits)
        for batch in batches:
            groups = batch.column(0)
            for words, rows, numbers in _pieces(batch.column(1), groups):
                _, one, totals = np.unique(numbers, return_index=True, return_counts=True)
                of, phrases, sizes, counts = [rows[one]], [None] * len(one), [np.zeros(len(one), dtype=np.int32)], [totals]
                for n, at, hashes in _sequences(words, numbers, longest):
                    index = (hashes & np.uint64(0xFFFFFFFF)) >> shift
                    known = (table[index >> np.uint64(3)] >> (index & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    _, one, count = np.unique(hashes[known], return_index=True, return_counts=True)
                    first = at[known][one]
                    stops = np.append(words.starts, len(words.data))[first + n]
                    for a, b in zip(words.starts[first].tolist(), stops.tolist()):
                        phrases.append(b" ".join(_WORD.findall(words.data[a:b].tobytes().lower())[:n]))
                    of.append(rows[first])
                    sizes.append(np.full(len(first), n, dtype=np.int32))
                    counts.append(count)
                yield pa.record_batch(
                    [
                        groups.take(pa.array(np.concatenate(of))),
                        pa.array(phrases, type=pa.binary()).cast(pa.string()),
                        pa.array(np.concatenate(sizes)),
                        pa.array(np.concatenate(counts), type=pa.int64()),
                    ],
                    names=["lang", "phrase", "words", "n"],
                )

    return find


def frequent_phrases(docs: DataFrame, text_column: str = "text", group_column: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Exact counts of word sequences: ``lang``, ``phrase``, ``words`` (their number) and ``n``, at least ``least``.

    For each group, one more row without phrase gives the number of all its words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(f"`{group_column}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").alias("text"))
    counts = texts.mapInArrow(_local_counts(parts, longest), _COUNTS)
    ordered = counts.repartitionById(parts, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(_bit_table(ordered.mapInArrow(_survivors(least), "key long")))
    found = texts.mapInArrow(_occurrences(shared, longest), "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("phrase").isNull() | (F.col("n") >= least))


def _part_counts(frequent: DataFrame, part: str, count: str) -> DataFrame:
    """Counts to join as first or last part of phrases; very many phrases share a single word, so those are repeated."""
    salts = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count), F.explode(salts).alias(f"{part}_salt"))


def collocations(
    docs: DataFrame, text_column: str = "text", group_column: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by how far their parts attract each other.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into
    words at blanks and tabs; letter case of A-Z is ignored.  Phrases have 2
    to ``longest`` words within one piece and occur ``least`` times or more.
    A phrase that occurs ``a`` times, and whose parts left and right of a cut
    occur ``l`` and ``r`` times among ``n`` words, scores the whole part of
    ``1000 a n / (l r)`` at the cut where that is smallest.  Phrases that only
    occur inside one longer phrase are left out.

    Gives ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``,
    ``score``.  A null language is ``und``.  Null and empty texts have no
    words, repeated rows count each time, and an empty table has no phrases.
    """
    counts = durable(frequent_phrases(docs, text_column, group_column, longest, least))
    totals = counts.filter("phrase is null").select("lang", F.col("n").alias("total"))
    frequent = counts.filter("phrase is not null")
    phrases = frequent.filter("words > 1").withColumn("split", F.split("phrase", " "))
    inner = F.array(F.expr("slice(split, 1, words - 1)"), F.expr("slice(split, 2, words - 1)"))
    covered = phrases.filter("words > 2").select("lang", F.explode(inner).alias("inside"), "n").select("lang", F.array_join("inside", " ").alias("phrase"), "n")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).cast("int")
    cuts = (
        phrases.join(covered, ["lang", "phrase", "n"], "left_anti")
        .select("lang", "phrase", "words", "split", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .select(
            *("lang", "phrase", "a", "k"),
            F.array_join(F.expr("slice(split, 1, k)"), " ").alias("left"),
            F.array_join(F.expr("slice(split, k + 1, words - k)"), " ").alias("right"),
            F.when(F.col("k") == 1, salt).otherwise(0).alias("left_salt"),
            F.when(F.col("words") - F.col("k") == 1, salt).otherwise(0).alias("right_salt"),
        )
    )
    whole = "cast({} as decimal(19,0))".format
    scored = (
        cuts.join(_part_counts(frequent, "left", "l"), ["lang", "left", "left_salt"])
        .join(_part_counts(frequent, "right", "r"), ["lang", "right", "right_salt"])
        .join(totals, "lang")
        .withColumn("score", F.expr(f"1000 * {whole('a')} * {whole('total')} div ({whole('l')} * {whole('r')})"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("best"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rows = best.select("lang", "phrase", "best.*")
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    few = rows.withColumn("place", F.row_number().over(shares)).filter(F.col("place") <= top)
    return (
        few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
