"""Near copies: all documents whose sets of word sequences are similar enough, in groups.

The join is exact.  Two sets can only reach the wanted Jaccard similarity if
they share a member of their prefixes, which are the rarest members of each
set.  So that the join stays small where many documents are alike:

1. Members are counted in a table of fixed size, which orders them from rare
   to frequent.  Any fixed order gives right results; this one keeps passages
   that many documents share out of the prefixes.
2. Documents with identical prefixes and size collapse into one group.
3. Pairs of groups with a common prefix member are filtered by size and by
   short bitmaps, whose difference is never more than that of the sets, so no
   similar pair is lost.  Only the fewest links that hold the remaining pairs
   together come out, which gives small clusters.
4. Clusters expand to their distinct sets.  A cluster is cut into blocks, and
   each pair of blocks compares all its sets exactly; what it returns is no
   list of pairs but the fewest links that hold together what belongs
   together.

Documents with equal sets are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.components import components
from tableworks.llm.copies import keep_rows
from tableworks.llm.words import SPACED, words_of
from tableworks.session import durable
from tableworks.sources.files import read_table

WORDS = 5
PERCENT = 80
COUNTER_BITS = 22
COUNTER_PARTS = 64
BLOCK_SETS = 256
BLOCK_MEMBERS = 2_000_000


def word_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct runs of ``n`` words of each text; all words as one run if there are fewer."""
    for words in words_of(texts, SPACED):
        at, hashes = words.windows(n)
        bounds = np.searchsorted(at, words.first)
        short = {m: dict(zip(*map(np.ndarray.tolist, words.windows(m)))) for m in set(np.diff(words.first).tolist()) if 0 < m < n}
        for k in range(len(words.first) - 1):
            count = int(words.first[k + 1] - words.first[k])
            if 0 < count < n:
                yield np.array([short[count][int(words.first[k])]], dtype=np.uint64)
            else:
                yield np.unique(hashes[bounds[k] : bounds[k + 1]])


def _count_members(n: int):
    """Function from texts to the parts of one table of counts per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            for words in words_of(batch.column(0), SPACED):
                np.add.at(total, (words.windows(n)[1] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), np.uint32(1))
        # One task's counts are small numbers, which pack well.
        parts = [zstandard.compress(p.tobytes(), 1) for p in total.reshape(COUNTER_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    return count


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(zstandard.decompress(counts.as_buffer()), dtype=np.uint32).astype(np.uint64)
            sums[part] = sums[part] + own if part in sums else own
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])


def member_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How often members with the same leading hash bits occur in all texts: a table of fixed size."""
    kind = "part int, counts binary"
    parts = texts.mapInArrow(_count_members(n), kind).repartition("part").mapInArrow(_add_counts, kind).collect()
    rows = sorted((r["part"], bytes(r["counts"])) for r in parts)
    counts = np.frombuffer(b"".join(c for _, c in rows), dtype=np.uint64) if rows else np.zeros(1 << COUNTER_BITS)
    # Ranks of powers of 1.1 order just as well and take a quarter of the space.
    return np.minimum(255, np.log1p(counts) / np.log(1.1)).astype(np.uint8)


def parity_bitmap(members: np.ndarray) -> bytes:
    """For each value of the last hash bits, whether an odd number of members has it; one to two bits a member."""
    bits = 1 << max(6, (len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """Whether two sets, given as (size, bits, bitmap), can be similar; true if either has no bitmap."""
    (size, bits, one), (other_size, other_bits, other) = a, b
    if min(size, other_size) * 100 < max(size, other_size) * percent:
        return False
    if not bits or not other_bits:
        return True
    while bits > other_bits:  # halves of a longer bitmap add up to the shorter one
        bits //= 2
        one = (one >> bits) ^ (one & ((1 << bits) - 1))
    while other_bits > bits:
        other_bits //= 2
        other = (other >> other_bits) ^ (other & ((1 << other_bits) - 1))
    return (one ^ other).bit_count() * (100 + percent) <= (size + other_size) * (100 - percent)


def _signatures(counts, n: int, percent: int):
    """Column function: size, digest, prefix and digest of the prefix of each text's set."""
    kind = pa.struct([("size", pa.int64()), ("set_id", pa.binary()), ("group_id", pa.binary()), ("bitmap", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank = counts.value
        for texts in batches:
            sizes, sets, groups, bitmaps, prefixes = [], [], [], [], []
            for members in word_sets(texts, n):
                size = len(members)
                order = np.argsort(rank[(members >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
                prefix = members[order[: size + (percent * size) // -100 + 1]] if size else members
                sizes.append(size)
                sets.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                groups.append(hashlib.blake2b(prefix.tobytes(), digest_size=16, salt=size.to_bytes(8, "little")).digest())
                bitmaps.append(parity_bitmap(members))
                prefixes.append(prefix.view(np.int64))
            ends = np.append(0, np.cumsum([len(p) for p in prefixes], dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(groups, pa.binary()), pa.array(bitmaps, pa.binary()), lists], fields=list(kind))

    return F.arrow_udf(sign, "size long, set_id binary, group_id binary, bitmap binary, prefix array<long>").asNondeterministic()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that a chain of similar sets joins it to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    # Only members in more than one set add to an intersection, and they go in strips of bounded width.
    common = np.bincount(column) > 1
    number = np.cumsum(common) - 1
    used = common[column]
    owner, column = owner[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 8192
    for begin in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        strip = np.zeros((len(sets), width), dtype=np.float32)
        strip[owner[a:b], column[a:b] - begin] = 1
        shared += strip @ strip.T
    similar = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        new = np.where(similar, first[None, :], len(sets)).min(axis=1)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _compare(percent: int):
    """Function from sorted rows (cluster, i, j, set_id, members) to links; holds one pair of blocks at a time."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(4)))
            for (cluster, i, j, set_id), members in zip(keys, batch.column(4)):
                yield (cluster, i, j), set_id, np.frombuffer(members.as_buffer(), dtype=np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(rows(batches), key=lambda r: r[0]):
            own = {set_id: members for _, set_id, members in block}
            ids = list(own)
            first = linked_sets(list(own.values()), percent)
            links = [(ids[k], ids[f]) for k, f in enumerate(first) if k != f]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links)], names=["a", "b"])

    return compare


def _shared_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a partition sorted by member whose member may occur more than once.

    The last row of a batch waits for the next one.  Rows at the ends of the
    partition all come out, because other partitions may have their member.
    """
    held, start = None, True
    for batch in batches:
        members, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if held:
            members, nodes = np.append(held[0], members), np.append(held[1], nodes)
        if not len(nodes):
            continue
        same = members[1:] == members[:-1]
        shared = np.append(same, False) | np.insert(same, 0, start or (held is not None and held[2]))
        held, start = (members[-1:], nodes[-1:], bool(len(same) and same[-1])), start and len(same) == 0
        yield pa.RecordBatch.from_arrays([pa.array(members[:-1][shared[:-1]]), pa.array(nodes[:-1][shared[:-1]])], names=["member", "node"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["member", "node"])


def _filter_pairs(percent: int):
    """Function from sorted rows (member, i, j, node, size, bitmap) to links between nodes that may be similar."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        a, b = [], []
        for _, block in groupby(rows(), key=lambda r: r[:3]):
            clusters: list[list[tuple[int, tuple[int, int, int]]]] = []
            for *_, node, size, bitmap in block:
                own = (size, 8 * len(bitmap or b""), int.from_bytes(bitmap or b"", "little"))
                near = [c for c in clusters if any(may_be_similar(own, other, percent) for _, other in c)]
                for c in near:
                    a.append(node)
                    b.append(c[0][0])
                clusters = [c for c in clusters if c not in near] if len(near) > 1 else clusters
                if len(near) == 1:
                    near[0].append((node, own))
                else:
                    clusters.append(sorted([(node, own), *(x for c in near for x in c)]))
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return link


def in_blocks(rows: DataFrame, key: str, item: str, own: Column, blocks: Column) -> DataFrame:
    """Every row once for each pair of blocks (``i``, ``j``) of its key that its own block is in, sorted by ``item`` so that all blocks name the same first one."""
    both = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = both.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("own", "other")
    return placed.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j", item)


def prefix_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between groups (``node``, ``size``, ``bitmap``, ``prefix``) that share a prefix member and may be similar."""
    postings = groups.select(F.explode("prefix").alias("member"), "node")
    ordered = postings.repartitionByRange("member", "node").sortWithinPartitions("member", "node")
    shared = durable(ordered.mapInArrow(_shared_members, "member long, node long"))
    lists = shared.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = shared.join(lists, "member").join(groups.select("node", "size", "bitmap"), "node")
    placed = in_blocks(rows, "member", "node", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("blocks"))
    return placed.select("member", "i", "j", "node", "size", "bitmap").mapInArrow(_filter_pairs(percent), "a long, b long")


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``text_sha256``.

    A document's set holds its distinct runs of ``words`` words, or all its
    words as one run if it has fewer; words are parted by ASCII white space,
    and letter case of A-Z is ignored.  Two documents are linked when the
    shared part of their sets is at least ``percent`` hundredths of the whole.
    ``component_id`` is the smallest identifier that links lead to.  A null,
    empty or blank text has an empty set and is linked with nothing.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    counts = spark.sparkContext.broadcast(member_counts(rows.select("text"), words))
    signed = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"), _signatures(counts, words, percent)(F.col("text")).alias("s"))
    signed = durable(signed.select("doc_id", "text_sha256", "s.*"))

    some = signed.filter("size > 0")
    # A bitmap speaks for its group only if all of the group's sets are equal.
    bitmap = F.when(F.min("set_id") == F.max("set_id"), F.first("bitmap")).alias("bitmap")
    groups = some.groupBy("group_id").agg(F.first("prefix").alias("prefix"), F.first("size").alias("size"), bitmap)
    # Two groups with the same number would only be compared in vain.
    number = F.xxhash64("group_id").alias("number")
    clusters = components(prefix_links(durable(groups.withColumn("node", number).drop("group_id")), percent))

    # One text stands for each distinct set of a cluster that has several.
    sets = some.groupBy("group_id", "set_id").agg(F.min(F.struct("text_sha256", "doc_id", "size")).alias("t")).select("group_id", "set_id", "t.*")
    sets = sets.withColumn("number", number).join(clusters, F.col("number") == F.col("node"), "left")
    sets = sets.select(F.coalesce("component", "number").alias("cluster"), "set_id", "text_sha256", F.col("doc_id").alias("first_id"), "size")
    totals = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("members")).filter("sets > 1")
    n_blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("members") / BLOCK_MEMBERS))
    sets = sets.join(totals.select("cluster", n_blocks.cast("int").alias("blocks")), "cluster").drop("size")
    links = components(_verified(rows, durable(sets), words, percent))

    joined = some.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(links, F.col("set_id") == F.col("node"), "left")
    joined = joined.select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "component").select("set_id", "component_id")
    return (
        signed.join(found, "set_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_sha256")
    )


def _verified(rows: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar sets of the same cluster, from whole sets built anew from their texts."""

    def build(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in word_sets(texts, words)], type=pa.binary())

    # Joined by identifier as well, so that only one of all copies of a text is met, and they don't share a task.
    digests = rows.select("doc_id", F.sha2("text", 256).alias("sha"), "text")
    texts = digests.join(sets, digests["doc_id"].eqNullSafe(sets["first_id"]) & (F.col("sha") == F.col("text_sha256"))).dropDuplicates(["sha", "set_id"])
    built = texts.select("cluster", "set_id", "blocks", F.arrow_udf(build, "binary")("text").alias("members"))
    placed = in_blocks(built, "cluster", "set_id", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"), F.col("blocks"))
    return placed.select("cluster", "i", "j", "set_id", "members").mapInArrow(_compare(percent), "a binary, b binary")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest identifier; all columns as they were.

    If rows share that identifier, the one whose text has the smallest digest
    stays.  Documents without words all stay, but for repeated rows.
    """
    found = near_copies(docs, id_column, text_column, words, percent)
    first = found.filter("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "doc_id", "text_sha256")).alias("f"))
    stay = first.select("f.doc_id", "f.text_sha256").union(found.filter("n_shingles = 0").select("doc_id", "text_sha256").distinct())
    return keep_rows(docs, stay, id_column, text_column)


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents by runs of four words and a similarity of 0.85."""
    return near_copies(read_table(spark, folder, "documents"), words=4, percent=85).drop("text_sha256")
