"""Exact copies by sorting on content.

Sampled splitters range-partition the rows by the beginning of the text, its
hash and the identifier; each partition is sorted (spilling to disk as needed),
so equal texts lie side by side.  One pass over the sorted rows compares each
whole text with its neighbour.  A text with so many copies that it spans
several partitions is cut into runs; only the first and last run of each
partition can be such a part, so a table of at most two rows per partition
joins them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import durable
from tableworks.sources.files import read_table

_RUNS = "id long, keep_id long, group_size long, kept boolean, text_sha256 string, edge boolean"
_RUN_TYPES = pa.schema(
    [("id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("kept", pa.bool_()), ("text_sha256", pa.string()), ("edge", pa.bool_())]
)


def _run_rows(ids: list[pa.Array], sizes: list[int], digests: list[str], edges: list[bool]) -> pa.RecordBatch:
    """Rows of whole runs of equal texts; the first identifier of each run is the one to keep."""
    every = pa.concat_arrays(ids)
    lengths = np.array(sizes)
    starts = np.cumsum(lengths) - lengths
    kept = np.zeros(len(every), dtype=bool)
    kept[starts] = True
    run = np.repeat(np.arange(len(lengths)), lengths)
    return pa.RecordBatch.from_arrays(
        [every, every.take(pa.array(starts[run])), pa.array(lengths[run]), pa.array(kept), pa.array(digests).take(pa.array(run)), pa.array(np.array(edges)[run])],
        schema=_RUN_TYPES,
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of a sorted partition; memory holds one batch and the identifiers of one run."""
    last, size, ids, sizes, digests, edges = None, 0, [], [], [], []
    for batch in batches:
        own, texts = batch.column(0), batch.column(1)
        n = len(texts)
        if not n:
            continue
        new = np.ones(n, dtype=bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = pc.invert(pc.equal(texts[1:], texts[:-1])).to_numpy(zero_copy_only=False)
        last = texts[n - 1].as_py()
        starts = np.flatnonzero(new)
        if not len(starts):
            ids.append(own)
            size += n
            continue
        # The open run ends here, and all others but the last are whole.
        if digests:
            ids.append(own[: starts[0]])
            sizes.append(size + int(starts[0]))
        sizes += np.diff(starts).tolist()
        digests += [hashlib.sha256(texts[int(i)].as_buffer()).hexdigest() for i in starts]
        edges += [not edges, *[False] * (len(starts) - 1)]
        ids.append(own[starts[0] : starts[-1]])
        if sizes:
            yield _run_rows(ids, sizes, digests[:-1], edges[:-1])
        ids, sizes, digests, edges, size = [own[starts[-1] :]], [], digests[-1:], edges[-1:], n - int(starts[-1])
    if digests:
        yield _run_rows(ids, [size], digests, [True])


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when all their bytes are, after ``normalise``; a null text
    counts as empty.  Of equal texts the row with the ``smallest`` or
    ``largest`` identifier is kept; a null identifier is kept only if the
    group has no other.  Of rows repeated whole, exactly one is kept.  An
    empty table gives no rows, and other columns of ``docs`` play no part.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    text = F.coalesce(normalise(F.col(f"`{text_column}`")), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), text.alias("text"))
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    content = [F.substring("text", 1, 16), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*content, order).sortWithinPartitions(*content, "text", order)
    runs = durable(ordered.mapInArrow(_runs, _RUNS))
    best = F.min("keep_id") if keep == "smallest" else F.max("keep_id")
    joined = (
        runs.filter("edge and kept")
        .groupBy("text_sha256")
        .agg(best.alias("whole_keep"), F.sum("group_size").alias("whole_size"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1")
    )
    keep_id = F.when(F.col("parts").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep"))
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        F.col("id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Which row stays is as in ``exact_copies``.
    """
    stay = exact_copies(docs, id_column, text_column, keep).filter("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, stay, id_column, text_column)


def keep_rows(docs: DataFrame, stay: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows of ``docs`` whose identifier and text digest stand in ``stay`` (``doc_id``, ``text_sha256``), each pair once."""
    own_id, own_sha = "__own_id", "__own_sha"
    keyed = docs.withColumns(
        {
            own_id: F.col(f"`{id_column}`").cast("long"),
            own_sha: F.sha2(F.coalesce(F.col(f"`{text_column}`"), F.lit("")), 256),
        }
    )
    found = keyed.join(stay, F.col(own_id).eqNullSafe(stay["doc_id"]) & (F.col(own_sha) == stay["text_sha256"]), "left_semi")
    return found.dropDuplicates([own_id, own_sha]).drop(own_id, own_sha)


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of all documents, keeping the largest identifier of each text."""
    return exact_copies(read_table(spark, folder, "documents"), keep="largest")
