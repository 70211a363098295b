"""Large CSV files whose quoted fields hold line breaks, read by many tasks at once.

A task that starts in the middle of a file can't be sure whether it starts
inside a quoted field.  It trusts the first quote that can only open or only
close a field, puts lines together to records, and counts the quotes of its part.
The running sum of the counts says for every part whether a field is open where it
begins.  Only if a part was misled, the file is read again with what is known
then.  Records that cross from one part to the next, at most one per part, are
joined from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.session import shared_folder
from tableworks.sources.files import DISTINCT_EMPTY

LEAST_PART = 1 << 16
LARGEST_PART = 128 << 20

_PIECES = "file string, part long, place int, opens int, record string, inside boolean, quotes long"


def _starts_inside(lines: list[str], sep: str, quote: str) -> bool:
    """Whether ``lines`` seem to start inside a quoted field; quotes inside such a field are doubled."""
    s, q = re.escape(sep), re.escape(quote)
    sure = re.compile(f"(?P<opening>(?:^|{s}){q}[^{s}{q}])|[^{s}{q}]{q}(?:{s}|$)")
    count = 0
    for line in lines:
        if found := sure.search(line):
            count += line.count(quote, 0, found.start())
            return (count % 2 == 1) == (found["opening"] is not None)
        count += line.count(quote)
    return False


def _records(inside: dict[tuple[str, int], bool], sep: str, quote: str):
    """Whole records (no ``file``), and the pieces of those that begin or end in another part; headers are left out.

    Each part also gets a row with the number of its ``quotes`` and whether it
    was taken to start ``inside`` a field, which ``inside`` may know.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, lines, begun, first, began_inside, count = None, [], True, False, False, 0
        out: list[tuple] = []

        def end_part() -> None:
            """The lines left over at the end of a part go on in the next one, if any."""
            if lines:
                out.append((*here, 1, int(begun), "\n".join(lines), None, None))
            if here:
                out.append((*here, None, None, None, began_inside, count))

        for batch in batches:
            files, parts, values = batch.columns
            quotes = pc.count_substring(values, quote).to_numpy()
            codes = files.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (np.diff(parts.to_numpy()) != 0))) if len(batch) else []
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                a, b = int(a), int(b)
                texts = values.slice(a, b - a).to_pylist()
                if (part := (files[a].as_py(), parts[a].as_py())) != here:
                    end_part()
                    here, lines, first, count = part, [], part[1] == 0, 0
                    began_inside = inside[here] if here in inside else not first and _starts_inside(texts, sep, quote)
                    open_field, begun = began_inside, not began_inside
                count += int(quotes[a:b].sum())
                closed = (np.cumsum(quotes[a:b]) + open_field) % 2 == 0
                at = 0
                for stop in (np.flatnonzero(closed) + 1).tolist():
                    record = "\n".join([*lines, *texts[at:stop]])
                    if first:
                        first = False
                    elif begun:
                        out.append((None, None, None, None, record, None, None))
                    else:
                        out.append((*here, 0, 0, record, None, None))
                    lines, begun, at = [], True, stop
                lines += texts[at:]
                open_field = not closed[-1]
            columns = list(zip(*out)) or [[]] * len(_NAMES)
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, _TYPES)], names=_NAMES)
            out = []
        end_part()
        if out:
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*out), _TYPES)], names=_NAMES)

    return run


_TYPES = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.int64())
_NAMES = ["file", "part", "place", "opens", "record", "inside", "quotes"]


def read_large_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", quote: str = '"', part_bytes: int | None = None) -> DataFrame:
    """Records of CSV files with a header, bound to ``schema`` by position, each file shared by several tasks.

    Quotes inside a quoted field are doubled, and lines end with a line feed.
    Empty fields are null and quoted empty ones empty text; cells that don't
    fit their type are null.  Without ``part_bytes``, files are divided so that
    each core gets two parts.  The typed rows are kept as a table under the
    shared checkpoint folder, so the file is parsed once.
    """
    if part_bytes is None:
        size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
        part_bytes = min(LARGEST_PART, max(LEAST_PART, size // (2 * spark.sparkContext.defaultParallelism) + 1))
    # A second pass must divide the files like the first, whatever executors there are: these settings fix the size of parts.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", part_bytes)
    lines = session.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")

    def kept(inside: dict[tuple[str, int], bool]) -> DataFrame:
        target = shared_folder(spark, "csv-records")
        lines.mapInArrow(_records(inside, sep, quote), _PIECES).write.parquet(target)
        return spark.read.schema(_PIECES).parquet(target)

    found = kept({})
    before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = found.filter("quotes is not null").select("file", "part", "inside", (before % 2 == 1).alias("known")).collect()
    if any(r.inside != r.known for r in parts):
        found = kept({(r.file, r.part): r.known for r in parts})
    order = Window.partitionBy("file").orderBy("part", "place")
    joined = (
        found.filter("place is not null")
        .withColumn("number", F.sum("opens").over(order))
        .groupBy("file", "number")
        .agg(F.array_sort(F.collect_list(F.struct("part", "place", "record"))).alias("pieces"))
        .select(F.array_join("pieces.record", "\n").alias("record"))
    )
    records = found.filter("file is null").select("record").union(joined).filter("record <> ''")
    options = {"sep": sep, "quote": quote, "escape": quote, "multiLine": "true", **DISTINCT_EMPTY}
    return records.select(F.from_csv("record", schema, options).alias("r")).select("r.*")
