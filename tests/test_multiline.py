"""A file read in parts of any size gives the rows that were written, wherever the parts begin."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from tablerows import rows_of, same_rows

from tableworks.sources.multiline import read_large_csv

SCHEMA = "name string, n int, note string"


def cell(value) -> str:
    return "" if value is None else str(value) if isinstance(value, int) else '"' + value.replace('"', '""') + '"'


def written(rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/one.csv", "w", newline="") as f:
        f.write("name,n,note\n" + "".join(",".join(map(cell, r)) + "\n" for r in rows))
    return f"{folder}/one.csv"


@pytest.mark.parametrize("part", [37, 101, 1000, 1 << 20])
def test_any_parts(spark, part):
    """Made-up rows full of breaks, quotes, commas, accents, blanks, empty texts and nulls."""
    rng = random.Random(4)
    pieces = ['"', ",", "\n", "\n\n", "é", " ", "\r", "x", "long word ", '",\n"', "1,2"]

    def text() -> str | None:
        return rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randint(1, 12)))])

    rows = [(text(), rng.choice([None, rng.randint(-9, 10**6)]), text()) for _ in range(120)] + [("y\n" * 300, 1, None)]
    rows = [r for r in rows if r != (None, None, None)]
    got = read_large_csv(spark, written(rows), SCHEMA, part_bytes=part)
    assert same_rows(rows_of(got), rows)


def bytes_read(spark) -> int:
    return sum(x.getBytesRead() for x in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_file_is_read_once(spark):
    """Made-up rows of two lines each, so that about half of the parts begin inside a field."""
    rows = [(f"name {i % 7}", i % 5, 'first "line",\nsecond line, ' + "long " * 20) for i in range(20_000)]
    path = written(rows)
    before = bytes_read(spark)
    got = read_large_csv(spark, path, SCHEMA, part_bytes=700_001)
    assert os.path.getsize(path) <= bytes_read(spark) - before < 1.5 * os.path.getsize(path)
    assert same_rows(rows_of(got), rows)


def test_misleading_quotes(spark):
    """Made-up rows with parts that hold no quote at all, and with lone quotes in bare fields, which count like any other."""
    rows = [("a", 1, "plain line\n" * 400), ("b", 2, '",\n",' * 90), ("c", 3, None)]
    assert same_rows(rows_of(read_large_csv(spark, written(rows), SCHEMA, part_bytes=500)), rows)
    path = written([])
    with open(path, "a") as f:
        f.write('5" pipe,1,6" pipe\n' * 50)
    whole, parts = (rows_of(read_large_csv(spark, path, SCHEMA, part_bytes=n)) for n in (1 << 20, 100))
    assert len(whole) == 50 and same_rows(whole, parts)


def test_header_alone(spark):
    assert read_large_csv(spark, written([]), SCHEMA).collect() == []
