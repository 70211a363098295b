"""Published tables hold what they should, and loading again changes nothing else."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from tablerows import duck, rows_of, same_rows

from tableworks.plans import publishing as P
from tableworks.session import shared_folder
from tableworks.sources.files import read_table


def files(path: str) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_orders(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = read_table(spark, path, "purchases")
    target = shared_folder(spark, "orders")
    table = P.publish_daily_orders(lines, target)
    assert table.columns == [*lines.columns, "order_date"]
    wanted = duck(path, P.DAILY_ORDERS_DUCKDB)
    assert same_rows(rows_of(table), wanted)
    day = sorted(r[-1] for r in wanted)[len(wanted) // 2]
    before = files(target)
    P.load_day(lines, target, day)
    P.load_day(lines, target, day)
    after = files(target)
    assert same_rows(rows_of(table.sparkSession.read.parquet(target).select(table.columns)), wanted)
    changed = {Path(f).parent.name for f, t in [*before.items(), *after.items()] if before.get(f) != after.get(f)}
    assert changed == {f"order_date={day}"}


def test_corrected_day(spark):
    """A correction replaces its day, one without rows empties it, and rows of another day are refused."""
    schema = "firstName string, lastName string, state string, quantity int, revenue int, timestamp bigint"
    lines = spark.createDataFrame([("A", "B", "CA", 1, 1, 0), ("A", "B", None, 2, 2, 86_400), ("C", "D", "", 3, 3, 86_401)], schema)
    target = shared_folder(spark, "orders")
    P.publish_daily_orders(lines, target)
    P.load_day(lines.limit(0), target, dt.date(1970, 1, 1))
    P.load_day(lines.filter("firstName = 'C'"), target, dt.date(1970, 1, 2))
    assert [(r.firstName, r.state) for r in spark.read.parquet(target).collect()] == [("C", "")]
    with pytest.raises(ValueError):
        P.replace_partition(P.with_order_date(lines), target, "order_date", dt.date(1970, 1, 2))
    assert P.publish_daily_orders(lines.limit(0), shared_folder(spark, "orders")).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_book_catalogue(spark, request, folder):
    path = request.getfixturevalue(folder)
    books, authors = read_table(spark, path, "books"), read_table(spark, path, "authors")
    target = shared_folder(spark, "books")
    for _ in range(2):
        published, quarantine = P.publish_book_catalog(books, authors, target)
        assert same_rows(rows_of(published), duck(path, P.BOOK_CATALOG_DUCKDB))
        assert same_rows(rows_of(quarantine.select(books.columns)), duck(path, P.BOOK_QUARANTINE_DUCKDB))
    ids = [r.id for r in published.select("id").union(quarantine.select("id")).collect()]
    assert sorted(ids) == sorted(r.id for r in books.select("id").distinct().collect())
    assert quarantine.filter("size(faults) = 0").isEmpty() and not quarantine.isEmpty()
