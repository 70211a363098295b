"""Readers round-trip small tables built here, odd rows included, through scratch folders."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tableworks.sources import files as S

ROWS = [
    (1, "Ann", "plain", 2.5, dt.date(2020, 1, 31)),
    (2, "Bé ", " lead and trail ", None, None),
    (3, None, 'quote " and, comma', -1.0, dt.date(4, 7, 1)),
    (4, "", "semi;colon * star", 0.0, dt.date(1999, 12, 31)),
]
SCHEMA = "id long, name string, note string, x double, d date"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_parquet_orc_avro(spark, table, scratch):
    table.write.parquet(f"{scratch}/p")
    table.write.orc(f"{scratch}/o")
    S.write_avro(table, f"{scratch}/a")
    for got in (S.read_parquet(spark, f"{scratch}/p"), S.read_orc(spark, f"{scratch}/o"), S.read_avro(spark, f"{scratch}/a")):
        assert got.dtypes == table.dtypes and same(got, table)


def test_csv_text_and_inferred(spark, table, scratch):
    out = f"{scratch}/c"
    table.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    text = S.read_csv(spark, out)
    assert all(t == "string" for _, t in text.dtypes)
    assert sorted(r.name for r in text.collect() if r.name is not None) == ["", "Ann", "Bé "]
    inferred = S.read_csv_inferred(spark, out)
    assert dict(inferred.dtypes)["id"] == "int" and dict(inferred.dtypes)["x"] == "double"


def test_csv_positional_schema(spark, table, scratch):
    out = f"{scratch}/c"
    table.write.option("header", True).option("escape", '"').csv(out)
    got = S.read_csv_typed(spark, out, "key long, who string")
    assert got.columns == ["key", "who"] and got.count() == 4


def test_csv_dialect(spark, table, scratch):
    out = f"{scratch}/d"
    dialect = table.withColumn("note", F.concat(F.col("note"), F.lit("\nsecond line")))
    (dialect.write.option("header", True).option("sep", ";").option("quote", "*").option("escape", "*")
     .option("emptyValue", "**").option("dateFormat", "MM/dd/yyyy").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    got = S.read_csv_dialect(spark, out, "id long, who string, text string, x double, d date")
    assert same(got, dialect.toDF("id", "who", "text", "x", "d"))


def test_csv_null_token(spark, scratch):
    out = f"{scratch}/n"
    spark.createDataFrame([(1, "1,5"), (None, None)], "a int, b string").write.option("header", True).option("escape", '"').option(
        "sep", ";").option("nullValue", "null").csv(out)
    got = S.read_csv_nulls(spark, out)
    assert got.dtypes == [("a", "int"), ("b", "string")] and sorted(map(tuple, got.collect()), key=str) == [(1, "1,5"), (None, None)]


def test_cp1252(spark, scratch):
    # Made-up names with letters from the Windows-1252 block that ISO-8859-1 lacks.
    names = ["Café €uro", "Œuvre “quoted”", "plain"]
    path = f"{scratch}/w.csv"
    with open(path, "wb") as fh:
        fh.write(("name,n\n" + "".join(f'"{n}",{i}\n' for i, n in enumerate(names))).encode("cp1252"))
    got = S.read_csv_encoded(spark, path, "windows-1252", infer=True)
    assert sorted(r.name for r in got.collect()) == sorted(names)
    assert dict(got.dtypes)["n"] == "int"


def test_globs(spark, table, scratch):
    table.filter("id <= 2").write.option("header", True).option("escape", '"').csv(f"{scratch}/g/2006")
    table.filter("id > 2").write.option("header", True).option("escape", '"').csv(f"{scratch}/g/2015")
    got = S.read_csv_globs(spark, [f"{scratch}/g/2006/*.csv", f"{scratch}/g/2015/*.csv"], SCHEMA, date_format="yyyy-MM-dd")
    assert got.count() == 4


def test_json_xml_text(spark, table, scratch):
    table.write.json(f"{scratch}/j")
    assert same(S.read_json_lines(spark, f"{scratch}/j", SCHEMA), table)
    nested = S.read_json_lines(spark, f"{scratch}/j")
    assert set(nested.columns) == {"id", "name", "note", "x", "d"}
    with open(f"{scratch}/array.json", "w") as fh:
        fh.write('[{"a": 1, "b": {"c": "x"}},\n {"a": 2, "b": {"c": "y"}}]')
    multi = S.read_json_multiline(spark, f"{scratch}/array.json")
    assert sorted(r.b.c for r in multi.collect()) == ["x", "y"]
    table.write.format("xml").option("rowTag", "row").save(f"{scratch}/x")
    xml = S.read_xml(spark, f"{scratch}/x", "row", "id long, name string, note string, x double")
    assert xml.count() == 4 and sorted(r.id for r in xml.collect()) == [1, 2, 3, 4]
    table.select("note").write.text(f"{scratch}/t")
    assert sorted(r.value for r in S.read_text(spark, f"{scratch}/t").collect()) == sorted(r[2] for r in ROWS)


def test_purchases_csv_widens_timestamp(spark, scratch):
    from tableworks.plans.purchases import read_purchases_csv

    rows = spark.createDataFrame([("A", "B", "CA", 1, 2, 1_600_000_000)],
                                 "firstName string, lastName string, state string, quantity int, revenue int, timestamp long")
    rows.write.option("header", True).option("escape", '"').csv(f"{scratch}/p")
    got = read_purchases_csv(spark, f"{scratch}/p")
    assert got.dtypes == rows.dtypes and same(got, rows)


def test_quotes_inside_quoted_fields(spark, tmp_path):
    """A field in quotes may hold separators, and quotes written twice."""
    (tmp_path / "q.csv").write_text('i,n,m\n1,"say ""hi"", ok",7\n')
    for df in (S.read_csv(spark, str(tmp_path)), S.read_csv_inferred(spark, str(tmp_path)), S.read_csv_typed(spark, str(tmp_path), "i string, n string, m string")):
        assert [tuple(map(str, r)) for r in df.collect()] == [("1", 'say "hi", ok', "7")]


def test_xml_keeps_blanks(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<rows><row><t> lead </t></row></rows>")
    assert S.read_xml(spark, str(tmp_path), schema="t string").first().t == " lead "
