"""Pseudonyms keep their format, are one to one, and link equal values.  All personal data here is made up for the test."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tableworks.llm.pseudonyms import KEY_SETTING, permute_characters, permute_number, pseudonymous_documents_job, with_pseudonyms


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def texts(spark, *values, key="k"):
    docs = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "doc_id long, text string").selectExpr("*", "1 as found")
    return [(r.text, r.n) for r in with_pseudonyms(docs, key, count_column="n").orderBy("doc_id").collect()]


def test_formats(spark):
    values = ["jane.doe@mail.example.com", "+1 (415) 555-0123", "192.168.7.42", "1987-02-28", "4111 1111 1111 1111", "4111111111111111"]
    found = texts(spark, *[f"see {v}, and {v}." for v in values])
    for value, (text, n) in zip(values, found):
        new = re.fullmatch(r"see (.*), and \1\.", text)[1]
        shape = lambda t: re.sub("[a-z]", "a", re.sub("[0-9]", "9", t))
        assert n == 2 and new != value
        assert shape(new) == shape(value) or value.count(".") == 3
    new = [re.fullmatch(r"see (.*), and .*", t)[1] for t, _ in found]
    assert new[0].endswith("@mail.example.com") and new[1].startswith("+1 (")
    assert all(int(p) < 256 for p in new[2].split(".")) and datetime.date.fromisoformat(new[3])
    assert luhn(new[4]) and luhn(new[5])
    assert texts(spark, values[0], key="other")[0][0] != new[0]


def test_dates_of_all_years(spark):
    values = ["0000-01-01", "0001-01-01", "1899-12-31", "1924-12-31", "1925-01-01", "2024-12-31", "2025-01-01", "2400-02-29", "9999-12-31"]
    found = texts(spark, *values)
    assert all(n == 1 and t != v and int(t[:4]) // 400 == int(v[:4]) // 400 for v, (t, n) in zip(values, found))
    span = spark.range(146097).selectExpr("id as doc_id", "cast(date_add(date'2000-01-01', cast(id as int)) as string) as text")
    moved = with_pseudonyms(span, "k").agg(F.countDistinct("text"), F.min("text"), F.max("text")).first()
    assert moved == (146097, "2000-01-01", "2399-12-31")


def test_spellings_stay_linked(spark):
    groups = [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "GB82-WEST-1234-5698-7654-32"],
        ["+49301234567", "+49 30 1234567", "+49 (30) 123-45-67"],
        ["030 1234567", "030/1234567", "(030) 123 45 67"],
    ]
    for group in groups:
        found = [t for t, n in texts(spark, *group) if n == 1]
        assert len(found) == len(group) and len({re.sub(r"\W", "", t) for t in found}) == 1
        assert all(re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) and a != b for a, b in zip(found, group))
    codes = ["+49301234567", "+15550100200", "+3581234567", "+442079460958"]
    assert [t[: len(c)] for (t, _), c in zip(texts(spark, *codes), ["+49", "+1", "+358", "+44"])] == ["+49", "+1", "+358", "+44"]


def test_ways_to_write_a_date(spark):
    ways = {"1987-02-28": "%Y-%m-%d", "28.02.1987": "%d.%m.%Y", "02/28/1987": "%m/%d/%Y", "28/02/1987": "%d/%m/%Y", "1987/02/28": "%Y/%m/%d", "28 February 1987": "%d %B %Y", "February 28, 1987": "%B %d, %Y", "2/28/1987": "%m/%d/%Y", "28.2.1987": "%d.%m.%Y"}
    found = texts(spark, *[f"on {way}." for way in ways])
    assert {n for _, n in found} == {1}
    assert len({datetime.datetime.strptime(t[3:-1], form) for (t, _), form in zip(found, ways.values())}) == 1
    assert "1987-02-28" not in found[0][0]
    wrong = ["31.02.1987", "13/13/1987", "31 February 1987"]
    assert texts(spark, *wrong) == [(w, 0) for w in wrong]


def test_needs_a_key(spark, folder):
    with pytest.raises(ValueError, match="secret key"):
        pseudonymous_documents_job(spark, folder)


def test_security_numbers(spark):
    values = ["001-01-0001", "665-99-9999", "667-01-0001", "899-99-9999", "123-45-6789"]
    found = [t for t, _ in texts(spark, *values)]
    assert len(set(found)) == 5 and not set(found) & set(values)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", t) for t in found)
    invalid = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-3456", "123-45-0000", "123-45-6789-1"]
    assert texts(spark, *invalid) == [(v, 0) for v in invalid]


def test_credentials(spark):
    found = texts(spark, 'token = "0f3bc9a81d7e4402"', "API_KEY: '0f3bc9a81d7e4402' and more", 'password="p@ss+Word"', 'secret="4111111111111112"', 'title = "0f3bc9a81d7e4402"', 'token = "short"')
    assert [n for _, n in found] == [1, 1, 1, 1, 0, 0]
    new = re.fullmatch(r'token = "([0-9a-f]{16})"', found[0][0])[1]
    assert new != "0f3bc9a81d7e4402" and found[1][0] == f"API_KEY: '{new}' and more"
    assert re.fullmatch(r'password="[a-z]@[a-z]{2}\+[A-Z][a-z]{3}"', found[2][0]) and "p@ss" not in found[2][0]
    assert re.fullmatch(r'secret="[0-9]{16}"', found[3][0]) and "4111111111111112" not in found[3][0]


def test_credentials_of_any_form(spark):
    long = "eyJhbGciOi.J9" * 100
    values = [f'token = "{long}"', "api_key      =      'abcd1234efgh'", "DB_PASSWORD=correcthorse\nnext", "secret: hunter2hunter2 and", "?token=abcd1234efgh&page=2", 'password="it\'s-2024-now"']
    values += ['{\\"token\\":\\"abcd1234efgh\\",\\"page\\":2}', 'secret="abcd1234\\"efgh" x', "SECRET_KEY = 'abcd1234efgh'"]
    found = texts(spark, *values)
    assert [n for _, n in found] == [1] * len(values)
    parts = [long, "abcd1234efgh", "correcthorse", "hunter2hunter2", "abcd1234efgh", "it's-2024-now", "abcd1234efgh", 'abcd1234\\"efgh', "abcd1234efgh"]
    for value, part, (text, _) in zip(values, parts, found):
        before, after = value.split(part)
        assert text.startswith(before) and text.endswith(after) and len(text) == len(value) and part not in text
    code = ["token = getToken12345(x)", "The secret: everything changed", "password = new_password", "token: 'a b c d e f g h'", "password=$DB_PASSWORD_2", "token='ab', name='abcdefgh'"]
    assert texts(spark, *code) == [(v, 0) for v in code]


def test_very_long_credentials(spark):
    values = [f'token = "{"aB3" * 70_000}"', f"token={'aB3' * 70_000}"]
    for value, (text, n) in zip(values, texts(spark, *values)):
        assert n == 1 and len(text) == len(value) and "aB3aB3" not in text


def test_account_numbers(spark):
    values = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947", "BE68 5390 0754 7034"]
    for value, (text, n) in zip(values, texts(spark, *[f"to {v} EUR" for v in values])):
        new = re.fullmatch("to (.*) EUR", text)[1]
        plain = new.replace(" ", "")
        assert n == 1 and new != value and new[:2] == value[:2] and re.sub("[0-9]", "9", new[4:]).count("9") == re.sub("[0-9]", "9", value[4:]).count("9")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    wrong = "GB83 WEST 1234 5698 7654 32"
    assert texts(spark, wrong) == [(wrong, 0)]


def test_phone_numbers_without_country_code(spark):
    values = ["(415) 555-0123", "415.555.0123", "1-415-555-0123", "030 1234567", "(020) 7946 0958", "06 12 34 56 78", "01712345678", "0049 30 1234567"]
    found = texts(spark, *[f"call {v}." for v in values])
    for value, (text, n) in zip(values, found):
        assert n == 1 and value not in text and re.sub("[0-9]", "9", text) == re.sub("[0-9]", "9", f"call {value}.")
    digits = [re.sub("[^0-9]", "", t) for t, _ in found[:3]]
    assert digits[0] == digits[1] == digits[2][1:]
    others = ["31.02.2024 12:30", "02139-4307", "ISBN 0306406152", "0.123456789", "1 234 567 890"]
    assert texts(spark, *others) == [(v, 0) for v in others]


def test_invalid_values_and_odd_rows_stay(spark):
    values = ["4111111111111112", "300.1.1.1", "2021-02-30", "v1.2.3.4.5", "", None, "no digits", "12", "x" * 200_000 + " 7", "a@b"]
    assert texts(spark, *values) == [(v, 0 if v is not None else n) for v, (_, n) in zip(values, texts(spark, *values))]
    assert with_pseudonyms(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0


def test_one_to_one(spark):
    numbers = spark.range(75 * 487).select(permute_number(F.col("id"), 75, 487, "k").alias("n"))
    assert numbers.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first() == (36525, 0, 36524)
    codes = spark.range(10000).select(permute_characters(F.lpad(F.col("id").cast("string"), 4, "0"), "k").alias("n"))
    assert codes.filter("n rlike '^[0-9]{4}$'").distinct().count() == 10000


def test_all_documents(spark, folder):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    spark.conf.set(KEY_SETTING, "made up for this test")
    rows = pseudonymous_documents_job(spark, folder).collect()
    spark.conf.unset(KEY_SETTING)
    assert {r.doc_id for r in rows} == set(before) and any(r.n_replaced for r in rows)
    mails = re.compile(r"[a-z]+\.[0-9]+@mail[0-9]\.example\.com")
    old, new = ({m for t in side if t for m in mails.findall(t)} for side in (before.values(), [r.text for r in rows]))
    assert len(old) == len(new) and len(old & new) < 3
