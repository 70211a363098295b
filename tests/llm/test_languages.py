"""Language mixtures: held-out accuracy, mixed texts, and a defined result for every row."""

import os

import pytest

from tableworks.llm.languages import document_language_job, document_languages, fit_languages

ENGLISH = "the children walked along the river and talked about what they would do when the summer came"
GERMAN = "die kinder gingen am fluss entlang und sprachen darueber was sie machen wollten wenn der sommer kommt"


@pytest.fixture
def model(spark, documents):
    labels = spark.createDataFrame([(1, "en"), (2, "de"), (3, None), (None, "fr")], "key long, label string")
    return fit_languages(documents((1, ENGLISH), (2, GERMAN), (3, "ignored"), (None, "ignored too")), labels)


def found(spark, model, docs):
    return [r.found for r in docs.select(document_languages(spark, model, docs.text).alias("found")).collect()]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_language_job(spark, folder).filter("held_out").join(docs, "doc_id").filter("lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) > 0.98 * len(rows)


def test_every_row_has_a_result(spark, folder):
    rows = document_language_job(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert rows.filter("lang_pred is null or score is null or score < 0 or score > 1 or held_out is null").isEmpty()


def test_mixed_text_names_both_languages(spark, documents, model):
    both, one = found(spark, model, documents((1, f"{ENGLISH} {ENGLISH} {GERMAN}"), (2, GERMAN)))
    assert both.language == "en" and set(both.shares) == {"en", "de"}
    assert 0.5 < both.shares["en"] < 0.8 and abs(sum(both.shares.values()) - 1) < 1e-6
    assert one.language == "de" and set(one.shares) == {"de"} and one.score == 1


def test_odd_rows(spark, documents, model):
    docs = documents((1, None), (1, ""), (2, "12 + 34 = 46!"), (3, "— … €"), (4, f"{GERMAN} " * 20_000), (4, GERMAN)).selectExpr("*", "1 as found", "'x' as language")
    results = found(spark, model, docs)
    assert [r.language for r in results] == ["und"] * 4 + ["de"] * 2
    assert [r.score for r in results[:4]] == [0] * 4
    assert found(spark, model, docs.limit(0)) == []


def test_without_labels(spark, documents):
    docs = documents((1, ENGLISH), (2, None))
    empty = fit_languages(docs, spark.createDataFrame([], "key long, label string"))
    assert [r.language for r in found(spark, empty, docs)] == ["und", "und"]
