"""Toxicity scores: accuracy on held-out labels, features against plain counting, and a defined score for every row."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tableworks.llm import toxicity
from tableworks.llm.toxicity import FEATURES, document_toxicity_job, fit_toxicity, text_features, with_toxicity


def test_held_out_accuracy(spark):
    """Most texts labelled toxic are found, and others are left alone.

    About a sixth of the toxic labels are on texts without any insult, so no text model finds all of them.
    """
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity_job(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) > 0.8 * len(toxic)
    assert sum(clean) < 0.01 * len(clean)


def test_every_row_is_scored(spark, folder):
    scored = document_toxicity_job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scored.filter("score is null or score < 0 or score > 1 or predicted != int(score >= 0.5) or held_out is null").isEmpty()


@pytest.fixture(scope="module")
def model(spark):
    """Fitted to texts made up for this test."""
    rows = [(i, f"the river number {i} rises in the hills. " + ("You are a fool and a dolt!" if i % 3 == 0 else "It is long and wide.")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return fit_toxicity(docs, docs.selectExpr("doc_id as key", "int(doc_id % 3 = 0) as label"))


def test_odd_rows(spark, documents, model):
    rows = [(1, "what a fool you are"), (1, "what a fool you are"), (2, "a long river"), (3, None), (4, ""), (None, "wide " * 500_000), (5, "?!"), (6, "you FOOL, you DOLT")]
    docs = documents(*rows).selectExpr("*", "'x' as features", "0 as prediction", "1 as probability", "2 as label")
    scored = with_toxicity(docs, model)
    assert scored.drop("toxicity").schema == docs.schema
    found = scored.collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity <= 1 for r in found)
    p = [r.toxicity for r in found]
    assert p[0] == p[1] > 0.5 > p[2] and p[7] > 0.5 and p[3] == p[4]
    assert with_toxicity(docs.limit(0), model).count() == 0


def test_without_both_labels(spark, documents):
    docs = documents((1, "one"), (2, None))
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (1, None)], "key long, label int")
    assert [r.toxicity for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [1, 1]
    assert [r.toxicity for r in with_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()] == [0, 0]


def test_features():
    """Each figure as counted by hand; disguised words and long texts count in full."""
    lexicon = toxicity._hashes(["fool", "dolt"])
    texts = ["You FOOL, go!", "a f00l or d0lt", "", None, "fool a b c d e f you"]
    rows = [dict(zip(FEATURES, r)) for r in text_features(pa.array(texts), lexicon, np.array([1.0, 1.0]))]
    assert rows[0]["hit share"] == 1 / 3 and rows[0]["addressed hits"] == 1 and rows[0]["strongest hit"] == 1
    assert rows[0]["capitals"] == 5 / 9 and rows[0]["punctuation"] == 2 / 13 and rows[0]["exclamations"] == 1 / 13
    assert rows[1]["hits"] == 0 and rows[1]["disguised hits"] == 2 / 4
    assert not any(rows[2].values()) and rows[2] == rows[3]
    assert rows[4]["hit share"] == 1 / 8 and rows[4]["addressed hits"] == 0
    long = pa.array(["You fool, go! " * 200_000])
    whole = dict(zip(FEATURES, text_features(long, lexicon, np.array([1.0, 1.0]))[0]))
    assert whole["hit share"] == 1 / 3 and whole["addressed hits"] == 1
