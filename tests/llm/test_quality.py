"""Quality scores: accuracy on held-out labels, and a defined score for every row."""

import os

from tableworks.llm.quality import document_quality_job, fit_quality, keep_good, quality_score


def test_held_out_accuracy(spark):
    """Labels that the model hasn't seen are met, and good documents are kept."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality_job(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)
    good = [r.predicted for r in rows if r.quality == 1]
    assert sum(good) > 0.98 * len(good)


def test_every_row_is_scored(spark, folder):
    scored = document_quality_job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scored.filter("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3) or held_out is null").isEmpty()


def test_odd_rows(spark, documents):
    good = [(i, f"the river rises in the hills and crosses plain number {i} before it meets the sea") for i in range(40)]
    bad = [(i, f"BUY buy now!!! cheap $$$ click {i} win win win") for i in range(40, 80)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(None, 1), (3, None)], "key long, label int")
    model = fit_quality(documents(*good, *bad), labels)
    docs = documents((1, good[0][1]), (1, good[0][1]), (2, bad[0][1]), (3, None), (4, ""), (None, "a" * 3_000_000)).selectExpr("*", "'x' as score", "0 as key", "1 as label")
    scores = docs.select("doc_id", quality_score(spark, model, docs.text).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in scores)
    assert scores[0].p == scores[1].p > 0.5 > scores[2].p
    assert scores[3].p == scores[4].p
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema
    assert {r.score for r in kept.collect()} == {"x"}
    assert keep_good(docs.limit(0), model).count() == 0


def test_without_both_labels(spark, documents):
    """With nothing to compare, all texts score the share of good labels, or one half without labels."""
    docs = documents((1, "one"), (2, None))
    only_good = spark.createDataFrame([(1, 1), (2, 1)], "key long, label int")
    assert fit_quality(docs, only_good).share == 1
    model = fit_quality(docs, only_good.limit(0))
    assert [r.p for r in docs.select(quality_score(spark, model, docs.text).alias("p")).collect()] == [0.5, 0.5]
