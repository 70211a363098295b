"""The corpus pipeline: every stage's decision takes effect, and clean documents reach the end."""

import corpus_pipeline


def test_all_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    every = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept < every and len(kept) > 0.4 * len(every)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()


def test_stages_keep_columns(spark, documents, folder):
    docs = documents((1, "a fine text"), (1, "a fine text"), (None, None), (3, ""), (4, "another")).selectExpr("*", "1 as size", "2 as found", "3 as score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.schema == docs.schema
        kept.collect()
        assert stage(spark, docs.limit(0), folder).count() == 0
