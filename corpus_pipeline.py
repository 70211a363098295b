"""Prepare a corpus for training: keep good text, drop copies and benchmark passages, pack what is left.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  All stages but the last return
documents with their columns as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tableworks.llm.benchmarks import drop_contaminated
from tableworks.llm.copies import drop_copies
from tableworks.llm.jaccard import drop_near_copies
from tableworks.llm.packing import pack_documents
from tableworks.llm.quality import fit_quality, keep_good, labelled_quality
from tableworks.session import shared_folder
from tableworks.sources.files import read_table


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return keep_good(docs, fit_quality(docs, labelled_quality(spark, folder)))


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def dissimilar_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: where each token of each document goes."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_text),
    ("exact copies", distinct_text),
    ("near copies", dissimilar_text),
    ("benchmark passages", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to shared storage before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
