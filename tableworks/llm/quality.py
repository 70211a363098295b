"""Text quality by compression.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text that resembles the good ones compresses better with their
dictionary.  The difference of the two sizes, normalised by size, together
with how far the text compresses at all, is calibrated to a probability by
logistic regression on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.samples import labelled_texts
from tableworks.sources.files import read_table

MAX_TEXTS = 3000
DICTIONARY_BYTES = 1 << 20
LEVEL = 3
KEEP_SCORE = 0.3


@dataclass
class QualityModel:
    """What scoring needs: two dictionaries and the calibration; ``share`` of good texts where there is no more to go by."""

    share: float
    dictionaries: dict[int, bytes] = field(default_factory=dict)
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None


class Sizes:
    """Compressed sizes of a text as numbers between about -1 and 1."""

    def __init__(self, dictionaries: dict[int, bytes]):
        options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**options)
        self.trained = {}
        for label, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.trained[label] = zstandard.ZstdCompressor(dict_data=known, **options)

    def __call__(self, text: str) -> list[float]:
        data = text.encode()
        bad, good, plain = (len(c.compress(data)) for c in (self.trained[0], self.trained[1], self.plain))
        room = len(data) + 20
        return [(bad - good) / (bad + good), (bad - good) / room, plain / room, good / room, np.log1p(len(data)) / 10]


def _terms(sizes: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Sizes in standard units, at most 6 from the centre, with their products."""
    x = np.clip((sizes - centre) / spread, -6, 6)
    products = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *products])


def _probability(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Row by row: the last digits of a matrix product depend on a row's place in its batch.
    return 1 / (1 + np.exp(-np.clip((terms * weights).sum(axis=1), -30, 30)))


def _logistic(terms: np.ndarray, good: np.ndarray, counts: np.ndarray, damping: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; ``counts`` says how many texts each row stands for."""
    counts = counts / counts.sum()
    weights = np.zeros(terms.shape[1])
    for _ in range(25):
        p = _probability(terms, weights)
        slope = terms.T @ (counts * (p - good)) + damping * weights
        bend = (terms * (counts * p * (1 - p))[:, None]).T @ terms + damping * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id", max_texts: int = MAX_TEXTS) -> QualityModel:
    """Fit on about ``max_texts`` texts of each label; ``labels`` has ``key`` and ``label``, 1 for good and 0 for bad.

    Whole texts fill each dictionary until it holds ``DICTIONARY_BYTES`` or
    half of its sample; all others calibrate.  Without
    texts of both labels, every text scores the share of good labels, or one
    half if there are no labels.
    """
    texts, counts = labelled_texts(docs, labels.filter("label in (0, 1)"), max_texts, id_column, text_column)
    good, total = counts.get(1, 0), sum(counts.values())
    model = QualityModel(share=good / total if total else 0.5)
    if min(len(texts.get(q, [])) for q in (0, 1)) < 2:
        return model
    rest = {}
    for q in (0, 1):
        ends = np.cumsum([len(t.encode()) + 1 for t in texts[q]])
        used = min(len(texts[q]) // 2, int(np.searchsorted(ends, DICTIONARY_BYTES)) + 1)
        model.dictionaries[q] = "\n".join(texts[q][:used]).encode().ljust(8)
        rest[q] = texts[q][used:]
    sizes_of = Sizes(model.dictionaries)
    sizes = np.array([sizes_of(t) for q in (0, 1) for t in rest[q]])
    is_good = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    stands_for = np.where(is_good == 1, good / len(rest[1]), (total - good) / len(rest[0]))
    model.centre, model.spread = sizes.mean(axis=0), sizes.std(axis=0) + 1e-6
    model.weights = _logistic(_terms(sizes, model.centre, model.spread), is_good, stands_for)
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a text is good; an empty or null text scores as the model finds for no content."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        sizes_of = Sizes(model.dictionaries) if model.weights is not None else None
        for texts in batches:
            if sizes_of is None or not len(texts):
                yield pa.array(np.full(len(texts), model.share))
                continue
            sizes = np.array([sizes_of(t.as_py() or "") for t in texts])
            yield pa.array(_probability(_terms(sizes, model.centre, model.spread), model.weights))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", least: float = KEEP_SCORE) -> DataFrame:
    """Rows of ``docs`` that score ``least`` or more, with all columns as they were."""
    score = "__score"
    return docs.withColumn(score, quality_score(docs.sparkSession, model, F.col(f"`{text_column}`"))).filter(F.col(score) >= least).drop(score)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of an identifier's text leaves ``fold`` when divided by ``folds``; false for null."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def labelled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels as ``key`` and ``label``, without the fifth that is held out to test the model."""
    labels = read_table(spark, folder, "labels")
    return labels.filter(~in_fold(F.col("doc_id"), 5, 0)).select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted to the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, labelled_quality(spark, folder))
    return docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
