"""Toxicity of texts by boosted trees over a few dense features.

Labelled texts are split three ways by identifier.  The first part gives the
lexicon: words that toxic texts hold far more often than others.  The second
part trains the trees, so they see lexicon figures of texts that the lexicon
wasn't made from.  The third part calibrates, by isotonic regression, what the
trees predict.  All of it runs as Spark jobs; only the lexicon's
``LEXICON_WORDS`` words pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.quality import in_fold
from tableworks.llm.words import ALPHANUMERIC, byte_table, cut_long, words_of
from tableworks.session import durable
from tableworks.sources.files import read_table

MAX_LABELLED = 40_000
LEXICON_WORDS = 1000
LEAST_TEXTS = 4  # toxic texts that a word of the lexicon is in
TOXIC = 0.5
NEARBY = 5  # words between an insult and the person it is for

# Words that address the reader in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch euer ihr tú ti usted ustedes vosotros os"
).split()
# Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

FEATURES = "hits, hit share, strongest hit, strength per word, addressed hits, address rate, capitals, punctuation, exclamations, disguised hits, mixed words, length".split(", ")


def _undisguised() -> np.ndarray:
    table = byte_table(lambda b: chr(b).isalnum() or chr(b) in DISGUISES if b < 128 else True, fold_case=True)
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = table[ord(letter)]
    return table


_UNDISGUISED = _undisguised()
_BYTE = np.arange(256)
_IS_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_IS_LETTER = _IS_UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_IS_SIGN = (_BYTE > 32) & (ALPHANUMERIC == 0)
_IS_SHOUT = np.isin(_BYTE, [ord("!"), ord("?")])
_IS_DISGUISE = np.isin(_BYTE, [ord(c) for c in DISGUISES])


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(np.concatenate([w.hashes for w in words_of(pa.array([" ".join(words)]), ALPHANUMERIC)]))


_ADDRESS = _hashes(SECOND_PERSON)


def _places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each hash in ``known``, which is in order, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place, -1)


def text_features(texts: pa.Array, lexicon: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of each text, one row per text; those of texts without words are 0."""
    parts, rows = cut_long(texts, ALPHANUMERIC == 0)
    sums = {name: np.zeros(len(texts)) for name in "words hits strength addressed address upper letters signs shouts disguised mixed bytes".split()}
    peak = np.zeros(len(texts))
    at = 0
    for plain, bare in zip(words_of(parts, ALPHANUMERIC), words_of(parts, _UNDISGUISED)):
        n = len(plain.first) - 1
        row = rows[at : at + n]
        at += n

        def add(name: str, where: np.ndarray, bounds: np.ndarray, weight: np.ndarray | None = None) -> None:
            text = np.searchsorted(bounds, where, side="right") - 1
            sums[name] += np.bincount(row[text], weights=weight, minlength=len(texts))

        place = _places(plain.hashes, lexicon)
        hits = np.flatnonzero(place >= 0)
        address = np.flatnonzero(_places(plain.hashes, _ADDRESS) >= 0)
        add("words", np.arange(len(plain.hashes)), plain.first)
        add("hits", hits, plain.first)
        add("strength", hits, plain.first, strength[place[hits]])
        np.maximum.at(peak, row[np.searchsorted(plain.first, hits, side="right") - 1], strength[place[hits]])
        add("address", address, plain.first)
        apart = np.arange(len(plain.hashes)) + np.repeat(np.arange(n), np.diff(plain.first)) * 2 * NEARBY  # texts are never near each other
        close = np.searchsorted(apart[address], apart[hits] + NEARBY, side="right") > np.searchsorted(apart[address], apart[hits] - NEARBY)
        add("addressed", hits[close], plain.first)

        data = plain.data
        for name, flags in (("upper", _IS_UPPER), ("letters", _IS_LETTER), ("signs", _IS_SIGN), ("shouts", _IS_SHOUT)):
            add(name, np.flatnonzero(flags[data]), plain.text_at)
        sums["bytes"] += np.bincount(row, weights=np.diff(plain.text_at), minlength=len(texts))
        letter = _IS_LETTER[data]
        inside = np.flatnonzero(letter[:-2] & _IS_DISGUISE[data[1:-1]] & letter[2:]) + 1 if len(data) > 2 else np.empty(0, dtype=np.int64)
        add("mixed", inside, plain.text_at)
        hidden = np.flatnonzero(_places(bare.hashes, lexicon) >= 0)
        hidden = hidden[~np.isin(bare.starts[hidden], plain.starts[hits])]
        add("disguised", hidden, bare.first)
    words, size, hits = (np.maximum(sums[name], 1) for name in ("words", "bytes", "hits"))
    return np.column_stack(
        [
            *(np.log1p(sums["hits"]), sums["hits"] / words, peak, sums["strength"] / words),
            *(sums["addressed"] / hits, sums["address"] / words, sums["upper"] / np.maximum(sums["letters"], 1)),
            *(sums["signs"] / size, sums["shouts"] / size, sums["disguised"] / words, sums["mixed"] / words, np.log1p(sums["words"])),
        ]
    )


@dataclass
class ToxicityModel:
    """What scoring needs; without trees, every text scores ``share``."""

    share: float
    lexicon: np.ndarray | None = None
    strength: np.ndarray | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that hold each word, per batch."""
    for batch in batches:
        toxic = batch.column(1).to_numpy() == 1
        parts, rows = cut_long(batch.column(0), ALPHANUMERIC == 0)
        found, at = [], 0
        for words in words_of(parts, ALPHANUMERIC):
            n = len(words.first) - 1
            text = np.repeat(rows[at : at + n], np.diff(words.first))
            found.append(np.unique(np.stack([words.hashes, text.astype(np.uint64)]), axis=1))
            at += n
        if not found:
            continue
        hashes, text = np.unique(np.hstack(found), axis=1)
        known, place = np.unique(hashes, return_inverse=True)
        bad = np.bincount(place, weights=toxic[text.astype(np.int64)], minlength=len(known)).astype(np.int64)
        counts = np.bincount(place, minlength=len(known))
        yield pa.record_batch([pa.array(known.view(np.int64)), pa.array(bad), pa.array(counts - bad)], names=["word", "toxic", "other"])


def _lexicon(texts: DataFrame, toxic: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that tell toxic texts apart, in order, and how well each does."""
    counts = texts.mapInArrow(_word_counts, "word long, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) * F.lit((other + 1) / (toxic + 1)))
    best = counts.filter(F.col("toxic") >= LEAST_TEXTS).withColumn("ratio", ratio).filter("ratio > 1").select("word", (F.col("toxic") * F.col("ratio") / toxic).alias("strength"))
    rows = best.orderBy(F.col("strength").desc(), "word").limit(LEXICON_WORDS).collect()
    words = np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r["strength"] for r in rows], dtype=float)[order]


def _with_features(df: DataFrame, text_column: str, name: str, lexicon: np.ndarray, strength: np.ndarray) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((lexicon, strength))

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = text_features(texts, *shared.value)
            bounds = np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.reshape(-1)))

    return df.withColumn(name, array_to_vector(F.arrow_udf(features, "array<double>").asNondeterministic()(F.col(f"`{text_column}`"))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on about ``max_labelled`` labelled texts; ``labels`` has ``key`` and ``label``, 1 for toxic and 0 for others.

    A hash of the identifier picks them, so a fit can be repeated.  Labels
    other than 0 and 1 are left out.  Without texts of both labels in each
    part of the split, every text scores the share of toxic labels, or 0 if
    there are no labels.
    """
    labels = labels.select(F.col("key").cast("long").alias("key"), F.col("label").cast("int").alias("label")).filter("key is not null and label in (0, 1)")
    total, toxic = labels.agg(F.count("label"), F.sum("label")).first()
    if not total:
        return ToxicityModel(0.0)
    scale = 1_000_000
    draw = F.pmod(F.xxhash64("key"), F.lit(scale))
    chosen = labels.filter(draw < min(scale, scale * max_labelled // total)).groupBy("key").agg(F.max("label").alias("label"))
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(5))
    texts = (
        docs.select(F.col(f"`{id_column}`").cast("long").alias("key"), F.col(f"`{text_column}`").alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("text", "label", F.when(part < 2, "lexicon").when(part < 4, "trees").otherwise("calibration").alias("part"))
    )
    sizes = {(r["part"], r["label"]): r["count"] for r in texts.groupBy("part", "label").count().collect()}
    model = ToxicityModel(toxic / total)
    if len(sizes) < 6:
        return model
    model.lexicon, model.strength = _lexicon(texts.filter("part = 'lexicon'").select("text", "label"), sizes["lexicon", 1], sizes["lexicon", 0])
    rows = durable(_with_features(texts.filter("part <> 'lexicon'"), "text", "features", model.lexicon, model.strength).select("features", "label", "part"))
    rows = rows.coalesce(8)
    model.trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(rows.filter("part = 'trees'"))
    judged = model.trees.transform(rows.filter("part = 'calibration'")).select(vector_to_array("probability")[1].alias("raw"), F.col("label").cast("double").alias("label"))
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(judged)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each text is toxic; other columns and all rows as they were.

    Null and empty texts score what the model finds for a text without words.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(float(model.share)))
    features, raw = "__features", "__raw"
    scored = _with_features(docs, text_column, features, model.lexicon, model.strength)
    trees = model.trees.copy().setFeaturesCol(features).setPredictionCol("").setRawPredictionCol("").setProbabilityCol(raw)
    single = trees.transform(scored).withColumn(raw, vector_to_array(raw)[1])
    return model.calibration.copy().setFeaturesCol(raw).setPredictionCol(name).transform(single.drop(features)).drop(raw)


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted to the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    scored = with_toxicity(docs, fit_toxicity(docs, labels), name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
