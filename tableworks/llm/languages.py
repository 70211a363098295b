"""Languages of a text as a mixture.

Every word has a likelihood under each known language, from the language's
letter trigrams.  Expectation-maximisation finds the shares of the languages
in a document that make its words likeliest.  A document gets a further
language only if that raises the likelihood by more than a penalty that grows
with the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.quality import in_fold
from tableworks.llm.samples import labelled_texts
from tableworks.llm.words import text_slices
from tableworks.sources.files import read_table

MAX_TEXTS = 1500
UNKNOWN = "und"
PENALTY = 2.0
STEPS = 12

_BITS = 18
_MOST = 12.0  # what one word can say for one language against another, so that a rare name doesn't decide
# Bytes of letters in lower case; all else separates words.
_LETTERS = np.array([b | 32 if chr(b).isalpha() else 0 for b in range(128)] + [*range(128, 256)], dtype=np.uint32)


def _trigrams(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the trigrams around each letter byte, where each word begins among them, and each text's first word."""
    letters = _LETTERS[data]
    before = np.concatenate([[0], letters[:-1]]).astype(np.uint32)
    after = np.concatenate([letters[1:], [0]]).astype(np.uint32)
    heads = text_at[1:-1][(text_at[1:-1] > 0) & (text_at[1:-1] < len(data))]
    before[heads] = 0
    after[heads - 1] = 0
    at = np.flatnonzero(letters)
    code = (before[at] << 16 | letters[at] << 8 | after[at]) * np.uint32(2654435761) >> np.uint32(32 - _BITS)
    starts = np.flatnonzero(before[at] == 0)
    return code, starts, np.searchsorted(at[starts], text_at)


@dataclass
class LanguageModel:
    names: list[str]
    likelihoods: np.ndarray  # log-likelihood of each trigram in each language


def fit_languages(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id", max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Trigram likelihoods from about ``max_texts`` texts of each language; ``labels`` has ``key`` and ``label``."""
    texts, _ = labelled_texts(docs, labels, max_texts, id_column, text_column)
    names = sorted(texts)
    counts = np.full((1 << _BITS, len(names)), 0.1)
    for k, name in enumerate(names):
        for data, text_at in text_slices(pa.array(texts[name], type=pa.string())):
            if len(data):
                counts[:, k] += np.bincount(_trigrams(data, text_at)[0], minlength=1 << _BITS)
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixtures(words: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and the log-likelihood that they give.

    ``words`` has the relative likelihood of each word in each language, text
    after text; ``counts`` how many words each text has, at least one.
    """
    starts = np.cumsum(counts) - counts
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        weighted = words * np.repeat(shares, counts, axis=0)
        total = weighted.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weighted / total, starts) / counts[:, None]
    return shares, np.add.reduceat(np.log((words * np.repeat(shares, counts, axis=0)).sum(axis=1) + 1e-30), starts)


def language_shares(model: LanguageModel, data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Share of each language in each text of a slice; all 0 for a text without words."""
    out = np.zeros((len(text_at) - 1, len(model.names)))
    if not len(data):
        return out
    code, starts, first = _trigrams(data, text_at)
    if not len(starts):
        return out
    logs = np.add.reduceat(model.likelihoods[code], starts, axis=0)
    words = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -_MOST))
    texts = np.flatnonzero(np.diff(first))
    counts = np.diff(first)[texts]
    shares, _ = _mixtures(words, counts, np.ones((len(texts), len(model.names))))
    order = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    out[texts], best = _mixtures(words, counts, (order < 1).astype(float))
    for size in range(2, len(model.names) + 1):
        # Only texts for which the last language was worth its penalty may take one more.
        members = np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
        shares, likelihood = _mixtures(words[members], counts, (order < size).astype(float))
        better = likelihood - best > PENALTY * np.log(counts + 1)
        out[texts[better]] = shares[better]
        texts, counts, order, best = texts[better], counts[better], order[better], likelihood[better]
        if not len(texts):
            break
    return out


def document_languages(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``language``, ``score`` (its share of the words) and ``shares`` of all languages found in a text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model knows no language.  Equal shares go to the language
    that comes first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            rows = []
            for data, text_at in text_slices(texts) if model.names else ():
                for shares in language_shares(model, data, text_at):
                    k = int(np.argmax(shares))
                    known = {"language": model.names[k], "score": min(1.0, float(shares[k])), "shares": [(model.names[i], float(shares[i])) for i in np.flatnonzero(shares)]}
                    rows.append(known if shares[k] else {"language": UNKNOWN, "score": 0.0, "shares": []})
            yield pa.array(rows or [{"language": UNKNOWN, "score": 0.0, "shares": []}] * len(texts), type=kind)

    found = F.arrow_udf(find, "language string, score double, shares map<string,double>").asNondeterministic()
    # Characters beyond ASCII aren't all letters.
    return found(F.when(text.rlike(r"\p{L}"), text))


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_languages(docs, docs.filter(~held_out).select(F.col("doc_id").alias("key"), F.col("lang").alias("label")))
    found = F.col("found")
    return docs.select("doc_id", held_out.alias("held_out"), document_languages(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", found["language"].alias("lang_pred"), found["score"].alias("score"), found["shares"].alias("shares")
    )
