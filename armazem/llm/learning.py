"""Small logistic models over hashed words, fitted on a bounded sample in one task.

A model is a row of weights, one per feature and a constant at the end. Instances (the
sentences of a document, or the document itself) have log-odds; a document is positive
unless all of its instances are negative. With one instance per document this is ordinary
logistic regression. Only features that clearly tell positive documents are used, which
keeps rare words from being learned by heart and the fit small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm import flat

FEATURE_BITS = 20
#: Word beginnings of so many bytes are features beside whole words, for languages that inflect.
BEGINNINGS = (4, 5, 6, 8)
#: Bounds of the labelled sample that a model is fitted on.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 12_000, 32 << 20
#: A feature is kept if it stands in so many positive documents of the sample, and so many
#: standard deviations more than chance would have.
LEAST_DOCUMENTS, LEAST_EXCESS = 3, 4.0
STEPS, RATE = 100, 0.15
#: Prior variance of a weight.
VARIANCE = 4.0
MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def word_features(w: flat.Words) -> list[np.ndarray]:
    """Keys of all words, then of their beginnings of each size; 0 where a word is too short."""
    start = w.start.copy()
    for _ in range(3):
        start += MARKS[w.data[start]] & (start < w.end - 1)
    key, found = np.zeros(len(start), np.uint64), [w.key]
    for k in range(max(BEGINNINGS)):
        key = (key << np.uint64(8)) | w.data[np.minimum(start + k, len(w.data) - 1)]
        if k + 1 in BEGINNINGS:
            found.append(np.where(start + k < w.end, flat.mix(key + np.uint64(k)), np.uint64(0)))
    return found


def distinct_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def log_odds(weights: np.ndarray, feature: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """Log-odds of each of ``n`` sentences; the last weight is the constant."""
    return weights[-1] + np.bincount(sentence, weights[feature], minlength=n)


def telling(both: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features stand in clearly more toxic documents than chance would have."""
    feature, doc = both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS
    n = np.bincount(feature, minlength=1 << FEATURE_BITS)
    bad = np.bincount(feature, toxic[doc], minlength=1 << FEATURE_BITS)
    share = toxic.mean()
    return (bad >= LEAST_DOCUMENTS) & (bad - n * share >= LEAST_EXCESS * np.sqrt(n * share * (1 - share)))


def untrained(start: float) -> np.ndarray:
    return np.append(np.zeros(1 << FEATURE_BITS), np.log(start / (1 - start)))


def descend(weights: np.ndarray, feature: np.ndarray, sentence: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> None:
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = log_odds(weights, feature, sentence, len(owner))
        # -log(probability that the document is harmless) is a sum over its sentences.
        total = np.bincount(owner, np.logaddexp(0, odds), minlength=len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        slope = pull[owner] / (1 + np.exp(-odds)) / len(toxic)
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(weights) - 1), slope.sum())
        gradient[:-1] += weights[:-1] / (VARIANCE * len(toxic))
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """``text`` and ``label`` (boolean) of the documents to fit a model on.

    At most ``SAMPLE_DOCUMENTS`` labels are used, chosen by a hash of the id, so they can be
    sent to the documents, and about ``SAMPLE_BYTES`` bytes of whole texts. Null texts, ids
    and labels are left out.
    """
    known = labels.select(F.col(id_column).alias("id"), (F.col(label_column).cast("int") > 0).alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(sample), "id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(1.0, SAMPLE_BYTES / max(size, 1))
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < round(share * 1_000_000)).select("text", "label")
