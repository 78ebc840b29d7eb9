"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say that a document is toxic, not where. So a document is read as a bag of
sentences (multiple-instance learning): each sentence has a probability of its own, from
a logistic model over its hashed words, and the document is toxic unless every sentence is
harmless (noisy-or). Fitting the document labels through that formula moves the blame to
the sentences that tell toxic documents from others, and these can then be shown.

The model is fitted in one task on a bounded sample of labelled documents; the driver only
passes on its weights. Scoring reads every text once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm import flat
from armazem.llm.learning import FEATURE_BITS, descend, distinct_values, labelled_sample, log_odds, telling, untrained, word_features

#: Probability that a sentence without any known word makes its document toxic.
START = 1e-3
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def _sentences(w: flat.Words) -> np.ndarray:
    """For each word, the number of its sentence within the slice.

    A sentence ends at a line break, at the end of a text, and at ``.``, ``!`` or ``?``
    before white space.
    """
    if not len(w.key):
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(w.data == 10)])
    new = np.zeros(len(w.key), bool)
    new[1:] = _ENDS[w.data[w.end[:-1] - 1]] | (lines[w.start[1:]] > lines[w.end[:-1]])
    new[w.first[:-1][w.first[:-1] < len(w.key)]] = True
    return np.cumsum(new) - 1


def _read(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features (of those ``wanted``) and the sentence of each, every one once a sentence; the text and the first word of each sentence."""
    w = flat.words(pc.utf8_lower(texts), bare=True)
    sentence = _sentences(w)
    found = [np.zeros(0, np.int64)]
    for key in word_features(w) if len(w.key) else ():
        feature = (key >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        kept = key > 0 if wanted is None else wanted[feature] & (key > 0)
        found.append((sentence[kept] << FEATURE_BITS) | feature[kept])
    both = distinct_values(np.concatenate(found))
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    row = np.repeat(np.arange(len(texts)), np.diff(w.first))
    return both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS, row[first], first


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights that maximise the likelihood of the document labels, by Adam over the whole sample."""
    found: list[list[np.ndarray]] = [[], [], [], []]
    docs = sentences = 0
    for piece in flat.slices(batches, "text"):
        feature, sentence, owner, _ = _read(piece["text"])
        for kept, new in zip(found, (feature, sentence + sentences, owner + docs, piece["label"].to_numpy(zero_copy_only=False))):
            kept.append(new)
        docs, sentences = docs + len(piece), sentences + len(owner)
    weights = untrained(START)
    if docs:
        feature, sentence, owner, toxic = map(np.concatenate, found)
        toxic = toxic.astype(bool)
        known = telling(distinct_values((owner[sentence] << FEATURE_BITS) | feature), toxic)
        feature, sentence = feature[known[feature]], sentence[known[feature]]
        descend(weights, feature, sentence, owner, toxic)
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> bytes:
    """Weights of the sentence model, from documents that ``labels`` marks as 1 (toxic) or 0.

    They are sampled as :func:`~armazem.llm.learning.labelled_sample` says. Without labelled
    documents, every sentence gets the same small probability.
    """
    chosen = labelled_sample(docs, labels, id_column, text_column, label_column)
    fitted = chosen.repartition(1).mapInArrow(_fit, "weights binary").first()
    return bytes(fitted[0]) if fitted else untrained(START).astype(np.float32).tobytes()


def _score(model: bytes, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(model, np.float32).astype(float)
        kind = pa.struct([("sentence", pa.int32()), ("probability", pa.float64()), ("text", pa.string())])
        for piece in flat.slices(batches, "text"):
            feature, sentence, owner, first = _read(piece["text"], weights[:-1] != 0)
            odds = log_odds(weights, feature, sentence, len(owner))
            score = -np.expm1(-np.bincount(owner, np.logaddexp(0, odds), minlength=len(piece)))
            probability = 1 / (1 + np.exp(-odds))
            blamed: list[list[dict]] = [[] for _ in range(len(piece))]
            to_blame = np.flatnonzero(probability >= least)
            if len(to_blame):
                w = flat.words(piece["text"], bare=True)
                before = np.searchsorted(owner, np.arange(len(piece)))
                last = np.append(first[1:], len(w.key)) - 1
                for s in to_blame:
                    text = w.data[w.start[first[s]] : w.end[last[s]]].tobytes().decode()
                    blamed[owner[s]].append({"sentence": int(s - before[owner[s]]), "probability": float(probability[s]), "text": text})
            yield pa.RecordBatch.from_arrays([piece["id"], pa.array(score), pa.array(blamed, pa.list_(kind))], ["id", "score", "offending"])

    return run


def score_toxicity(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", least: float = 0.3) -> DataFrame:
    """Score every text with the weights of :func:`fit_toxicity`, and show the sentences to blame.

    Returns one row per input row: the id column, ``score`` (probability that the text is
    toxic, 0 to 1) and ``offending``: the sentences whose own probability is ``least`` or
    more, in order, with number (from 0), probability and text. Sentences without a word do
    not count.

    Null and empty texts have no sentences, score 0 and nothing offending. Ids are integers
    and may be null or repeat. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id bigint, score double, offending array<struct<sentence: int, probability: double, text: string>>"
    return texts.mapInArrow(_score(model, least), schema).withColumnRenamed("id", id_column)
