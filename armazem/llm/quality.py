"""Document quality: a text classifier corrected by what its site and path are like.

A logistic model over hashed words and a few bucketed style features gives each document a
probability of being worth keeping. Sites then lend their record: the mean of a path's
other documents is shrunk toward that of the site's, and that toward the global mean. The
strength of the shrinkage is estimated from how much sites differ (empirical Bayes), so a
site with few documents changes little, one with a single document changes nothing, and a
large poor site counts against its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.llm import flat
from armazem.llm.learning import FEATURE_BITS, MARKS, descend, distinct_values, labelled_sample, log_odds, telling, untrained, word_features
from armazem.session import cut_lineage

#: Probability that a document in which nothing speaks against it is bad, before fitting.
START = 0.05
#: Site tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SITES = 100_000
#: Bytes of text judged at once.
SLICE_BYTES = 1 << 19
_RARE_MARKS = MARKS & ~np.isin(np.arange(256), list(b".,;:!?'\"-()"))
_CAPITALS = np.array([ord("A") <= b <= ord("Z") for b in range(256)])
_DIGITS = np.array([ord("0") <= b <= ord("9") for b in range(256)])


def _style(texts: pa.Array, w: flat.Words) -> Iterator[np.ndarray]:
    """For each text, the bucket of its length and variety, and of its shares of repeats and of some characters."""
    data, offsets = flat.text_bytes(texts)
    size, n_words = np.maximum(np.diff(offsets), 1), np.diff(w.first)
    row = np.repeat(np.arange(len(texts)), n_words)
    _, owner = flat.distinct(w.key, row)
    variety = np.bincount(owner, minlength=len(texts)) / np.maximum(n_words, 1)
    yield (10 * variety).astype(np.int64) * 64 + np.log2(n_words + 1).astype(np.int64)
    again = np.bincount(row[1:][(w.key[1:] == w.key[:-1]) & (row[1:] == row[:-1])], minlength=len(texts))
    yield np.ceil(np.log2(1 + 1000 * again / np.maximum(n_words, 1))).astype(np.int64)
    for kind in (MARKS, _RARE_MARKS, _CAPITALS, _DIGITS):
        count = np.concatenate([[0], np.cumsum(kind[data])])
        yield np.ceil(np.log2(1 + 1000 * np.diff(count[offsets]) / size)).astype(np.int64)


def _read(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features (of those ``wanted``) and the text of each, every one once a text."""
    w = flat.words(pc.utf8_lower(texts), bare=True)
    row = np.repeat(np.arange(len(texts)), np.diff(w.first))
    found = [(key, row) for key in word_features(w)] if len(w.key) else []
    found += [(flat.mix(bucket.astype(np.uint64) + np.uint64(kind << 32)), np.arange(len(texts))) for kind, bucket in enumerate(_style(texts, w), 1)]
    both = []
    for key, owner in found:
        feature = (key >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        kept = key > 0 if wanted is None else wanted[feature] & (key > 0)
        both.append((owner[kept] << FEATURE_BITS) | feature[kept])
    once = distinct_values(np.concatenate(both))
    return once & ((1 << FEATURE_BITS) - 1), once >> FEATURE_BITS


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of what speaks against a document."""
    features, owners, bad, n = [], [], [], 0
    for piece in flat.slices(batches, "text"):
        feature, owner = _read(piece["text"])
        features.append(feature)
        owners.append(owner + n)
        bad.append(~piece["label"].to_numpy(zero_copy_only=False).astype(bool))
        n += len(piece)
    weights = untrained(START)
    if n:
        feature, owner, bad = map(np.concatenate, (features, owners, bad))
        known = telling((owner << FEATURE_BITS) | feature, bad)
        descend(weights, feature[known[feature]], owner[known[feature]], np.arange(n), bad)
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "good") -> bytes:
    """Weights of the classifier, from documents that ``labels`` marks as good (true or 1) or not.

    They are sampled as :func:`~armazem.llm.learning.labelled_sample` says. Without labelled
    documents, all texts get the same high probability.
    """
    fitted = labelled_sample(docs, labels, id_column, text_column, label_column).repartition(1).mapInArrow(_fit, "weights binary").first()
    return bytes(fitted[0]) if fitted else untrained(START).astype(np.float32).tobytes()


def _judge(model: bytes, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(model, np.float32).astype(float)
        wanted = weights[:-1] != 0
        for batch in batches:
            texts = batch["_doc"].field(column).cast(pa.string())
            probability = [np.zeros(0)]
            for piece in flat.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", SLICE_BYTES):
                probability.append(1 / (1 + np.exp(log_odds(weights, *_read(piece["text"], wanted), len(piece)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(probability))], [*batch.schema.names, "_p"])

    return run


def _probability(rows: DataFrame, model: bytes, column: str) -> DataFrame:
    """Add ``_p``, the probability that the text in ``_doc`` is good."""
    return rows.mapInArrow(_judge(model, column), T.StructType([*rows.schema.fields, T.StructField("_p", T.DoubleType())]))


def judge_quality(
    docs: DataFrame,
    model: bytes,
    text_column: str = "text",
    site_column: str = "source",
    path_column: str = "lang",
    least: float = 0.5,
) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``accepted`` (``quality`` is ``least`` or more) to every row.

    ``model`` comes from :func:`fit_quality`. ``site_column`` and ``path_column`` name the two
    levels that lend their record; null is a site and a path of its own. A document is left
    out of its own site's and path's record. All rows and columns of ``docs`` stay, but
    columns named ``quality`` or ``accepted`` are replaced. Null texts are read as empty.
    Repeated rows each count toward their site. An empty table gives no rows.
    """
    key = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("quality", "accepted")]
    keyed = docs.select(F.struct(*kept).alias("_doc"), key(site_column).alias("_site"), key(path_column).alias("_path"))
    paths = cut_lineage(
        _probability(keyed.select("_site", "_path", F.struct(F.col("_doc")[text_column].alias(text_column)).alias("_doc")), model, text_column)
        .groupBy("_site", "_path").agg(F.count(F.lit(1)).alias("_n"), F.sum("_p").alias("_good"))
    )
    sites = paths.groupBy("_site").agg(F.sum("_n").alias("_site_n"), F.sum("_good").alias("_site_good"))
    total = sites.agg(
        F.sum("_site_n").alias("n"), F.sum("_site_good").alias("good"), F.count(F.lit(1)).alias("sites"),
        F.sum(F.col("_site_good") * F.col("_site_good") / F.col("_site_n")).alias("squares"),
        F.sum(F.col("_site_n").cast("double") * F.col("_site_n")).alias("sizes"),
    ).first()
    n = total["n"] or 1
    mean = min(max((total["good"] or 0.0) / n, 1e-6), 1 - 1e-6)
    # Between-site variance by the method of moments; the less sites differ, the stronger the prior.
    excess = (total["squares"] or 0.0) - n * mean * mean - max(total["sites"] - 1, 0) * mean * (1 - mean)
    between = max(excess / max(n - (total["sizes"] or 0.0) / n, 1.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    records = paths.join(sites, "_site")
    if paths.count() <= BROADCAST_SITES:
        records = F.broadcast(records)
    scored = _probability(keyed, model, text_column).join(records, ["_site", "_path"])
    p = F.col("_p")
    site_mean = (F.col("_site_good") - p + strength * mean) / (F.col("_site_n") - 1 + strength)
    path_mean = (F.col("_good") - p + strength * site_mean) / (F.col("_n") - 1 + strength)
    odds = lambda share: share / (1 - share)
    within = lambda share, edge: F.least(F.greatest(share, F.lit(edge)), F.lit(1 - edge))
    ratio = odds(within(p, 1e-9)) * odds(within(path_mean, 1e-6)) / F.lit(odds(mean))
    judged = scored.withColumn("_quality", ratio / (1 + ratio))
    return judged.select("_doc.*", F.col("_quality").alias("quality"), (F.col("_quality") >= least).alias("accepted"))
