"""Draw the documents that are most like a target set, by hashed n-gram importance weights.

1. A regular-expression pre-tokeniser, which needs no training, splits each text, read with
   A-Z as a-z, and returns the byte offsets of every word. Windows of one to three
   neighbouring offset pairs are the features. The CRC-32 of a window's words, joined by
   single spaces, names its bucket.
2. Each partition counts its buckets; the histograms of the documents and of the target
   are sums over partitions.
3. The gain of a bucket is the logarithm of how much more frequent it is in the target. A
   document's weight is the sum of the gains of its features.
4. Gumbel noise from a hash of the id turns "take the highest" into a random draw without
   replacement, in proportion to the weights, that every run repeats.

Each text is split once: its bucket numbers, two bytes a feature, are kept in the shared
work folder until the gains are known.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from armazem.llm import flat
from armazem.operators.keys import number_rows
from armazem.session import cut_lineage

#: Runs of characters that stand between words: ASCII except digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_FEATURE = 3
#: Longer texts are split in blocks of about so many characters, so that memory stays flat.
BLOCK = 1 << 20
#: Gains and noise are whole thousandths.
SCALE = 1000


def _blocks(text: str) -> Iterator[str]:
    """Cut a text at separators into blocks of about ``BLOCK`` characters."""
    gap, at = re.compile(SEPARATORS), 0
    while len(text) - at > BLOCK:
        found = gap.search(text, at + BLOCK)
        if not found:
            break
        yield text[at : found.start()]
        at = found.end()
    yield text[at:]


def _features(text: str, splitter: pre_tokenizers.Split) -> tuple[int, Iterator[int]]:
    """Number of words of a lower-case text, and the CRC-32 of every window of its words."""
    n_words, hashes, before = 0, [], []
    for block in _blocks(text):
        tokens = PreTokenizedString(block)
        splitter.pre_tokenize(tokens)
        data = block.encode()
        words = [data[start:end] for _, (start, end), _ in tokens.get_splits("original", "byte")]
        n_words += len(words)
        carried = len(before)
        words = before + words
        spaced = [b" " + word for word in words]
        crc = list(map(crc32, words))
        hashes.extend(crc[carried:])
        for size in range(1, LONGEST_FEATURE):
            # Every window grows by the word after it; those that end before this block are counted.
            crc = list(map(crc32, spaced[size:], crc))
            hashes.extend(crc[max(carried - size, 0) :])
        before = words[-(LONGEST_FEATURE - 1) :]
    return n_words, hashes


def _split(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        for piece in flat.slices(batches, "text"):
            sizes, found = [], []
            for text in pc.ascii_lower(piece["text"]).to_pylist():
                n, hashes = _features(text or "", splitter)
                sizes.append(n)
                found.append((np.array(hashes, np.uint32) % buckets).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["id", "n_words", "buckets"]
            )

    return run


def _histogram(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), np.uint16), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    return run


def _counts(split: DataFrame, buckets: int) -> list[int]:
    """Features in each bucket: one row per bucket at most, whatever the size of the table."""
    rows = split.select("buckets").mapInArrow(_histogram(buckets), "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Gain of each bucket in thousandths, rounded down, with every bucket counted once more."""
    size = len(corpus)
    in_corpus, in_target = float(sum(corpus) + size), float(sum(target) + size)
    return [math.floor(SCALE * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, target)]


def _weigh(gains: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), np.uint16) for row in batch["buckets"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], pa.array(list(map(len, found)), pa.int64()), pa.array([int(gain[f].sum()) for f in found], pa.int64())],
                ["id", "n_words", "n_features", "weight"],
            )

    return run


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` per cent of the documents, those most like the texts of ``target`` first.

    Both tables have ``text_column``; ids are integers. Words are runs of digits, letters
    and anything beyond ASCII, with A-Z read as a-z. Features are runs of one to three
    words, repeats counted, in ``buckets`` buckets (65,536 at most).

    Returns one row per row of ``docs``: the id column, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight plus noise) and ``rank``: 1, 2, ... for the documents
    drawn, null for the others. Of n documents with ``least_words`` words or more,
    ``percent`` * n / 100 are drawn, rounded down; equal scores go to the smaller id.

    Null and empty texts have no features, weight 0, and are not drawn. A row with a null
    id counts in the histogram but has no score and is not drawn. Rows that repeat an id
    are separate documents with the same noise. An empty target or table is allowed. Other
    columns are not read.
    """
    schema = "id bigint, n_words bigint, buckets binary"
    text = F.col(text_column).cast("string").alias("text")
    split = cut_lineage(docs.select(F.col(id_column).cast("bigint").alias("id"), text).mapInArrow(_split(buckets), schema))
    wanted = target.select(F.lit(None).cast("bigint").alias("id"), text).mapInArrow(_split(buckets), schema)
    gains = bucket_gains(_counts(split, buckets), _counts(wanted, buckets))
    weighed = split.mapInArrow(_weigh(gains), "id bigint, n_words bigint, n_features bigint, weight bigint")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(chance)))))
    may_go = F.coalesce((F.col("n_words") >= least_words) & F.col("id").isNotNull(), F.lit(False))
    ranked = number_rows(scored.where(may_go), [F.col("score").desc(), F.col("id")], "rank")
    drawn = percent * scored.where(may_go).count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rows = ranked.unionByName(scored.where(~may_go).withColumn("rank", F.lit(None).cast("bigint")))
    return rows.withColumnRenamed("id", id_column)
