"""Find documents that hold benchmark items, also with some words changed.

Edit distance is hard to index, Hamming distance is easy. The CGK random walk maps one
to the other: it reads a word sequence step by step and writes the current word at each
step; a random bit of that word decides whether to move on. After an edit, two walks
soon meet again and then write the same words.

* Every place of a document starts a window. Items fall into length classes, and a
  window is read for as many steps as the class allows.
* Each repetition uses another walk and hashes a few sampled steps. Items are hashed from
  anchors along their whole length, so that edits in one part do not hide the others. A
  window that shares the hash of an anchor is a candidate, and the anchor tells where the
  item would start.
* Candidates are confirmed by exact edit distance over the words of the whole item.

Before a walk, windows with too few words that occur in the benchmark at all are left
out; sampled steps of an item can only show its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm import flat

SAMPLES = 4
#: (least words of an item, steps of its walk)
CLASSES = ((5, 8), (11, 16), (22, 32), (43, 64))
#: Anchors of an item within the length of one walk.
ANCHORS = 8
#: Walks that find 98 % of items at the edit limit, by steps, as measured on edited items.
WALKS = {8: 8, 16: 6, 32: 10, 64: 10}
ITEM_BYTES = 8 << 20


def repetitions(recall: float, steps: int) -> int:
    """Walks needed so that an item at the edit limit is found with probability ``recall``."""
    return ceil(WALKS[steps] * log(1 - recall) / log(0.02))


def _samples(walk: int, steps: int) -> np.ndarray:
    return np.sort(np.random.default_rng([walk, steps]).choice(steps, SAMPLES, replace=False))


def _walk(key: np.ndarray, start: np.ndarray, end: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """Hash of the sampled steps of one walk from each start; beyond ``end`` it reads zeros."""
    coins = flat.mix(key + np.uint64(walk + 1))
    at, out, sampled = start.copy(), np.zeros(len(start), np.uint64), set(_samples(walk, steps).tolist())
    for step in range(max(sampled) + 1):
        inside = at < end
        here = np.minimum(at, len(key) - 1)
        if step in sampled:
            out = flat.mix(out + np.where(inside, key[here], np.uint64(0)))
        at += (coins[here] >> np.uint64(step) & np.uint64(1)).astype(np.int64) | ~inside
    return out


def edits(item: np.ndarray, text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Edit distance of ``item`` to the best run of words in each row of ``text``, and where that starts."""
    places = np.arange(text.shape[1] + 1)
    edit = len(places)
    # One number holds both: the edits so far, then the start.
    row = np.tile(places, (len(text), 1))
    for i, word in enumerate(item):
        step = np.empty_like(row)
        step[:, 0] = (i + 1) * edit
        step[:, 1:] = np.minimum(row[:, 1:] + edit, row[:, :-1] + edit * (text != word))
        row = np.minimum.accumulate(step - places * edit, axis=1) + places * edit
        if row.min() >= (limit + 1) * edit:
            break
    return np.divmod(row.min(axis=1), edit)


class _Index:
    """Benchmark items by the hashes of their sampled walks."""

    def __init__(self, ids: list[int], texts: list[str], share: float, recall: float):
        w = flat.words(pa.array(texts, pa.string()), lower=True, bare=True)
        size = np.diff(w.first)
        self.ids, self.share = np.array(ids, np.int64), share
        self.words = [w.key[lo:hi] for lo, hi in zip(w.first[:-1], w.first[1:])]
        self.vocabulary = np.zeros(1 << 20, bool)
        self.vocabulary[(w.key >> np.uint64(44)).astype(np.int64)] = True
        self.classes = []
        for (least, steps), most in zip(CLASSES, [c[0] for c in CLASSES[1:]] + [np.inf]):
            items = np.flatnonzero((size >= least) & (size < most))
            if len(items):
                tables = []
                apart = max(steps // ANCHORS, 1)
                count = np.maximum(size[items] - steps // 2, 0) // apart + 1
                owner = np.repeat(items, count)
                anchor = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * apart
                for walk in range(repetitions(recall, steps)):
                    hashes = _walk(w.key, w.first[owner] + anchor, w.first[owner + 1], walk, steps)
                    order = np.argsort(hashes, kind="stable")
                    tables.append((hashes[order], owner[order].astype(np.int32), anchor[order].astype(np.int32)))
                self.classes.append((least, steps, tables))

    def candidates(self, w: flat.Words) -> np.ndarray:
        """Distinct (item, text, first word) triples, where the text would hold the item from that word on if nothing was edited."""
        count = np.diff(w.first)
        end, text = np.repeat(w.first[1:], count), np.repeat(np.arange(len(count)), count)
        known = np.concatenate([[0], np.cumsum(self.vocabulary[(w.key >> np.uint64(44)).astype(np.int64)])])
        found = [np.zeros((0, 3), np.int64)]
        for least, steps, tables in self.classes:
            start = np.arange(len(w.key))
            upto = np.minimum(start + least, end)
            start = start[known[upto] - known[start] >= (1 - 2 * self.share) * least]
            for walk, (hashes, items, anchors) in enumerate(tables if len(start) else []):
                own = _walk(w.key, start, end[start], walk, steps)
                low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
                hit = np.flatnonzero(high > low)
                n = (high - low)[hit]
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                entry, place = np.repeat(low[hit], n) + inner, np.repeat(start[hit], n)
                found.append(np.stack([items[entry], text[place], place - anchors[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, w: flat.Words) -> list[tuple[int, int, int, int]]:
        """(text, item id, edits, first word) of the best confirmed window per text and item."""
        pairs = self.candidates(w)
        padded = np.append(w.key, np.uint64(0))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for item in np.unique(pairs[:, 0]):
            words = self.words[item]
            limit = int(self.share * len(words))
            own = pairs[pairs[:, 0] == item, 1:]
            for part in np.array_split(own, len(own) * len(words) // (1 << 20) + 1):
                row, start = part.T
                start = np.maximum(start - limit, w.first[row])
                at = start[:, None] + np.arange(len(words) + 3 * limit)
                text = padded[np.where(at < w.first[row + 1][:, None], at, len(w.key))]
                # Every word of the item that is not edited is among those of the text.
                known = np.sort(words)
                possible = (known[np.minimum(np.searchsorted(known, text), len(words) - 1)] == text).sum(axis=1) >= len(words) - limit
                if not possible.any():
                    continue
                row, start = row[possible], start[possible]
                distance, skipped = edits(words, text[possible], limit)
                for r, d, s in zip(row.tolist(), distance.tolist(), (start + skipped).tolist()):
                    if d <= limit and (d, s) < best.get((r, item), (limit + 1, 0)):
                        best[r, item] = (d, s)
        return [(r, int(self.ids[i]), d, int(s - w.first[r])) for (r, i), (d, s) in sorted(best.items())]


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text"):
            w = flat.words(piece["text"], lower=True, bare=True)
            rows = index.value.matches(w) if len(w.key) else []
            row, item, distance, place = (pa.array([r[i] for r in rows], pa.int64()) for i in range(4))
            yield pa.RecordBatch.from_arrays([piece["id"].take(row), item, distance, place], ["id", "item_id", "edits", "first_word"])

    return run


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    share: float = 0.15,
    recall: float = 0.98,
) -> DataFrame:
    """Documents that hold a benchmark item with at most ``share`` of its words edited.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared without case and ASCII
    punctuation. Items are read in blocks of at most 16 MB, each against all documents.

    Returns the id column, ``item_id``, ``edits`` and ``first_word`` (the place where the
    best match starts, not counting words of punctuation only), one row per document and
    item. ``recall`` is the target for items at the limit; exact copies are always found.

    Items with fewer than five words say nothing about a leak and are passed over, as are
    null, empty and blank texts on either side. Rows with a null document id are reported
    with that null. Repeated documents are reported once each; a repeated item id, once for
    each of its texts. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = _Index([r["item_id"] for r in rows], [r["text"] for r in rows], share, recall)
        part = texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), "id bigint, item_id bigint, edits bigint, first_word bigint")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_column)
