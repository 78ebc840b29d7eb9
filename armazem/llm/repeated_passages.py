"""Remove passages that an earlier document already holds, with a count-min prefilter.

A window is ``window`` consecutive words of one document. Most windows of a corpus
occur once, so shuffling all of them is wasted work. The first pass counts them in a
count-min sketch; the second groups, exactly, only windows that the sketch takes for
repeated. A sketch can count too high but never too low, so no repeat is lost.

* A window is counted under its minimiser: the smallest hash among its runs of seven
  words. Equal windows have equal minimisers, and neighbouring windows mostly share
  theirs, which leaves a quarter of the counts.
* Each partition sends its cells; merging them keeps one bit per cell, "two or more".
  The merged sketch has at most 2 x ``2**MOST_BITS`` bits (32 MB) and is broadcast.
  A corpus too large for it fills it up: then more windows reach the exact pass, and
  the result stays the same.
* Of equal windows in one slice of the input, only those of the smallest id are grouped
  with the rest of the corpus; the others are known to be repeats. So a passage that
  stands in very many documents sends one row per slice to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm import flat

SEED_WORDS = 7
LEAST_BITS, MOST_BITS = 20, 27
BLOCK_BITS = 20
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _windows(w: flat.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and minimiser of each window."""
    counts = np.diff(w.first)
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.flatnonzero(np.repeat(w.first[1:], counts) - np.arange(len(w.key)) >= size)
    if not len(start):
        return start, row[start], np.zeros(0, np.uint64)
    seed_words = min(SEED_WORDS, size)
    seeds = np.zeros(len(w.key) - seed_words + 1, np.uint64)
    for j in range(seed_words):
        seeds = flat.mix(seeds + w.key[j : len(w.key) - seed_words + 1 + j])
    least = seeds[start]
    for j in range(1, size - seed_words + 1):
        np.minimum(least, seeds[start + j], out=least)
    return start, row[start], least


def _cells(least: np.ndarray, bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - bits)
    return [(flat.mix(least + np.uint64(i)) >> shift).astype(np.uint32) for i in range(2)]


def _count(size: int, bits: int):
    """Cells that one partition counts: once in ``once``, more often in ``more``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = [[], []]
        held = 0
        for piece in flat.slices(batches, "text"):
            _, row, least = _windows(flat.words(piece["text"]), size)
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            for cells, more in zip(found, _cells(least[new], bits)):
                cells.append(more)
            held += int(new.sum())
            if held > 1 << 22:
                yield _packed(found, bits)
                found, held = [[], []], 0
        if held:
            yield _packed(found, bits)

    return run


def _packed(found: list[list[np.ndarray]], bits: int) -> pa.RecordBatch:
    blocks, once, more = [], [], []
    for i, cells in enumerate(found):
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        edges = np.searchsorted(cell, np.arange(0, (1 << bits) + 1, 1 << BLOCK_BITS))
        for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            inner = cell[lo:hi] & np.uint32((1 << BLOCK_BITS) - 1)
            blocks.append((i << (bits - BLOCK_BITS)) + b)
            once.append(inner[n[lo:hi] == 1].tobytes())
            more.append(inner[n[lo:hi] > 1].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], ["block", "once", "more"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Saturated sums of the partitions' cells, one block of the sketch at a time."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, once, more in zip(*(batch[c] for c in ("block", "once", "more"))):
            total = counts.setdefault(block.as_py(), np.zeros(1 << BLOCK_BITS, np.uint8))
            cells = np.frombuffer(once.as_buffer(), np.uint32)
            total[cells] = np.minimum(total[cells] + 1, 2)
            total[np.frombuffer(more.as_buffer(), np.uint32)] = 2
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.int32()), pa.array([np.packbits(c > 1, bitorder="little").tobytes() for c in counts.values()], pa.binary())],
        ["block", "bits"],
    )


def _later_copies(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows of which the same slice holds a copy with a smaller id."""
    order = np.lexsort((ids, b, a))
    new = np.ones(len(order), bool)
    new[1:] = (a[order[1:]] != a[order[:-1]]) | (b[order[1:]] != b[order[:-1]])
    first = ids[order[new]][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = ids[order] > first
    return later


def _suspects(size: int, bits: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.frombuffer(sketch.value, np.uint8).reshape(2, -1)
        for piece in flat.slices(batches, "text"):
            w = flat.words(piece["text"])
            start, row, least = _windows(w, size)
            seen = np.ones(len(start), bool)
            for plane, cell in zip(planes, _cells(least, bits)):
                seen &= (plane[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
            start, row = start[seen], row[seen]
            a, b = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
            for j in range(size):
                a = flat.mix(a + w.key[start + j])
                b = b * _SECOND + w.key[start + j]
            b = flat.mix(b) >> np.uint64(32)
            ids = piece["id"].to_numpy()[row]
            sure = _later_copies(a, b, ids)
            # Their own windows need no further comparison, so they go anywhere but to the others.
            a[sure], b[sure] = flat.mix(ids[sure].view(np.uint64)), 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(a.view(np.int64)),
                    pa.array(b.astype(np.uint32).view(np.int32)),
                    pa.array(ids),
                    pa.array((start - w.first[row]).astype(np.int32)),
                    pa.array(sure),
                ],
                ["a", "b", "id", "place", "sure"],
            )

    return run


def _without(size: int):
    """Cut the words that the windows at ``places`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text"):
            w = flat.words(piece["text"])
            places = piece["places"]
            starts = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(piece)), np.nan_to_num(pa.compute.list_value_length(places).to_numpy(zero_copy_only=False)).astype(np.int64))
            depth = np.zeros(len(w.key) + size + 1, np.int64)
            np.add.at(depth, w.first[owner] + starts, 1)
            np.add.at(depth, w.first[owner] + starts + size, -1)
            gone = np.cumsum(depth)[: len(w.key)] > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            kept = np.flatnonzero(~gone)
            length = w.end[kept] - w.start[kept] + 1
            ends = np.concatenate([[0], np.cumsum(length)])
            at = np.arange(ends[-1]) - np.repeat(ends[:-1] - w.start[kept], length)
            data = np.append(w.data, np.uint8(32))[at]
            data[ends[1:] - 1] = 32
            first = ends[np.searchsorted(kept, w.first)]
            texts = [data[lo : max(lo, hi - 1)].tobytes().decode() for lo, hi in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(texts, pa.string()), pa.array(np.diff(w.first)), pa.array(np.diff(before[w.first]))],
                ["id", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Drop every word covered by a window of words that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space, compared as written. Windows are
    judged on the given texts, not on what other removals leave. Ids are integers.

    Returns one row per input row: the id column, the text column (kept words joined by
    one space), ``n_words`` and ``n_removed``.

    Null, empty and short texts lose nothing; a null text comes back empty. A row with a
    null id loses nothing and is nobody's earlier document. Rows that repeat an id count
    as one document: each loses the word places that are covered in any of them. Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, int(size).bit_length() - 2))
    merged = (
        texts.where("id is not null").select("text")
        .mapInArrow(_count(window, bits), "block int, once binary, more binary")
        .repartition("block")
        .mapInArrow(_merge, "block int, bits binary")
    )
    planes = bytearray(2 << (bits - 3))
    for block, part in merged.collect():
        planes[block << (BLOCK_BITS - 3) : (block + 1) << (BLOCK_BITS - 3)] = part
    sketch = spark.sparkContext.broadcast(bytes(planes))
    suspects = texts.where("id is not null").mapInArrow(_suspects(window, bits, sketch), "a bigint, b int, id bigint, place int, sure boolean")
    first = F.min("id").over(Window.partitionBy("a", "b"))
    covered = suspects.withColumn("first", first).where("sure or id > first").groupBy("id").agg(F.collect_list("place").alias("places"))
    kept = texts.join(covered, "id", "left").mapInArrow(_without(window), "id bigint, text string, n_words bigint, n_removed bigint")
    return kept.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_words", "n_removed")
