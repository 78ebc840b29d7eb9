"""Words of many texts at once, as flat numpy arrays over the UTF-8 bytes of an Arrow column.

Operators that must look at every word of a corpus call these inside Arrow-batched
tasks. A batch is cut into slices of about a megabyte first, so that memory follows
the slice and not the batch. A text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = (1 << 16) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_powers = np.ones((2, 1), np.uint64)


class Words(NamedTuple):
    """Words of one slice: 64-bit keys, byte spans, and for each text its first word (one entry more at the end)."""

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        base = np.array([[_ODD], [pow(int(_ODD), -1, 1 << 64)]], np.uint64)
        steps = np.repeat(base, max(n, SLICE_BYTES + 1), axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[0], _powers[1]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = min(at + SLICE_ROWS, max(at + 1, int(np.searchsorted(sizes, before + most, side="right"))))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each one starts (null counts as empty)."""
    column = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False, bare: bool = False, seed: int = 0) -> Words:
    """Split texts at ASCII white space and give each word a 64-bit key.

    ``lower`` reads A-Z as a-z. ``bare`` also ignores ASCII punctuation and drops
    words that consist of nothing else. Null and empty texts have no words.
    """
    data, offsets = text_bytes(texts)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    inside = ~gap[1:]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (gap[:-1] | edge))
    end = np.flatnonzero(~gap[:-1] & (gap[1:] | edge))
    codes = _BYTE_CODES[seed]
    if lower or bare:
        codes = codes[_LOWER]
    if bare:
        codes[_MARKS] = 0
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    raw = (total[end] - total[start]) * down[start]
    if bare:
        keep = raw != 0
        raw, start, end = raw[keep], start[keep], end[keep]
    return Words(mix(raw), start, end, np.searchsorted(start, offsets), data)


def runs(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every run of ``size`` words of one text, and the text each belongs to.

    A text with fewer words gives one run, its whole sequence; one without words gives none.
    """
    counts = np.diff(w.first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(w.first[1:], counts) - np.arange(len(w.key))
    key = np.zeros(len(w.key), np.uint64)
    for j in range(size):
        later = np.zeros(len(w.key), np.uint64)
        later[: len(w.key) - j] = w.key[j:]
        key = mix(key + np.where(left > j, later, np.uint64(j + 1)))
    whole = (left >= size) | (np.arange(len(w.key)) == w.first[row])
    return key[whole], row[whole]


def distinct(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit keys of each text and the text each belongs to."""
    both = np.sort((row.astype(np.uint64) << np.uint64(48)) | (key >> np.uint64(16)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & np.uint64((1 << 48) - 1), (both >> np.uint64(48)).astype(np.int64)


def blocks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    data = np.ascontiguousarray(values)
    ends = (offsets * data.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
