"""Encode texts into subword pieces of a SentencePiece model, and decode them, with numpy.

A text is cut into units: a run of spaces with the word after it. No piece crosses a
unit, so each distinct unit of a slice is segmented once. Units of equal length advance
together: the hashes of all their substrings are looked up among the sorted piece keys,
and for each place the best-scoring last piece is kept as a back-pointer (Viterbi).

The result is the segmentation with the highest total score, as in a unigram model. A
model built by merges has merge ranks in place of scores; a piece of rank r then scores
-log(r + 2), as frequencies fall with rank. Its ids can differ from replaying the merges;
decoding gives the text back in either case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm import flat

SPACE = 0x2581
#: Stands for a U+2581 of the text itself, which must not be read as a space.
LITERAL = 0x110000
#: Larger slices repeat more of their units.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Piece keys in order with their ids and scores; texts of all ids; ids of the 256 byte pieces."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    known: np.ndarray
    longest: int
    unknown_score: float
    unknown_id: int
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Running hash of each row of code points, one entry more than places."""
    up, _ = flat.powers(codes.shape[1] + 1)
    total = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    np.cumsum(flat.mix(codes.astype(np.uint64) + _BASE) * up[: codes.shape[1]], axis=1, out=total[:, 1:])
    return total


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a serialised SentencePiece model whose pieces hold spaces only at their start."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    keys, ids, scores, surfaces = [], [], [], []
    byte_ids = np.full(256, -1, np.int32)
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        surface = b""
        if sp.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surface = bytes([int(piece[3:5], 16)])
        elif sp.is_unknown(i):
            surface = " ⁇ ".encode()
        elif not (sp.is_control(i) or sp.is_unused(i)):
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {i} holds a space after other characters, so units can't be encoded alone")
            codes = np.array([[ord(c) for c in piece]])
            keys.append(_hashes(codes)[0, -1] + np.uint64(len(piece)))
            ids.append(i)
            scores.append((sp.get_score(i), len(piece)))
            surface = piece.replace("▁", " ").encode()
        surfaces.append(surface)
    order = np.argsort(np.array(keys, np.uint64))
    keys = np.array(keys, np.uint64)[order]
    known = np.zeros(1 << 20, bool)
    known[(keys >> np.uint64(44)).astype(np.int64)] = True
    value = np.array([s for s, _ in scores], np.float64)
    if (value <= 0).all() and (value == np.round(value)).all():
        value = -np.log(2 - value)
    return Vocabulary(
        keys, np.array(ids, np.int32)[order], value[order], known, max(n for _, n in scores), value.min() - 10, sp.unk_id(), byte_ids,
        np.frombuffer(b"".join(surfaces), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in surfaces])]),
    )


def _gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate ``values[first[i]:first[i] + size[i]]``."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]


def _segment(codes: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of units of one length: all ids in order, and how many each unit has.

    A place that no piece covers is given as ``-1 - code point``.
    """
    n, length = codes.shape
    total = _hashes(codes)
    _, down = flat.powers(length + 1)
    reach = min(v.longest, length)
    score = np.full((length + 1, n, reach), -np.inf, np.float32)
    piece = np.zeros((length + 1, n, reach), np.int32)
    for size in range(1, reach + 1):
        key = (total[:, size:] - total[:, :-size]) * down[: length - size + 1] + np.uint64(size)
        unit, start = np.nonzero(v.known[(key >> np.uint64(44)).astype(np.int64)])
        wanted = key[unit, start]
        at = np.minimum(np.searchsorted(v.keys, wanted), len(v.keys) - 1)
        hit = v.keys[at] == wanted
        place = start[hit] + size, unit[hit], size - 1
        score[place], piece[place] = v.scores[at[hit]], v.ids[at[hit]]
    bare = score[1:, :, 0] == -np.inf
    score[1:, :, 0][bare] = v.unknown_score
    piece[1:, :, 0][bare] = -1 - codes.T.astype(np.int64)[bare]
    best = np.full((length + reach + 1, n), -np.inf, np.float32)
    best[reach] = 0
    last = np.zeros((length + 1, n), np.int64)
    every = np.arange(n)
    for end in range(1, length + 1):
        ways = score[end] + best[end + reach - 1 : end - 1 : -1].T
        last[end] = ways.argmax(axis=1)
        best[end + reach] = ways[every, last[end]]
    out = np.zeros((n, length), np.int64)
    used = np.zeros((n, length), bool)
    end = np.full(n, length)
    while len(every):
        step = last[end, every]
        out[every, end - 1], used[every, end - 1] = piece[end, every, step], True
        end = end - step - 1
        every, end = every[end > 0], end[end > 0]
    return out[used], used.sum(axis=1)


def encode(texts: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text starts (one entry more at the end)."""
    data, offsets = flat.text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    some = np.flatnonzero(np.diff(lead))
    codes = np.where(codes == SPACE, LITERAL, np.where(codes == 32, SPACE, codes))
    codes = np.insert(codes, lead[some], SPACE).astype(np.int64)
    starts = lead[some] + np.arange(len(some))
    space = codes == SPACE
    cut = np.zeros(len(codes), bool)
    cut[1:] = space[1:] & ~space[:-1]
    cut[starts] = True
    first = np.flatnonzero(cut)
    if not len(first):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    size = np.diff(np.append(first, len(codes)))
    _, down = flat.powers(len(codes) + 1)
    total = _hashes(codes[None])[0]
    key = flat.mix((total[first + size] - total[first]) * down[first] + size.astype(np.uint64))
    _, example, which = np.unique(key, return_index=True, return_inverse=True)
    counts, at = np.zeros(len(example), np.int64), np.zeros(len(example), np.int64)
    parts, done = [], 0
    for length in np.unique(size[example]):
        same = np.flatnonzero(size[example] == length)
        for group in np.array_split(same, len(same) * int(length) // (1 << 18) + 1):
            ids, n = _segment(codes[first[example[group]][:, None] + np.arange(length)], v)
            counts[group], at[group] = n, done + np.cumsum(n) - n
            parts.append(ids)
            done += len(ids)
    ids = _gather(np.concatenate(parts), at[which], counts[which])
    ends = np.concatenate([[0], np.cumsum(counts[which])])
    edges = ends[np.append(np.searchsorted(first, starts), len(first))]
    bounds = np.zeros(len(texts) + 1, np.int64)
    bounds[some + 1] = np.diff(edges)
    bounds = np.cumsum(bounds)
    bare = np.flatnonzero(ids < 0)
    if len(bare):
        width = np.ones(len(ids), np.int64)
        spelled = [chr(c if c != LITERAL else SPACE).encode() for c in (-1 - ids[bare]).tolist()]
        if v.byte_ids.min() < 0:
            ids[bare] = v.unknown_id
        else:
            width[bare] = [len(s) for s in spelled]
            ends = np.concatenate([[0], np.cumsum(width)])
            ids = np.repeat(ids, width)
            ids[ids < 0] = v.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            bounds = ends[bounds]
    return ids.astype(np.int32), bounds


def decode(ids: np.ndarray, bounds: np.ndarray, v: Vocabulary) -> list[bytes]:
    """UTF-8 bytes of each text; the space before its first word is taken off again."""
    size = np.diff(v.offsets)[ids]
    data = _gather(v.data, v.offsets[ids], size).tobytes()
    edges = np.concatenate([[0], np.cumsum(size)])[bounds].tolist()
    return [data[lo + (data[lo : lo + 1] == b" ") : hi] for lo, hi in zip(edges[:-1], edges[1:])]


def _coded(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text", SLICE_BYTES):
            ids, bounds = encode(piece["text"], vocabulary.value)
            back = decode(ids, bounds, vocabulary.value)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(back, pa.binary()).cast(pa.string())],
                ["id", "pieces", "decoded"],
            )

    return run


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text with a serialised SentencePiece model and decode it again.

    Spaces become part of the piece that follows, with one put before the first word.
    No other normalisation is applied. Characters without a piece are spelled in the
    model's byte pieces, so that decoding is exact; a model without those gives its
    unknown id.

    Returns one row per input row: the id column, ``pieces`` (array of ids) and
    ``decoded`` (text). Null and empty texts have no pieces and decode to the empty text.
    Ids may be null or repeat. Other columns of ``docs`` are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_coded(vocabulary), "id bigint, pieces array<int>, decoded string").withColumnRenamed("id", id_column)
