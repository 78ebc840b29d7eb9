"""Drop boilerplate lines that recur across documents, by a tree of line templates.

A line descends a tree of fixed depth: first by its number of words, then by its
leading words. Below that, variable fields are generalised to a wildcard: words that
hold a digit always, and, in lines with enough other words to name them, one of four
classes of the remaining places at a time. Lines that differ in one field, or only in
numbers, so meet in at least one template.

Common words make some lines recur by chance, the more so the larger the corpus. The
frequencies of a template's words predict in how many lines it would stand if words came
independently; it has to recur a good deal more often than that.

Lines of one or two words say too little alone. They are judged together with the lines
around them, so that they only go as part of a recurring block.

Copies of whole documents are left to other operators. A line counts as boilerplate
only when it stands in enough different settings. Its setting is the nearest line on either
side that does not recur itself: a block of several lines has the setting of the block, and
all copies of a document together have one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm import flat
from armazem.session import cut_lineage

LEADING = 3
CLASSES = 4
#: A word without digits is only generalised where so many words remain.
LEAST_FIXED = 5
#: Words are counted in so many buckets; those that share one seem more frequent than they are.
COUNT_BITS = 16
#: The low bits of a template hold the power of two of the lines that chance would give it.
CHANCE_BITS = 6
#: Costs are 1/16 bit.
FINE = 16
SKETCHES = 2
#: Share of words in lines of its own below which a document counts as an edited copy.
LEAST_OWN = 0.2
#: Lists of keys up to this length are broadcast; longer ones are joined by shuffle.
BROADCAST_KEYS = 500_000
WILDCARD = np.uint64(0x2545F4914F6CDD1D)


def _with_chance(key: np.ndarray, cost: np.ndarray, lines: float) -> np.ndarray:
    """Put the number of lines expected by chance, as a power of two, into the low bits of keys."""
    expected = np.clip(np.ceil(np.log2(lines) - cost / FINE), 0, (1 << CHANCE_BITS) - 1).astype(np.uint64)
    return (key >> np.uint64(CHANCE_BITS) << np.uint64(CHANCE_BITS)) | expected


def _blocks(
    whole: np.ndarray, size: np.ndarray, owner: np.ndarray, cost: np.ndarray, lines: float, least_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each line with the lines before it, around it and after it, and which have enough words.

    One more line is taken in before or after where the nearest does not give enough words.
    """
    padded, words, costs, texts = np.pad(whole, 2), np.pad(size, 2), np.pad(cost, 2), np.pad(owner, 2, constant_values=-1)
    at = np.arange(len(whole)) + 2

    def joined(*places: int) -> tuple[np.ndarray, np.ndarray]:
        key, total, same = np.zeros(len(whole), np.uint64), np.zeros(len(whole), np.int64), np.ones(len(whole), bool)
        for place in places:
            key, total, same = flat.mix(key + padded[at + place]), total + words[at + place], same & (texts[at + place] == owner)
        return _with_chance(key, sum(costs[at + place] for place in places), lines), same & (total >= least_words)

    found = []
    for near, far in (((-1, 0), (-2, -1, 0)), ((0, 1), (0, 1, 2))):
        (short, enough), (long, reached) = joined(*near), joined(*far)
        found.append((np.where(enough, short, long), enough | reached))
    found.insert(1, joined(-1, 0, 1))
    return np.stack([key for key, _ in found], axis=1), np.stack([enough for _, enough in found], axis=1)


def _sketches(key: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Least hashes over the three-word runs of each line; an edited copy mostly shares one."""
    run = key + flat.mix(np.roll(key, -1) + flat.mix(np.roll(key, -2)))
    last = first + size - 1
    found = []
    for salt in range(SKETCHES):
        hashes = flat.mix(run + np.uint64(salt + 1))
        for back in (0, 1):
            beyond = (last - back)[size > 2]
            hashes[beyond] = np.uint64(2**64 - 1)
        found.append(np.minimum.reduceat(hashes, first))
        few = size <= 2
        found[-1][few] = flat.mix(np.add.reduceat(key, first)[few])
    return np.stack(found, axis=1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in each bucket, and under the bucket -1 the lines."""
    total, lines = np.zeros(1 << COUNT_BITS, np.int64), 0
    for piece in flat.slices(batches, "text"):
        w = flat.words(piece["text"])
        total += np.bincount((w.key >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        lines += int((w.data == 10).sum()) + len(piece)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1).astype(np.int32)), pa.array(np.append(total[some], lines))], ["bucket", "n"])


def _word_costs(texts: DataFrame) -> tuple[np.ndarray, float]:
    """How rare the words of each bucket are, in ``1 / FINE`` bits, and the number of lines."""
    counted = texts.select("text").mapInArrow(_count_words, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    count, lines = np.ones(1 << COUNT_BITS), 1
    for bucket, n in counted.collect():
        if bucket < 0:
            lines = max(n, 1)
        else:
            count[bucket] = n
    return np.round(FINE * np.log2(count.sum() / count)).astype(np.int64), float(lines)


def _lines(least_words: int, costs: np.ndarray, lines: float):
    """Key, templates and place of every line that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text"):
            w = flat.words(piece["text"])
            _, offsets = flat.text_bytes(piece["text"])
            breaks = np.flatnonzero(w.data == 10)
            row = np.repeat(np.arange(len(piece)), np.diff(w.first))
            number = np.searchsorted(breaks, w.start)
            new = np.ones(len(w.key), bool)
            new[1:] = (number[1:] != number[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            if not len(first):
                continue
            size = np.diff(np.append(first, len(w.key)))
            at = np.arange(len(w.key)) - np.repeat(first, size)
            digits = np.concatenate([[0], np.cumsum((w.data >= 48) & (w.data <= 57))])
            numeric = digits[w.end] > digits[w.start]
            placed = flat.mix(np.where(numeric, WILDCARD, w.key) + flat.mix(at.astype(np.uint64)))
            cost = np.where(numeric, 0, costs[(w.key >> np.uint64(64 - COUNT_BITS)).astype(np.int64)])
            fixed = np.add.reduceat(~numeric, first, dtype=np.int64)
            whole, whole_cost = np.add.reduceat(placed, first), np.add.reduceat(cost, first)
            templates, used = np.zeros((len(first), CLASSES), np.uint64), np.ones((len(first), CLASSES), bool)
            for c in range(CLASSES):
                free = (at >= LEADING) & (at % CLASSES == c)
                key = np.add.reduceat(np.where(free, np.uint64(0), placed), first) + size.astype(np.uint64) * np.uint64(CLASSES) + np.uint64(c)
                named = fixed - np.add.reduceat(free & ~numeric, first, dtype=np.int64) >= LEAST_FIXED
                # Lines that need all their words have one template, the first.
                used[:, c] = named | (c == 0)
                templates[:, c] = _with_chance(
                    flat.mix(np.where(named, key, whole)), np.where(named, np.add.reduceat(np.where(free, 0, cost), first), whole_cost), lines
                )
            owner = row[first]
            sketches = _sketches(w.key, first, size)
            once = np.zeros(len(first), bool)
            once[np.unique(np.stack([owner.astype(np.uint64), whole]), axis=1, return_index=True)[1]] = True
            short = np.flatnonzero(size < least_words)
            blocks, enough = _blocks(whole, size, owner, whole_cost, lines, least_words)
            used[short], templates[short, : blocks.shape[1]] = False, blocks[short]
            used[short, : blocks.shape[1]] = enough[short]
            ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece["id"].take(pa.array(owner)),
                    pa.array((number[first] - np.searchsorted(breaks, offsets[owner])).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * SKETCHES), pa.array(sketches.ravel().view(np.int64))),
                    pa.array(once | (size < least_words)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(templates[used].view(np.int64))),
                ],
                ["id", "line", "words", "sketches", "once", "templates"],
            )

    return run


#: The lines of ``text`` between those in ``dropped``, which are in order. The text is split once.
_WITHOUT = r"""
element_at(transform(array(struct(split(text, '\n', -1) as lines, dropped)), x ->
  array_join(flatten(transform(sequence(0, size(x.dropped)), k ->
    slice(x.lines,
      if(k = 0, 1, x.dropped[k - 1] + 2),
      if(k = size(x.dropped), size(x.lines), x.dropped[k]) - if(k = 0, 0, x.dropped[k - 1] + 1))
  )), '\n')), 1)"""


def _few(keys: DataFrame) -> DataFrame:
    """Store a list of keys and broadcast it to later joins unless it is long."""
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def drop_recurring_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_documents: int = 5, least_words: int = 3
) -> DataFrame:
    """Remove lines whose template recurs in ``least_documents`` documents or more, everywhere.

    Where chance alone would give a template several lines, that many times more are needed.

    Lines end at a line feed. The documents must also differ in what surrounds the line, so
    copies of one text count once. A line with fewer than ``least_words`` words only goes
    where it recurs together with its neighbours.

    Returns all columns and rows of ``docs`` with the text column changed, plus
    ``n_lines_dropped``. Null and empty texts stay as they are; a text whose every line
    recurs becomes empty. A row with a null id keeps all its lines. Rows that repeat an id
    count as one document: each loses the line numbers that recur in any of them. A column
    named ``n_lines_dropped`` is replaced. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    lines = cut_lineage(
        texts.where("id is not null").mapInArrow(_lines(least_words, *_word_costs(texts)), "id bigint, line int, words int, sketches array<bigint>, once boolean, templates array<bigint>")
    )
    signs = F.explode(F.concat("templates", "sketches")).alias("sign")
    frequent = _few(
        lines.where("once").select(signs).groupBy("sign").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_documents).select("sign")
    )
    repeated = lines.select("id", "line", signs).join(frequent, "sign", "left_semi").select("id", "line", F.lit(True).alias("repeated")).distinct()
    own = F.col("repeated").isNull()
    document = Window.partitionBy("id")
    reading = document.orderBy("line", "sketches")
    sketch = F.when(own, F.col("sketches")[0])
    before = F.last(sketch, ignorenulls=True).over(reading)
    # Read backwards, so that no line looks ahead through the rest of its document.
    after = F.last(sketch, ignorenulls=True).over(document.orderBy(F.desc("line"), F.desc("sketches")))
    edited = F.sum(F.when(own, F.col("words")).otherwise(0)).over(document) < LEAST_OWN * F.sum("words").over(document)
    setting = F.when(edited, F.lit(0)).otherwise(F.xxhash64(before, F.lit(0), after))
    placed = cut_lineage(
        lines.join(repeated, ["id", "line"], "left").select("*", setting.alias("setting"))
        .where("repeated").select("id", "line", "once", "setting", "templates")
    )
    recurring = _few(
        placed.where("once").select(F.explode("templates").alias("template"), "setting").distinct()
        .groupBy("template").agg(F.count(F.lit(1)).alias("settings"))
        .where(F.col("settings") >= least_documents * F.pow(F.lit(2.0), F.col("template").bitwiseAND((1 << CHANCE_BITS) - 1)))
        .select("template")
    )
    dropped = (
        placed.select("id", "line", F.explode("templates").alias("template")).join(recurring, "template", "left_semi")
        .groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    )
    others = [c for c in docs.columns if c != "n_lines_dropped"]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), F.col(id_column).cast("bigint").alias("id"))
    joined = keyed.join(dropped, "id", "left").withColumn("text", F.col("doc")[text_column].cast("string"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.expr(_WITHOUT))
    return joined.select(
        *[(text if c == text_column else F.col("doc")[c]).alias(c) for c in others],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_lines_dropped"),
    )
