"""Near-duplicate groups by MinHash, with sequential Bayesian verification.

1. One pass over the texts gives each document its shingle count, a 128-bit key of
   its shingle set and a signature of 128 MinHashes. Documents with equal sets are
   represented by the one with the smallest id from here on.
2. Representatives that agree in all four MinHashes of one of 32 bands share a
   bucket. A pair at similarity 0.8 misses every bucket with probability 5e-8.
3. Only groups are asked for, so a bucket does not need all of its pairs. Each
   document is compared with up to four hubs, the outermost ids of all its buckets
   in two orders, which joins nearly all that belongs together. Documents whose
   buckets still hold several groups then meet again, now over their rarest shingles:
   similar sets must have one of these in common, while texts that only share a
   common passage do not. All such pairs of two groups are compared, except those
   that set sizes, the places of the shared shingle or a few bits of every MinHash
   rule out.
4. A compared pair is read in batches of 16 MinHashes. After each, the pair goes as
   soon as the posterior probability that its similarity reaches the threshold is
   below ``miss``. Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.operators.identity import connected_labels
from armazem.session import cut_lineage
from armazem.llm import flat

HASHES = 128
BAND = 4
BATCH = 16
PLANES = 3
#: Flipping these bits of an id gives a second, unrelated order in which to choose hubs.
ORDER_MASK = 0x2B5A6C93D
_rng = np.random.default_rng(8)
_FACTOR = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def least_matches(similarity: float, miss: float) -> list[tuple[int, int]]:
    """(hashes read, matches needed to go on) after each batch, from a uniform prior."""
    steps = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text"):
            key, row = flat.distinct(*flat.runs(flat.words(piece["text"], lower=True), size))
            count = np.bincount(row, minlength=len(piece))
            some = np.flatnonzero(count)
            first = np.cumsum(count)[some] - count[some]
            low = key.astype(np.uint32)
            sets, sig = np.zeros((2, len(piece)), np.uint64), np.zeros((len(piece), HASHES), np.uint32)
            if len(some):
                for i in range(2):
                    sets[i, some] = np.add.reduceat(flat.mix(key + np.uint64(i + 1)), first)
                for i in range(HASHES):
                    sig[some, i] = np.minimum.reduceat(low * _FACTOR[i] + _SHIFT[i], first)
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(count), *map(pa.array, sets.view(np.int64)), flat.blocks(sig, np.arange(len(piece) + 1) * HASHES)],
                ["id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``sketch``: ``PLANES`` bits of every MinHash, one plane of bits after the other."""
    for batch in batches:
        sig = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        code = flat.mix(sig.astype(np.uint64))
        planes = [np.packbits((code >> np.uint64(k)).astype(np.uint8) & 1, axis=1) for k in range(PLANES)]
        longs = np.concatenate(planes, axis=1).view(np.int64)
        ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * longs.shape[1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(longs.ravel()))], [*batch.schema.names, "sketch"])


def _may_be_similar(a: Column, b: Column, size_a: Column, size_b: Column, percent: int, miss: float) -> Column:
    """False for pairs whose set sizes, or whose sketches at chance ``miss``, rule the similarity out."""
    longs = HASHES // 64
    differ = [reduce(Column.bitwiseOR, (a[j].bitwiseXOR(b[j]) for j in range(i, PLANES * longs, longs))) for i in range(longs)]
    # Unequal MinHashes still agree in all planes with probability 2 ** -PLANES.
    agreement = percent / 100 + (1 - percent / 100) / 2**PLANES
    most = HASHES - least_matches(agreement, miss)[-1][1]
    sizes = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return sizes & (sum(map(F.bit_count, differ)) <= most)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in flat.slices(batches, "text"):
            key, row = flat.distinct(*flat.runs(flat.words(piece["text"], lower=True), size))
            yield pa.RecordBatch.from_arrays([piece["id"], flat.blocks(key, np.searchsorted(row, np.arange(len(piece) + 1)))], ["id", "shingles"])

    return run


def _likely(similarity: float, miss: float):
    steps = least_matches(similarity, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("sig_u", "sig_v"))
            left, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for n, least in steps:
                matches[left] += (u[left, n - BATCH : n] == v[left, n - BATCH : n]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.select(["u", "v"]).take(pa.array(left))

    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each set."""
    for batch in batches:
        sets = batch["shingles"].to_pylist()
        owner = np.repeat(np.arange(len(sets)), [len(one) // 8 for one in sets])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner)), pa.array(np.frombuffer(b"".join(sets), np.int64))], ["id", "shingle"])


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set: similar sets have one of these in common.

    Two similar sets share ``percent`` of the larger one, and 2p / (1 + p) of the smaller,
    so they cannot differ in all of the rest and one more. ``inner`` marks the shingles
    that are enough for the smaller set. ``place`` counts from the rarest on.
    """
    rows = sets.mapInArrow(_spread, "id bigint, shingle bigint")
    counted = rows.join(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    size = F.count(F.lit(1)).over(Window.partitionBy("id"))
    ranked = counted.select("id", "shingle", "n", place.alias("place"), size.alias("size"))
    within = lambda share: F.col("place") <= F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1
    chosen = ranked.where(within(percent / 100) & (F.col("n") > 1))
    return chosen.select("id", "shingle", "place", within(2 * percent / (100 + percent)).alias("inner"))


def _enough_left(percent: int) -> Column:
    """Whether a pair that meets at its first common shingle can have enough of them.

    Sets are ordered alike, so all other common shingles come later in both. Meetings at a
    later common shingle mostly fail the test, which spares repeated pairs.
    """
    least = F.ceil((F.col("a.n_shingles") + F.col("b.n_shingles")) * percent / (100 + percent) - 1e-6)
    return 1 + F.least(F.col("a.n_shingles") - F.col("a.place"), F.col("b.n_shingles") - F.col("b.place")) >= least


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, (a, b) in enumerate(zip(batch["set_u"], batch["set_v"])):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    keep.append(i)
            yield batch.select(["u", "v"]).take(pa.array(keep, pa.int64()))

    return run


def _ends(pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
    """Attach ``column`` of both documents of each pair."""
    for end in ("u", "v"):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{name}_{end}")), end)
    return pairs


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss: float = 1e-6,
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``similarity`` or more.

    Words are runs of anything but ASCII white space, with A-Z read as a-z. A text
    with fewer words than a shingle has one shingle, its whole sequence. ``similarity``
    counts in whole per cents, 80 or more for the stated recall. Ids are integers.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept`` (the document is that one).

    Null, empty and blank texts have no shingles and stay alone. Rows with a null id
    stay alone too, with a null component, and are kept. Rows that repeat an id count
    as one document. Other columns of ``docs`` are not read.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_signatures(shingle_words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary")
    )
    filled = signed.where("n_shingles > 0 and id is not null")
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    same = filled.join(firsts, ["set_a", "set_b"]).select("id", "first", "n_shingles", "signature")
    heads = same.where("id = first").dropDuplicates(["id"]).select("id", "n_shingles", "signature")
    bands = [F.xxhash64(F.lit(b), F.substring("signature", 4 * BAND * b + 1, 4 * BAND)) for b in range(HASHES // BAND)]
    members = heads.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = cut_lineage(members.join(shared, "bucket"))
    near = members.select("id").distinct()
    heads = cut_lineage(
        heads.join(near, "id", "left_semi").mapInArrow(_sketches, "id bigint, n_shingles bigint, signature binary, sketch array<bigint>")
    )
    sets = cut_lineage(texts.join(near, "id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles binary").dropDuplicates(["id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        likely = _ends(pairs, heads, "signature", "sig").mapInArrow(_likely(percent / 100, miss), "u bigint, v bigint")
        return cut_lineage(_ends(likely, sets, "shingles", "set").mapInArrow(_similar(percent), "u bigint, v bigint"))

    other_order = F.col("id").bitwiseXOR(F.lit(ORDER_MASK))
    ends = members.groupBy("bucket").agg(
        F.min("id").alias("a"), F.max("id").alias("b"), F.min(other_order).alias("c"), F.max(other_order).alias("d")
    )
    hubs = members.join(ends, "bucket").groupBy("id").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.min("c").alias("c"), F.max("d").alias("d"))
    of_all = F.array("a", "b", *(F.col(c).bitwiseXOR(F.lit(ORDER_MASK)) for c in "cd"))
    links = confirmed(hubs.select(F.explode(of_all).alias("u"), F.col("id").alias("v")))

    groups = connected_labels(links).withColumnRenamed("node", "id")
    labels = members.join(groups, "id", "left").select("id", "bucket", F.coalesce("label", "id").alias("label"))
    mixed = labels.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    left = labels.join(mixed, "bucket").select("id", "label").distinct()
    apart = cut_lineage(left.join(_rarest(sets.join(left, "id", "left_semi"), percent), "id").join(heads.select("id", "n_shingles", "sketch"), "id"))
    possible = _may_be_similar(F.col("a.sketch"), F.col("b.sketch"), F.col("a.n_shingles"), F.col("b.n_shingles"), percent, miss)
    smaller, larger = apart.where("inner").alias("a"), apart.alias("b")
    meet = F.expr("a.shingle = b.shingle and a.label != b.label and a.n_shingles <= b.n_shingles")
    both = smaller.join(larger, meet & _enough_left(percent) & possible)
    rest = confirmed(both.select(F.col("a.id").alias("u"), F.col("b.id").alias("v")))
    groups = connected_labels(links.unionByName(rest)).select(F.col("node").alias("first"), F.col("label").alias("component_id"))
    groups = firsts.join(groups, "first", "left").select("set_a", "set_b", F.coalesce("component_id", "first").alias("component_id"))
    own = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
    return signed.select("id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce(own, "id").alias("component_id"),
        F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"),
    )
