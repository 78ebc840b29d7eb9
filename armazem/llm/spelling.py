"""Group spelling variants: a rare word that is one edit away from a much more frequent one.

Comparing all words of a vocabulary is quadratic. Two words that differ by one edit share
half of either: cut one of them into two disjoint chunks, and the edit can change only one
of these. The other word offers its positional grams of the same length. An unchanged first
chunk stays where it is; an unchanged second one moves by the difference in length, one
place at most. So a word contributes two chunks, its partner the grams that lie within a
shift of one, and only words that meet there are compared.

The longer word of a pair is the one that is cut. Chunks grow with the word, so long
words, of which there are many, meet few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.session import cut_lineage

WORD = r"([A-Za-zÀ-ÿ]+)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Distinct words of all texts, with A-Z read as a-z, and their occurrences ``n``."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(WORD), F.lit(1))).alias("word"))
    # Lower case is made after the first count: of each distinct run once.
    counted = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _part(second: int, length: Column, moved: Column, text: Column) -> Column:
    """The first or second half of a word of ``length`` characters, as it lies in ``text`` when moved."""
    half = F.floor(length / 2).cast("int")
    start, size = (half + 1 + moved, length - half) if second else (F.lit(1), half)
    return F.struct(F.lit(second).alias("second"), length.alias("length"), F.substring(text, start, size).alias("chunk"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words ``(word, n, near, near_n)`` that differ by one inserted, deleted or replaced character.

    Each pair comes out in both directions. ``words`` has one row per word, of two
    characters or more, and its count ``n``.
    """
    size, none = F.length("word"), F.lit(0)
    chunks = words.select("word", "n", F.explode(F.array(_part(0, size, none, F.col("word")), _part(1, size, none, F.col("word")))).alias("key"))
    grams = F.array(*(_part(second, size + longer, F.lit(-longer), F.col("word")) for second in (0, 1) for longer in (0, 1)))
    offers = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(grams).alias("key"))
    # Words of equal length are cut both ways round; one of them is enough.
    once = (F.length("word") > F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(offers, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the last form. Each round doubles the steps taken."""
    paths = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = cut_lineage(paths.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if moved.where("_moved").isEmpty():
            return paths
        paths = moved.drop("_moved")


def group_spellings(docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Name the usual form of every word of the texts.

    Words are runs of Latin letters up to U+00FF, with A-Z read as a-z, of
    ``least_length`` characters or more (2 at least) and ``least_count`` occurrences or more
    in all texts together. Two words are near if they differ by one edit. The form of a word
    is the near word with the highest count (then the first in code-point order), if that is
    at least ``ratio`` times the word's own; else null.

    Returns one row per word: ``word``, ``n``, ``n_near`` (its near words), ``form``,
    ``form_n`` (count of the form) and ``root``, the last form when forms are followed from
    the word, which is the word itself if it has none. A form is more frequent than its word
    for any ``ratio`` above 1, so forms never run in circles.

    Null and empty texts have no words; an empty table gives no rows. Repeated rows count
    as often as they stand there. Other columns are not read.
    """
    words = cut_lineage(count_words(docs, text_column).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(near.where("form is not null"))
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
    )
