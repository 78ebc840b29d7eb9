"""Review text features: content tokens, top terms and lexicon sentiment.

Content tokens are exploded into rows and anti-joined with the broadcast
stop-word list; top terms are counted per (review, token) and ranked per
review. Sentiment needs no shuffle: the fixed lexicon is inlined as map
literals and each review is scored by an array expression, which also works
inside a stream. The whole text of every review is processed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions.labels import emotion_label
from armazem.functions.text import clean_text, tokens

NO_TERMS = "n/a"
MIN_TOKEN_LENGTH = 3
# Weight factor of a sentiment word right after a negator.
NEGATION = Decimal("-0.5")


def token_positions(df: DataFrame, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """(id, pos, token) for every white-space token of the cleaned text, pos from 0."""
    return df.select(id_col, F.posexplode(tokens(clean_text(text_col))).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def content_tokens(df: DataFrame, stopwords: DataFrame, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """Token occurrences that are not stop words and have at least three characters."""
    stop = stopwords.select(F.col("word").alias("token")).distinct()
    toks = token_positions(df, id_col, text_col).where(F.length("token") >= MIN_TOKEN_LENGTH)
    return toks.join(stop, "token", "left_anti").select(id_col, "pos", "token")


def top_terms(df: DataFrame, stopwords: DataFrame, n: int = 3, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """(id, top3termos): the n most frequent content tokens, ties by first position, joined by ', '."""
    counts = content_tokens(df, stopwords, id_col, text_col).groupBy(id_col, "token").agg(
        F.count(F.lit(1)).alias("_n"), F.min("pos").alias("_first")
    )
    ranked = counts.groupBy(id_col).agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("_k"), "_first", "token"))), 1, n).alias("_top")
    )
    terms = ranked.select(id_col, F.array_join(F.transform("_top", lambda x: x["token"]), ", ").alias("top3termos"))
    return (
        df.select(id_col)
        .join(terms, id_col, "left")
        .select(id_col, F.coalesce("top3termos", F.lit(NO_TERMS)).alias("top3termos"))
    )


def lexicon_maps(lexicon: DataFrame) -> tuple[Column, Column, Column, list[str]]:
    """Map literals word -> polarity, word -> intensity and word -> negator flag, and the words with a polarity.

    The lexicon is a fixed list of a few dozen words, inlined into the plan.
    """
    rows = lexicon.collect()

    def as_map(pairs, value_type):
        if not pairs:
            return F.create_map().cast(f"map<string,{value_type}>")
        return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v).cast(value_type))])

    pol = as_map([(r["word"], r["polarity"]) for r in rows if r["polarity"] is not None], "decimal(4,3)")
    inten = as_map([(r["word"], r["intensity"]) for r in rows if r["intensity"] is not None], "decimal(4,3)")
    neg = as_map([(r["word"], True) for r in rows if r["is_negator"]], "boolean")
    return pol, inten, neg, [r["word"] for r in rows if r["polarity"] is not None]


def sentiment_expression(text: Column | str, lexicon: DataFrame) -> Column:
    """Exact lexicon score of a text as a column expression (no shuffle), in [-1, 1].

    Tokens are the white-space tokens of the cleaned text, stop words kept. A
    token with a polarity weighs that polarity, times the intensity of a
    directly preceding intensifier, times -0.5 when the token before it
    (before the intensifier, if any) is a negator. The score is the mean
    weight, clipped; 0 when nothing matches.
    """
    pol, inten, neg, polar = lexicon_maps(lexicon)
    one = F.lit(Decimal("1.000")).cast("decimal(4,3)")
    text_col = F.col(text) if isinstance(text, str) else text

    def score(toks: Column) -> Column:
        def at(i: Column) -> Column:
            # 0-based element, null outside the array.
            return F.when((i >= 0) & (i < F.size(toks)), F.try_element_at(toks, i + 1))

        def weight(i: Column) -> Column:
            prev_int = F.try_element_at(inten, at(i - 1))
            neg_pos = F.when(prev_int.isNotNull(), i - 2).otherwise(i - 1)
            negated = F.coalesce(F.try_element_at(neg, at(neg_pos)), F.lit(False))
            factor = F.when(negated, F.lit(NEGATION).cast("decimal(4,3)")).otherwise(one)
            w = F.try_element_at(pol, at(i)) * F.coalesce(prev_int, one) * factor
            return w.cast("decimal(20,9)")

        # A set finds the few words that count; the maps are searched for those only.
        idx = F.transform(toks, lambda t, i: F.when(t.isin(polar), i))
        hits = F.filter(idx, lambda i: i.isNotNull())
        zero = F.lit(Decimal("0")).cast("decimal(38,9)")
        total = F.aggregate(hits, zero, lambda acc, i: (acc + weight(i)).cast("decimal(38,9)"))
        n = F.size(hits)
        # greatest/least skip nulls, so clip only when there is a mean.
        clipped = F.least(F.greatest(total / n, F.lit(Decimal("-1"))), F.lit(Decimal("1")))
        return F.when(n > 0, clipped).otherwise(F.lit(Decimal("0"))).cast("decimal(38,18)")

    # Bind the token array once (a one-element array mapped by a lambda), so the
    # tokeniser runs once per text however often the score refers to it.
    return F.element_at(F.transform(F.array(tokens(clean_text(text_col))), score), 1)


def sentiment_scores(df: DataFrame, lexicon: DataFrame, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """(id, score): the unrounded, clipped sentiment score of each row's text."""
    return df.select(id_col, sentiment_expression(F.col(text_col), lexicon).alias("score"))


def sentiment_polarity(df: DataFrame, lexicon: DataFrame, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """(id, polaridade): the score rounded half away from zero to two decimals."""
    return sentiment_scores(df, lexicon, id_col, text_col).select(
        id_col, F.round("score", 2).cast("decimal(8,2)").alias("polaridade")
    )


def emotion_labels(df: DataFrame, lexicon: DataFrame, id_col: str = "_id", text_col: str = "review") -> DataFrame:
    """(id, top3emocoes) from the unrounded score."""
    return sentiment_scores(df, lexicon, id_col, text_col).select(id_col, emotion_label("score").alias("top3emocoes"))
