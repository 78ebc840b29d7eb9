"""Review path: validation, feedback rows with text features, and review facts.

Reviews are validated before feedback rows are made, so every feedback row
has its fact and no rejected review consumes a feedback id. The sentiment
score is computed once and feeds both the emotion label and the stored
polarity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.labels import emotion_label
from armazem.functions.numbers import coerce_whole
from armazem.functions.text import email_key
from armazem.operators.identity import resolve_by_email
from armazem.operators.keys import number_rows
from armazem.operators.lookups import UNKNOWN_DISTRICT
from armazem.operators.quality import first_failure
from armazem.operators.textmining import sentiment_expression, top_terms
from armazem.session import save_rows

NO_ZONE = "Cliente sem distrito ou Zona inexistente"
BAD_DATE = "Data invalida"
BAD_RATING = "Rating invalido"
UNKNOWN_PRODUCT = "Produto inexistente na Dimensao"

FACT_COLUMNS = ("produto_id", "cliente_id", "data", "zona_id", "feedback_id", "polaridade", "estrelas")


def validate_reviews(
    delta: DataFrame,
    registry: DataFrame,
    customers: DataFrame,
    zones: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Each extracted review with cliente_id, zona_id, estrelas and its first failing reason (or null)."""
    keyed = resolve_by_email(delta.withColumn("email_key", email_key("email")), registry)
    dist = customers.select("cliente_id", F.col("distrito").alias("_d"))
    z = zones.select(F.col("distrito").alias("_d"), "zona_id")
    known = products.select(F.col("produto_id").alias("id_produto")).distinct().withColumn("_found", F.lit(True))
    r = keyed.join(dist, "cliente_id", "left").join(z, "_d", "left").join(known, "id_produto", "left")
    r = r.withColumn("estrelas", coerce_whole("rating").cast("int"))
    reason = first_failure(
        [
            (NO_ZONE, F.col("cliente_id").isNull() | (F.col("_d") == UNKNOWN_DISTRICT) | F.col("zona_id").isNull()),
            (BAD_DATE, F.col("data_parsed").isNull()),
            (BAD_RATING, (F.col("estrelas") < 1) | (F.col("estrelas") > 5)),
            (UNKNOWN_PRODUCT, F.col("id_produto").isNull() | F.col("_found").isNull()),
        ]
    )
    return r.withColumn("reason", reason).drop("_d", "_found", "email_key")


@dataclass
class ReviewLoad:
    feedback: DataFrame  # feedback_id, top3termos, top3emocoes, _id
    facts: DataFrame
    rejects: DataFrame  # reviews with reason


def build_reviews(
    validated: DataFrame,
    stopwords: DataFrame,
    lexicon: DataFrame,
    last_feedback_id: int = 0,
) -> ReviewLoad:
    """Feedback rows numbered after ``last_feedback_id`` in (date, _id) order, and their facts."""
    ok = validated.where(F.col("reason").isNull())
    rejects = validated.where(F.col("reason").isNotNull())
    numbered = number_rows(ok, ["data_parsed", "_id"], "feedback_id", last_feedback_id)
    scored = numbered.withColumn("score", sentiment_expression("review", lexicon)).drop("review")
    # Saved once: feedback rows and facts both read it.
    enriched = save_rows(scored.join(top_terms(numbered.select("_id", "review"), stopwords), "_id"))
    feedback = enriched.select("feedback_id", "top3termos", emotion_label("score").alias("top3emocoes"), "_id")
    facts = enriched.select(
        F.col("id_produto").alias("produto_id"),
        "cliente_id",
        F.col("data_parsed").alias("data"),
        "zona_id",
        "feedback_id",
        F.round("score", 2).cast("decimal(8,2)").alias("polaridade"),
        "estrelas",
    )
    return ReviewLoad(feedback, facts, rejects)
