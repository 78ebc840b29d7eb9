"""Emotion labels of the feedback dimension."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotion labels by polarity band, strongest positive to strongest negative.
JOY = "Felicidade, Entusiasmo"
SATISFACTION = "Satisfação"
ANGER = "Raiva, Deceção"
SADNESS = "Tristeza"
NEUTRAL = "Neutro"


def emotion_label(score: Column | str) -> Column:
    """Label from the unrounded score: > 0.5, > 0, < -0.5, < 0, else neutral."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s > F.lit(Decimal("0.5")), F.lit(JOY))
        .when(s > 0, F.lit(SATISFACTION))
        .when(s < F.lit(Decimal("-0.5")), F.lit(ANGER))
        .when(s < 0, F.lit(SADNESS))
        .otherwise(F.lit(NEUTRAL))
    )
