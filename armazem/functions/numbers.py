"""Numeric coercion and money rounding, exact and JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armazem.functions.text import strip

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN and infinities are excluded.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Unsigned digits that fit a bigint: the usual form, read without further patterns.
_DIGITS = r"^[0-9]{1,18}\z"

MONEY = "decimal(19,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_whole(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero; null when not a number."""
    s = strip(_c(c))
    digits = F.regexp_extract(s, r"^[+-]?[0-9]*", 0)
    whole = F.when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    scaled = s.try_cast("decimal(38,18)")
    scaled = F.when(scaled < 0, F.ceil(scaled)).otherwise(F.floor(scaled)).try_cast("bigint")
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint")).when(
        s.rlike(NUMBER_PATTERN), F.when(s.rlike("[eE]"), scaled).otherwise(whole)
    )


def coerce_whole(c: Column | str, default: int = 0) -> Column:
    """Like :func:`to_whole`, but null, empty or non-numbers become ``default``."""
    return F.coalesce(to_whole(c), F.lit(default).cast("bigint"))


def to_money(c: Column | str) -> Column:
    """Text read as an exact decimal and rounded half to even to cents; null if not a number."""
    s = strip(_c(c))
    # Digits past the 18th only matter as "more than nothing"; a last 1 says so without rounding up.
    exact = F.when(F.length(s) > 18, F.regexp_replace(s, r"(\.[0-9]{17})[0-9]*[1-9][0-9]*$", "$11")).otherwise(s)
    dec = F.when(s.rlike(NUMBER_PATTERN), exact.try_cast("decimal(38,18)"))
    return F.bround(dec, 2).cast(MONEY)


def round_money(c: Column | str) -> Column:
    """A decimal amount rounded half to even to cents."""
    return F.bround(_c(c), 2).cast(MONEY)
