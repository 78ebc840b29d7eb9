"""Date parsing with explicit formats, and calendar attributes.

Parsing never guesses: each accepted form is a whole-text regular expression,
day first for the slash and dash forms, and an impossible date (30 February)
is null. The text is rebuilt as ISO and cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]" + _TIME + r")?\z"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_first(c: Column, pattern: str) -> Column:
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, "$3-$2-$1").try_cast("date"))


def parse_event_date(c: Column | str) -> Column:
    """Review and store sale dates.

    Accepts ``yyyy-mm-dd`` (optionally followed by 'T' or a space and a time,
    which is dropped), ``d/m/yyyy`` and ``d-m-yyyy`` with one- or two-digit
    day and month. Anything else is null.
    """
    s = _c(c)
    iso = F.when(s.rlike(_ISO), F.substring(s, 1, 10).try_cast("date"))
    return F.coalesce(iso, _day_first(s, _SLASH), _day_first(s, _DASH))


def parse_birth_date(c: Column | str) -> Column:
    """Store birth dates: strictly ``d-m-yyyy`` (one- or two-digit day and month)."""
    return _day_first(_c(c), _DASH)


def calendar_columns(c: Column | str) -> list[Column]:
    """English weekday name, ISO week, month, quarter and calendar (not ISO) year."""
    d = _c(c)
    return [
        F.date_format(d, "EEEE").alias("dia_semana"),
        F.weekofyear(d).cast("int").alias("semana"),
        F.month(d).cast("int").alias("mes"),
        F.quarter(d).cast("int").alias("trimestre"),
        F.year(d).cast("int").alias("ano"),
    ]
