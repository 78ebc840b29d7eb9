"""String column functions: white space, sentinels, e-mail keys, names, review text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. White space is trimmed without a regular expression, as every
cell passes through it. Regular expressions use ``(?U)`` where Python's Unicode
semantics matter: Java's plain ``\\s`` and ``\\w`` are ASCII-only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode white space, which
# includes the four ASCII separators \x1c-\x1f there).
_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder texts that mean "no value" in the online customer table.
CUSTOMER_SENTINELS = ("", "nan", "none", "n/a")
# Placeholders for product text and store e-mails (no "n/a").
PRODUCT_SENTINELS = ("", "nan", "none")
# Placeholders for store gender and store product text.
SHORT_SENTINELS = ("", "nan")
# E-mail values that never identify a person when used as a match key.
EMAIL_KEY_SENTINELS = ("", "nan", "none", "n/a", "sem email", "desconhecido")

# Width of text columns in the warehouse.
TEXT_WIDTH = 45


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode space, tab or newline)."""
    return F.btrim(_c(c), F.lit(_SPACE))


def nullify(c: Column | str, values: Iterable[str]) -> Column:
    """Whole-cell, case-sensitive match of a placeholder becomes null."""
    col = _c(c)
    return F.when(col.isin(list(values)), F.lit(None).cast("string")).otherwise(col)


def email_key(c: Column | str) -> Column:
    """Normalised e-mail used to match people: stripped, lower-cased, placeholders null."""
    return nullify(F.lower(strip(c)), EMAIL_KEY_SENTINELS)


def email_value(c: Column | str, sentinels: Iterable[str] = CUSTOMER_SENTINELS) -> Column:
    """E-mail as stored in a dimension: stripped, lower-cased, given placeholders null."""
    return nullify(F.lower(strip(c)), sentinels)


def cut(c: Column | str, width: int = TEXT_WIDTH) -> Column:
    """First ``width`` characters (code points) of a string."""
    return F.substring(_c(c), 1, width)


def compose_name(first: Column | str, last: Column | str, width: int = TEXT_WIDTH) -> Column:
    """First name, one space, last name; stripped, cut to ``width``; empty becomes null."""
    joined = F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))
    name = cut(strip(joined), width)
    return F.when(name == "", F.lit(None).cast("string")).otherwise(name)


def clean_text(c: Column | str) -> Column:
    """Review text for term extraction.

    Null becomes ''. Lower-case, delete decimal digits, then delete every
    character that is not a letter, a number, '_' or white space. Nothing is
    replaced by a space, so 'Wi-Fi' becomes 'wifi'; accents stay.
    """
    lowered = F.lower(F.coalesce(_c(c), F.lit("")))
    return F.regexp_replace(lowered, r"(?U)[\p{Nd}[^\p{L}\p{N}_\s]]+", "")


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_c(c), F.lit(r"(?U)[^\s]+"), 0)


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of each word, lower-case the rest."""
    return F.initcap(_c(c))
