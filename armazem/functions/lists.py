"""Python list literals stored in CSV cells, parsed JVM-side.

A store export keeps each basket as six parallel list literals such as
``[7, 9]`` or ``['Rato', None]``. A cell parses when it is, as a whole, a list
or tuple literal of strings (either quote style, backslash escapes), integers,
floats and ``None``, with an optional trailing comma. Otherwise (null, a bare
scalar, anything malformed such as ``[1, 2``) it gives an empty array.

Elements come back as text: strings as their value, numbers in shortest
form, ``None`` as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[^xuUN0-7])"
# Possessive groups keep the matcher from recursing, so lists and texts may have any length.
_SQ = rf"'(?:[^'\\]++|{_ESCAPE})*+'"
_DQ = rf'"(?:[^"\\]++|{_ESCAPE})*+"'
_EXP = r"[eE][+-]?[0-9]++"
# An integer other than zero has no leading zeros.
_NUM = rf"[+-]?(?:[0-9]*\.[0-9]++(?:{_EXP})?|[0-9]++\.(?:{_EXP})?|[0-9]++{_EXP}|0++|[1-9][0-9]*+)(?![0-9.])"
_ELEM = rf"(?:{_SQ}|{_DQ}|{_NUM}|None)"
_SEQ = rf"(?:\s*+{_ELEM}\s*+,)*+(?:\s*+{_ELEM}\s*+)?\s*+"
# A whole list literal, or a tuple literal (a single element needs its comma).
_LIST = rf"^\s*+\[{_SEQ}\]\s*+\z"
_TUPLE = rf"^\s*+\((?:(?:\s*+{_ELEM}\s*+,)++(?:\s*+{_ELEM}\s*+)?)?\s*+\)\s*+\z"
# Numbers whose text is already in its shortest form.
_SHORTEST = r"^-?(?:0|[1-9][0-9]*+)(?:\.(?:0|[0-9]*[1-9]))?\z"
_TOKEN = rf"{_SQ}|{_DQ}|{_NUM}|None"

# Escapes of one letter and what they stand for.
_LETTERS = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\\": "\\", "'": "'", '"': '"', "\n": ""}


def _escaped(part: Column) -> Column:
    """Value of one escape sequence; an unknown one stands for itself."""
    letter, rest = F.substring(part, 2, 1), F.substring(part, 3, 8)
    value = F.when(letter == "U", F.decode(F.unhex(rest), "UTF-32"))
    value = value.when(letter.isin("u", "x"), F.decode(F.unhex(F.lpad(rest, 4, "0")), "UTF-16BE"))
    value = value.when(letter.rlike("[0-7]"), F.decode(F.unhex(F.lpad(F.conv(F.substring(part, 2, 3), 8, 16), 4, "0")), "UTF-16BE"))
    for name, char in _LETTERS.items():
        value = value.when(letter == F.lit(name), F.lit(char))
    return value.otherwise(part)


def _unquote(e: Column) -> Column:
    inner = F.substring(e, F.lit(2), F.length(e) - 2)
    parts = F.regexp_extract_all(inner, F.lit(rf"[^\\]++|{_ESCAPE}"), 0)
    decoded = F.array_join(F.transform(parts, lambda p: F.when(p.startswith("\\"), _escaped(p)).otherwise(p)), "")
    return F.when(inner.contains("\\"), decoded).otherwise(inner)


def _number_text(e: Column) -> Column:
    plain = F.when(e.rlike("[eE]"), F.coalesce(e.try_cast("decimal(38,18)").cast("string"), e)).otherwise(e)
    plain = F.regexp_replace(F.regexp_replace(plain, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1")
    # Floats keep one digit on each side of the point.
    whole = F.regexp_replace(F.regexp_replace(plain, r"^(-?)\.", "$10."), r"(\.[0-9]*?)0+$", "$1")
    shortened = F.when(plain.contains("."), F.regexp_replace(whole, r"\.$", ".0")).otherwise(plain)
    return F.when(e.rlike(_SHORTEST), e).otherwise(shortened)


def parse_list(c: Column | str) -> Column:
    """Array of element texts of a list literal cell; [] when the cell does not parse."""
    cell = F.col(c) if isinstance(c, str) else c
    valid = cell.rlike(_LIST) | cell.rlike(_TUPLE)
    raw = F.regexp_extract_all(cell, F.lit(_TOKEN), 0)
    elems = F.transform(
        raw,
        lambda e: F.when(e == "None", F.lit(None).cast("string"))
        .when(e.startswith("'") | e.startswith('"'), _unquote(e))
        .otherwise(_number_text(e)),
    )
    return F.when(valid, elems).otherwise(F.array().cast("array<string>"))
