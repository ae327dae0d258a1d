"""Field splitting and typing for delimited dump lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps write a missing value as a backslash followed by N.
DUMP_NULL = "\\N"

# Characters at or below U+0020, the set Java's String.trim removes.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An optional minus sign and ASCII digits, anchored at both ends of the field.
_SIGNED_DIGITS = r"\A-?[0-9]+\z"
_UNSIGNED_DIGITS = r"\A[0-9]+\z"


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields, trailing ones too."""
    return F.split(col, re.escape(sep), -1)


def split_drop_trailing(col: Column | str, sep: str) -> Column:
    """Split like Java's ``String.split``: empty fields at the end are dropped."""
    trimmed = F.regexp_replace(col, f"(?:{re.escape(sep)})+\\z", "")
    return F.split(trimmed, re.escape(sep), -1)


def nth_field(fields: Column, index: int, null_token: str | None = DUMP_NULL) -> Column:
    """0-based field of a split array; a missing or empty field, or the null token, is NULL."""
    value = F.get(fields, index)
    is_null = (value == "")
    if null_token is not None:
        is_null = is_null | (value == null_token)
    return F.when(~is_null, value)


def int32_field(value: Column, signed: bool = True) -> Column:
    """A 32-bit integer when the text is ASCII digits (with an optional leading minus when
    ``signed``) and fits; otherwise NULL. ``try_cast`` alone would accept spaces and signs."""
    pattern = _SIGNED_DIGITS if signed else _UNSIGNED_DIGITS
    return F.when(value.rlike(pattern), value.try_cast("int"))


def strip_control(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020, like Java's ``trim``."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_CONTROL_AND_SPACE))


def glob_to_like(glob: str) -> str:
    """Translate a shell glob with ``*`` and ``?`` into a SQL LIKE pattern (escape ``\\``).

    LIKE keeps the filter simple enough to push into the Parquet scan as prefix and suffix
    tests, where a regular expression would not be pushed."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
