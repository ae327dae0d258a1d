"""Article title normalisation and the 32-bit title hash used as a vertex id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296
_TWO_TO_31 = 2147483648


def java_string_hash(col: Column) -> Column:
    """Java ``String.hashCode`` of a string column, sign-extended to BIGINT.

    The hash is h = 31 * h + unit over UTF-16 code units, wrapping at 32 bits. The text is
    encoded as UTF-16BE and read four hex digits per unit; the fold runs modulo 2^32 and the
    unsigned result is mapped to a signed one. Everything stays a built-in expression.
    """
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_TO_32)),
    )
    return F.pmod(folded + _TWO_TO_31, F.lit(_TWO_TO_32)) - _TWO_TO_31


def title_key(title: Column) -> Column:
    """Normalised title: lower-cased (Unicode, locale-free) with every U+0020 removed."""
    return F.replace(F.lower(title), F.lit(" "), F.lit(""))


def title_id(title: Column) -> Column:
    """Vertex id of a title or link target: the Java string hash of its normalised key."""
    return java_string_hash(title_key(title))
