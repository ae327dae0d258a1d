"""Text sinks: rows rendered as ``(a,b)`` or ``[a,b]`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_pair(a: Column, b: Column, brackets: str = "()") -> Column:
    """Render two values as one text line, NULL printing as ``null``."""
    left, right = brackets[0], brackets[1]
    return F.format_string(f"{left}%s,%s{right}", a, b)


def write_text_lines(df: DataFrame, path: str, value: str = "value", num_files: int | None = None,
                     key: str | None = None, sort_by: list | None = None) -> None:
    """Write the ``value`` column as text lines to a new folder; fail if it exists.

    ``num_files`` with ``key`` hash-partitions the output by that column, so each key lands
    in exactly one of ``num_files`` files. ``sort_by`` writes the lines in that total order:
    a range shuffle gives ordered part files, each sorted within, so the folder reads back in
    order.
    """
    out = df
    if sort_by is not None:
        out = out.orderBy(*sort_by)
    elif num_files is not None and key is not None:
        out = out.repartition(num_files, key)
    elif num_files is not None:
        out = out.repartition(num_files)
    out.select(F.col(value).alias("value")).write.mode("errorifexists").text(path)
