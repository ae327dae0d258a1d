"""Line-oriented dump readers.

Dumps arrive either as folders of text files (one record per line) or as a table of
``(file_name | shard, line_no, line)`` rows. Both are read into the same shape so that the
operators do not care which one they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.fields import glob_to_like


def _base_name(path_col):
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def read_dump_lines(spark: SparkSession, path: str, fmt: str = "text",
                    file_col: str = "file_name", glob: str | None = None) -> DataFrame:
    """Read dump lines as ``(file_col, line)`` plus ``line_no`` when the source keeps it.

    ``fmt="text"`` reads every file of a folder as text lines; the file name comes from the
    scan's metadata column, which costs nothing extra. ``fmt="parquet"`` reads a table that
    already has ``file_col``, ``line_no`` and ``line``. ``glob`` keeps only files (or rows
    of files) whose name matches: for text it is applied while listing files, for tables as
    a LIKE filter that reaches the Parquet scan.
    """
    if fmt == "text":
        reader = spark.read.format("text")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        df = reader.load(path)
        return df.select(_base_name(F.col("_metadata.file_path")).alias(file_col),
                         F.lit(None).cast("bigint").alias("line_no"),
                         F.col("value").alias("line"))
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if glob:
            df = df.where(F.col(file_col).like(glob_to_like(glob)))
        return df.select(file_col, "line_no", "line")
    raise ValueError(f"unknown dump format {fmt!r}")


def read_shard_lines(articles: DataFrame, glob: str = "part*1") -> DataFrame:
    """Rows of an articles table whose shard name matches a glob (``*`` any run, ``?`` one
    character, whole name, case-sensitive)."""
    return articles.where(F.col("shard").like(glob_to_like(glob))).select("shard", "line_no", "line")


def preview_file(lines: DataFrame, file_name: str, n: int = 2, file_col: str = "file_name") -> DataFrame:
    """The ``n`` first lines of one stored file, one row per line number.

    The file filter reaches the scan, so only that file's row groups are read; ``limit``
    after ordering becomes a top-k, not a global sort. A line stored twice appears once.
    """
    one_file = lines.where(F.col(file_col) == file_name).select("line_no", "line")
    return (one_file.groupBy("line_no").agg(F.min("line").alias("line"))
            .orderBy("line_no").limit(n))
