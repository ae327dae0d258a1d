"""The raw input tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each table carries, in stored order.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "pagecounts": ("file_name", "line_no", "line"),
    "posts": ("post_id", "created_at", "received_at", "author_id", "lang", "text"),
    "ratings": ("user_id", "item_id", "rating", "ts"),
    "movies": ("item_id", "title", "genres"),
    "elicited_ratings": ("item_id", "rating", "answered_at"),
    "people": ("id", "name", "age"),
    "likes": ("src", "dst", "weight"),
    "articles": ("shard", "line_no", "line"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table. Later selects and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
