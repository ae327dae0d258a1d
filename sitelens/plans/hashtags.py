"""Hashtag reports over the post table, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import hashtags as ht
from sitelens.sources.tables import read_table


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def hashtag_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return ht.tag_occurrences(_posts(spark, base_dir), keep=("post_id",)).select(
        "post_id", "created_at", "position", "tag")


def hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ht.tag_totals(_posts(spark, base_dir))


def hashtag_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ht.window_tag_counts(ht.tags_only(_posts(spark, base_dir), "created_at"), "created_at")


def hashtag_arrival_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows over arrival time: a redelivered post counts again when it arrives again."""
    return ht.window_tag_counts(ht.tags_only(_posts(spark, base_dir), "received_at"), "received_at")


def hashtag_window_top10(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return ht.rank_in_windows(hashtag_window_counts(spark, base_dir), k=k)


def hashtag_window_top10_arrival(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The top tags of windows over arrival time."""
    return ht.rank_in_windows(hashtag_arrival_windows(spark, base_dir), k=k)


def hashtag_window_rarest10(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return ht.rank_in_windows(hashtag_window_counts(spark, base_dir), k=k, ascending=True)


def approx_hashtag_heavy_hitters(spark: SparkSession, base_dir: str, support: float = 0.001,
                                 error: float = 0.0005) -> DataFrame:
    return ht.heavy_hitters(ht.tags_only(_posts(spark, base_dir)), support=support, error=error)


def hashtag_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tags are used together, and in how many posts."""
    return ht.tag_pairs(_posts(spark, base_dir))
