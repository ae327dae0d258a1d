"""Items that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.partners import best_partners, packed_ids, packed_partners
from sitelens.operators.skew import join_in_parts


def liked_items(ratings: DataFrame, liked: float = 4.0) -> DataFrame:
    """``(user_id, item_id)`` where the user's latest rating of the item is at least ``liked``. Of several
    ratings at the same time the highest counts; missing ratings count as none."""
    rated = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    latest = rated.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    return latest.where(F.col("rating") >= liked).select("user_id", "item_id")


def similar_items(likes: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, similar_item_id, common, similarity)``: for each item the ``k`` items most similar to it.

    ``common`` users like both items, and ``similarity`` is their share of those who like at least one.
    Every pair of items that one user likes is counted. Only the users' lists are shuffled, never the pairs,
    so a user who likes very many items costs little more than the length of the list.
    """
    fans = likes.groupBy("item_id").agg(F.count("*").alias("fans"))
    liked = likes.join(fans, "item_id")
    item, size = F.col("item_id"), F.col("fans")
    met = join_in_parts(packed_ids(liked, "user_id", item, size), packed_partners(liked, "user_id", item, size), "user_id")
    return best_partners(met, k, share=True).select(
        F.col("a").alias("item_id"), "rank", F.col("b").alias("similar_item_id"), "common", F.col("score").alias("similarity"))
