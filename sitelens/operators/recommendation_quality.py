"""How many of the recommended items people go on to like, for a factor model and for a popularity list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators import factor_model as fm
from sitelens.operators.ordering import with_position

RATED = ["user_id", "item_id"]


def split_by_time_digit(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (last digit of the time 0 to 5) and test rows (6 and 7); missing ratings are left out."""
    rated, digit = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")), F.pmod("ts", F.lit(10))
    return rated.where(digit <= 5), rated.where(digit.between(6, 7))


def liked_later(training: DataFrame, test: DataFrame, liked: float = 4) -> DataFrame:
    """``(user_id, item_id)`` of what a user liked in the test rows, going by the latest rating there, among
    the items of the training rows that the user did not rate in these."""
    last = test.groupBy(RATED).agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    return (last.where(F.col("rating") >= liked).select(RATED).join(training, "item_id", "left_semi")
            .join(training, "user_id", "left_semi").join(training, RATED, "left_anti"))


def popular_hits(training: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, relevant, popular_hits)``: how many relevant items are among the user's ``k`` most rated ones.

    No list is made: an item's place in a user's list is its place among all items, less the user's own
    items before it.
    """
    counts = training.groupBy("item_id").agg(F.count("*").alias("n"))
    places = with_position(counts, [F.desc("n"), F.asc("item_id")], "place").select("item_id", "place")
    seen = training.select(RATED).distinct().join(relevant, "user_id", "left_semi")
    marked = relevant.withColumn("own", F.lit(0)).unionByName(seen.withColumn("own", F.lit(1))).join(places, "item_id")
    before = F.sum("own").over(Window.partitionBy("user_id").orderBy("place"))
    asked = marked.withColumn("rank", F.col("place") - before).where(F.col("own") == 0)
    return asked.groupBy("user_id").agg(F.count("*").alias("relevant"), F.count_if(F.col("rank") <= k).alias("popular_hits"))


def recommendation_quality(training: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, relevant, popular_hits, model_items, model_hits)`` for every user with relevant items."""
    best = fm.recommend_unseen(fm.fit(training), training, k, users=relevant)
    hits = best.join(relevant.withColumn("hit", F.lit(1)), RATED, "left")
    lists = hits.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id")))["item_id"].alias("model_items"),
                                        F.count("hit").alias("model_hits"))
    return popular_hits(training, relevant, k).join(lists, "user_id").select(
        "user_id", "relevant", "popular_hits", "model_items", "model_hits")
