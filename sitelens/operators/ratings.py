"""Rating exports: statistics, popularity rankings, splits and error baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("training", "test", "validation")


def java_random_doubles(seed: int, n: int) -> list[float]:
    """The first ``n`` values of ``java.util.Random(seed).nextDouble()`` (a 48-bit LCG)."""
    mask = (1 << 48) - 1
    multiplier, increment = 0x5DEECE66D, 0xB
    state = (seed ^ multiplier) & mask
    out = []

    def next_bits(bits: int) -> int:
        nonlocal state
        state = (state * multiplier + increment) & mask
        return state >> (48 - bits)

    for _ in range(n):
        out.append(((next_bits(26) << 27) + next_bits(27)) * (1.0 / (1 << 53)))
    return out


def java_random_sample_positions(seed: int, n: int, fraction: float) -> list[int]:
    """1-based positions among ``n`` where successive draws fall below ``fraction``."""
    return [i + 1 for i, x in enumerate(java_random_doubles(seed, n)) if x < fraction]


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items, in one aggregate over all rows."""
    return ratings.agg(F.count(F.lit(1)).alias("num_ratings"),
                       F.count_distinct("user_id").alias("num_users"),
                       F.count_distinct("item_id").alias("num_items"))


def ratings_per_item(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("num_ratings"))


def attach_titles(top: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join titles onto a small ranked frame.

    Only the catalogue rows of the ranked items are picked out (a semi join against the
    broadcast ranked ids), so the catalogue is never shuffled whole for a few dozen rows.
    """
    wanted = movies.join(F.broadcast(top.select("item_id")), "item_id", "left_semi").select("item_id", "title")
    return top.join(wanted, "item_id", "left")


def _rank_top(df: DataFrame, value: str, k: int) -> DataFrame:
    """Top ``k`` by value descending then item ascending, ranked 1..k. The limit runs as a
    distributed top-k; the row number only sees the k survivors."""
    order = [F.col(value).desc(), F.col("item_id").asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 50) -> DataFrame:
    top = _rank_top(ratings_per_item(ratings), "num_ratings", k)
    return attach_titles(top, movies).select("rank", "item_id", "num_ratings", "title")


def top_by_rating_sum(ratings: DataFrame, movies: DataFrame, k: int = 50) -> DataFrame:
    sums = (ratings.groupBy("item_id").agg(F.sum("rating").alias("rating_sum"))
            .where(F.col("rating_sum").isNotNull()))
    top = _rank_top(sums, "rating_sum", k)
    return attach_titles(top, movies).select("rank", "item_id", "rating_sum", "title")


def rating_candidates(ratings: DataFrame, movies: DataFrame, pool: int = 50, fraction: float = 0.2,
                      seed: int = 0) -> DataFrame:
    """A fixed sample of the ``pool`` most-rated items to ask a new user about: the ranks
    where successive draws of ``java.util.Random(seed)`` fall below ``fraction``."""
    ranks = java_random_sample_positions(seed, pool, fraction)
    ranked = most_rated(ratings, movies, k=pool)
    return ranked.where(F.col("rank").isin(ranks)).select("rank", "item_id", "title")


def personal_ratings(answers: DataFrame, user_id: int = 0, keep_unseen: bool = False) -> DataFrame:
    """One person's questionnaire answers as ratings of user ``user_id``.

    The latest answer per item counts; an answer of 0 means "not seen" and is dropped
    unless ``keep_unseen``.
    """
    latest = answers.groupBy("item_id").agg(F.max_by("rating", "answered_at").alias("rating"))
    if not keep_unseen:
        latest = latest.where(F.col("rating") != 0)
    return latest.select(F.lit(user_id).cast("bigint").alias("user_id"), "item_id", "rating")


def accept_personal(ratings: DataFrame, personal: DataFrame, user_id: int = 0, report=print) -> DataFrame:
    """``personal``, or none of it if ``ratings`` already hold this user id, as the answers would then mix with
    those of somebody else. What is refused is reported."""
    if ratings.where(F.col("user_id") == user_id).isEmpty():
        return personal
    report(f"Refused {personal.count()} personal ratings: user {user_id} already has ratings.")
    return personal.limit(0)


def split_of(ts) -> F.Column:
    """Split by the last digit of the timestamp: 0-5 training, 6-7 test, 8-9 validation."""
    digit = F.pmod(ts, F.lit(10))
    return (F.when(digit <= 5, F.lit("training"))
            .when(digit <= 7, F.lit("test"))
            .otherwise(F.lit("validation")))


def rating_splits(ratings: DataFrame, personal: DataFrame | None = None) -> DataFrame:
    """Non-null ratings with their split; personal ratings join training with NULL ts."""
    split = (ratings.where(F.col("rating").isNotNull())
             .select("user_id", "item_id", "rating", "ts", split_of(F.col("ts")).alias("split")))
    if personal is not None:
        extra = personal.select("user_id", "item_id", "rating", F.lit(None).cast("bigint").alias("ts"),
                                F.lit("training").alias("split"))
        split = split.unionByName(extra)
    return split


def split_counts(splits: DataFrame) -> DataFrame:
    """Rows per split, always three rows."""
    names = splits.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("num_rows"))
    return (F.broadcast(names).join(counts, "split", "left")
            .select("split", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")))


def item_mean_predictions(splits: DataFrame, held_out: tuple[str, ...] = ("test", "validation")) -> DataFrame:
    """Predict each held-out rating by its item's mean training rating, falling back to the
    mean of all training ratings for items training lacks. Adds ``prediction``."""
    training = splits.where(F.col("split") == "training")
    global_mean = training.agg(F.avg("rating")).first()[0]
    item_means = training.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    rows = splits.where(F.col("split").isin(list(held_out)))
    return (rows.join(item_means, "item_id", "left")
            .withColumn("prediction", F.coalesce(F.col("item_mean"), F.lit(global_mean).cast("double")))
            .drop("item_mean"))


def rmse_by_split(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``rating`` per split, with n."""
    sq = F.pow(F.col("rating") - F.col("prediction"), 2)
    return predictions.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(sq)).alias("rmse"))


def set_difference_rmse(values: DataFrame, predicted: DataFrame) -> DataFrame:
    """The literal error formula: remove from the multiset of ``rating`` values every element
    equal to some predicted value (other duplicates stay), then the root mean square of
    what remains. ``n_remaining`` counts it; ``value`` is NULL if nothing remains. Ratings take few
    values, so each value is counted before any is removed."""
    predicted_set = predicted.select(F.col("prediction").alias("rating")).distinct()
    remaining = values.groupBy("rating").agg(F.count("*").alias("n"), F.count("rating").alias("known")).join(
        predicted_set, "rating", "left_anti")
    return remaining.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_remaining"),
                         F.sqrt(F.sum(F.col("known") * F.pow(F.col("rating"), 2)) / F.nullif(F.sum("known"), F.lit(0))).alias("value"))


def top_per_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    """``(genre, rank, item_id, title, num_ratings, mean_rating)``: the ``k`` best-rated movies of each genre with at
    least ``min_ratings`` ratings, by mean, then number of ratings, then id. Missing ratings don't count."""
    rated = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    means = (rated.groupBy("item_id").agg(F.count("*").alias("num_ratings"), F.avg("rating").alias("mean_rating"))
             .where(F.col("num_ratings") >= min_ratings))
    genres = F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")
    placed = movies.join(means, "item_id").select("item_id", "title", "num_ratings", "mean_rating", genres)
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("num_ratings"), "item_id")
    return (placed.where(~F.col("genre").isin("", "(no genres listed)")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("genre", "rank", "item_id", "title", "num_ratings", "mean_rating"))
