"""Rating reports, factor-model jobs and the movie recommendation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.operators import factor_model as fm
from sitelens.operators import ratings as rt
from sitelens.operators import recommendation_quality as rq
from sitelens.operators import similarity
from sitelens.session import scratch_path
from sitelens.sources.tables import read_table, table_path

PERSONAL_USER = 0


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.rating_stats(_ratings(spark, base_dir))


def ratings_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.ratings_per_item(_ratings(spark, base_dir))


def most_rated_items(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return rt.most_rated(_ratings(spark, base_dir), _movies(spark, base_dir), k=k)


def top_items_by_rating_sum(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return rt.top_by_rating_sum(_ratings(spark, base_dir), _movies(spark, base_dir), k=k)


def rating_candidates(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    return rt.rating_candidates(_ratings(spark, base_dir), _movies(spark, base_dir), seed=seed)


def personal_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.personal_ratings(read_table(spark, base_dir, "elicited_ratings"), user_id=PERSONAL_USER)


def rating_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.rating_splits(_ratings(spark, base_dir), personal_ratings(spark, base_dir))


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.split_counts(rating_splits(spark, base_dir))


def item_mean_baseline_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    preds = rt.item_mean_predictions(rating_splits(spark, base_dir))
    return rt.rmse_by_split(preds).select("split", "n", "rmse")


def rmse_set_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    preds = rt.item_mean_predictions(rating_splits(spark, base_dir), held_out=("validation",))
    return rt.set_difference_rmse(preds, preds)


def top_movies_per_genre(spark: SparkSession, base_dir: str, min_ratings: int = 50, k: int = 10) -> DataFrame:
    return rt.top_per_genre(_ratings(spark, base_dir), _movies(spark, base_dir), min_ratings, k)


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The similar-movies job over the tables of ``base_dir``, with its output in the scratch folder."""
    return similar_movies_job(spark, table_path(base_dir, "ratings"), table_path(base_dir, "movies"),
                              scratch_path(spark, "similar-movies"))


def similar_movies_job(spark: SparkSession, ratings_path: str, movies_path: str, output_path: str,
                       liked: float = 4.0, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies that the same people like, written as Parquet to a new folder."""
    likes = similarity.liked_items(spark.read.parquet(ratings_path), liked)
    titles = spark.read.parquet(movies_path).select(F.col("item_id").alias("similar_item_id"), "title")
    similar = similarity.similar_items(likes, k).join(titles, "similar_item_id", "left")
    (similar.select("item_id", "rank", "similar_item_id", "title", "common", "similarity")
     .write.mode("errorifexists").parquet(output_path))
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------- factor models

class SplitSet:
    """Training, validation and test rows, held in memory for the many fits that read them until ``release``."""

    def __init__(self, splits: DataFrame):
        cols = ["user_id", "item_id", "rating"]
        self.all = splits.persist()
        self.training, self.validation, self.test = (
            self.all.where(F.col("split") == split).select(*cols) for split in ("training", "validation", "test"))

    def release(self) -> None:
        """Free the memory. The rows can still be read, but then from their source."""
        self.all.unpersist()


def _split_set(spark: SparkSession, base_dir: str) -> SplitSet:
    return SplitSet(rating_splits(spark, base_dir))


def factor_model_fit(spark: SparkSession, base_dir: str, rank: int = 8, iterations: int = 10,
                     reg: float = 0.1, save_path: str | None = None) -> DataFrame:
    """Fit the default model on training and return its factors; optionally save it."""
    s = _split_set(spark, base_dir)
    model = fm.fit(s.training, rank=rank, iterations=iterations, reg=reg)
    s.release()
    if save_path:
        model.write().save(save_path)
    return fm.factors(model)


def factor_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _split_set(spark, base_dir)
    model = fm.fit(s.training)
    s.release()
    held = s.all.where(F.col("split").isin("test", "validation")).select("user_id", "item_id", "split", "rating")
    return fm.predict(model, held).select("user_id", "item_id", "split", "rating", "prediction")


def select_model(spark: SparkSession, base_dir: str) -> tuple[SplitSet, fm.Selection]:
    s = _split_set(spark, base_dir)
    return s, fm.grid_search(s.training, s.validation)


def factor_model_grid_search(spark: SparkSession, base_dir: str, save_path: str | None = None) -> DataFrame:
    """Validation errors of the grid. The best model is kept in ``save_path``, or in the scratch
    folder, for ``factor_model_test_rmse`` and ``recommendations_user0`` to load."""
    s, sel = select_model(spark, base_dir)
    s.release()
    fm.save_selection(sel, save_path or scratch_path(spark, "factor-model"))
    return sel.metrics


def factor_model_test_rmse(spark: SparkSession, base_dir: str, saved: str | None = None) -> DataFrame:
    """Test error of the model kept in ``saved``, or else of one chosen now."""
    if saved:
        s, sel = _split_set(spark, base_dir), fm.load_selection(spark, saved)
    else:
        s, sel = select_model(spark, base_dir)
    n, err = fm.rmse(fm.predict(sel.best_model, s.test))
    s.release()
    return fm.small_table(spark, [(sel.best_rank, sel.best_iterations, sel.best_lambda, n, err)],
                          "rank int, iterations int, lambda double, n_test bigint, test_rmse double")


def recommendations_user0(spark: SparkSession, base_dir: str, user_id: int = PERSONAL_USER, k: int = 50,
                          saved: str | None = None, exclude_rated: bool = False) -> DataFrame:
    """The best items for one user, by the model kept in ``saved`` or else by one chosen now; with
    ``exclude_rated`` only items that the user has not rated."""
    if saved:
        sel = fm.load_selection(spark, saved)
    else:
        s, sel = select_model(spark, base_dir)
        s.release()
    rated = rating_splits(spark, base_dir) if exclude_rated else None
    recs = fm.recommend_for_user(sel.best_model, user_id, k, rated)
    return rt.attach_titles(recs, _movies(spark, base_dir)).select("position", "item_id", "title", "score")


def recommendations_all_users(spark: SparkSession, base_dir: str, k: int = 10, output_path: str | None = None) -> DataFrame:
    """The best items for every user, stored for lookup in ``output_path`` or in the scratch folder."""
    s = _split_set(spark, base_dir)
    path = output_path or scratch_path(spark, "recommendations")
    model = fm.fit(s.training)
    s.release()
    write_recommendations(fm.recommend_all(model, k=k), path)
    return spark.read.parquet(path).select("user_id", "rank", "item_id", "score")


def write_recommendations(recs: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store recommendations for lookup by user: a folder for each hash bucket of the user id, as many
    as shuffles have partitions unless ``buckets`` says otherwise, sorted by user within."""
    buckets = buckets or int(recs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (recs.withColumns({"buckets": F.lit(buckets), "user_bucket": F.pmod(F.xxhash64("user_id"), F.lit(buckets))})
     .repartition(buckets, "user_bucket").sortWithinPartitions("user_bucket", "user_id", "rank")
     .write.mode("errorifexists").partitionBy("buckets", "user_bucket").parquet(path))


def stored_recommendations(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """One user's stored recommendations; only the folder of the user's bucket is read."""
    bucket = F.pmod(F.xxhash64(F.lit(user_id).cast("bigint")), F.col("buckets"))
    return (spark.read.parquet(path).where((F.col("user_bucket") == bucket) & (F.col("user_id") == user_id))
            .select("user_id", "rank", "item_id", "score"))


def unseen_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job for unseen items over the tables of ``base_dir``, with its table in the scratch folder."""
    return unseen_recommendations_job(spark, table_path(base_dir, "ratings"), table_path(base_dir, "elicited_ratings"),
                                      scratch_path(spark, "unseen-recommendations"))


def unseen_recommendations_job(spark: SparkSession, ratings_path: str, answers_path: str, output_path: str,
                               k: int = 10, report=print) -> DataFrame:
    """Recommend to every user the ``k`` items with the best scores among those they have not rated.

    The questionnaire answers join as user 0, unless the ratings hold such a user; then they are refused and
    reported. The table is written for lookups by ``stored_recommendations``, which reads one bucket of it.
    """
    ratings = spark.read.parquet(ratings_path)
    personal = rt.accept_personal(ratings, rt.personal_ratings(spark.read.parquet(answers_path), PERSONAL_USER),
                                  PERSONAL_USER, report)
    training = rt.rating_splits(ratings, personal).where(F.col("split") == "training").persist()
    seen = ratings.select("user_id", "item_id").unionByName(personal.select("user_id", "item_id"))
    write_recommendations(fm.recommend_unseen(fm.fit(training), seen, k), output_path)
    training.unpersist()
    return spark.read.parquet(output_path).select("user_id", "rank", "item_id", "score")


def recommendation_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality test over the ratings table, with its result in the scratch folder."""
    return recommendation_quality_job(spark, table_path(base_dir, "ratings"), scratch_path(spark, "recommendation-quality"))


def recommendation_quality_job(spark: SparkSession, ratings_path: str, output_path: str, liked: float = 4, k: int = 10,
                               report=print) -> DataFrame:
    """Count how many of a factor model's ``k`` best items, and of the ``k`` most rated ones, each user went on to
    rate at least ``liked``.

    Writes one row per user with such items to a new folder, and reports precision and recall of both lists.
    """
    training, test = rq.split_by_time_digit(spark.read.parquet(ratings_path))
    training = training.persist()
    relevant = rq.liked_later(training, test, liked).persist()
    rq.recommendation_quality(training, relevant, k).write.mode("errorifexists").parquet(output_path)
    training.unpersist()
    relevant.unpersist()
    table = spark.read.parquet(output_path)
    total = table.agg(F.sum("popular_hits").alias("popular"), F.sum("model_hits").alias("model"),
                      F.sum("relevant").alias("relevant"), F.sum(F.size("model_items")).alias("shown")).first()
    for name in ("model", "popular"):
        if total["relevant"]:
            report(f"{name}: precision {total[name] / total['shown']:.4f}, recall {total[name] / total['relevant']:.4f}")
    return table


# ---------------------------------------------------------------- text inputs and the job

RATING_TEXT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType())])
MOVIE_TEXT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType())])


def read_double_colon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``::``-delimited text with a fixed schema and quoting off."""
    return spark.read.csv(path, schema=schema, sep="::", quote="", escape="", header=False, mode="PERMISSIVE")


def movie_recommendation_job(spark: SparkSession, ratings_path: str, movies_path: str, answers: DataFrame,
                             output_path: str, k: int = 50, fmt: str = "text", report=print) -> DataFrame:
    """Choose a factor model by validation error and recommend ``k`` movies to one person.

    Reads ``::``-delimited ratings and movies (or Parquet with ``fmt="parquet"``); reports
    counts, the questionnaire candidates, split sizes, every model's validation error and
    the best model's test error; writes the recommendations as Parquet and returns them.
    """
    if fmt == "text":
        ratings = read_double_colon(spark, ratings_path, RATING_TEXT_SCHEMA)
        movies = read_double_colon(spark, movies_path, MOVIE_TEXT_SCHEMA)
    else:
        ratings, movies = spark.read.parquet(ratings_path), spark.read.parquet(movies_path)
    stats = rt.rating_stats(ratings).first()
    report(f"Got {stats['num_ratings']} ratings from {stats['num_users']} users on {stats['num_items']} movies.")
    for row in rt.rating_candidates(ratings, movies).orderBy("rank").toLocalIterator():
        report(f"Candidate {row['rank']}: {row['item_id']} {row['title']}")
    personal = rt.accept_personal(ratings, rt.personal_ratings(answers, user_id=PERSONAL_USER), PERSONAL_USER, report)
    s = SplitSet(rt.rating_splits(ratings, personal))
    sizes = {r["split"]: r["num_rows"] for r in rt.split_counts(s.all).collect()}
    report(f"Training: {sizes['training']}, Validation: {sizes['validation']}, Test: {sizes['test']}")
    sel = fm.grid_search(s.training, s.validation)
    for r in sel.metrics.orderBy("rank", "iterations", "lambda").collect():
        report(f"RMSE (validation) = {r['validation_rmse']} for rank {r['rank']}, lambda {r['lambda']}, "
               f"iterations {r['iterations']}")
    n, err = fm.rmse(fm.predict(sel.best_model, s.test))
    report(f"Best model: rank {sel.best_rank}, lambda {sel.best_lambda}, iterations {sel.best_iterations}; "
           f"test RMSE {err} over {n} ratings")
    s.release()
    recs = rt.attach_titles(fm.recommend_for_user(sel.best_model, PERSONAL_USER, k), movies)
    recs.select("position", "item_id", "title", "score").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
