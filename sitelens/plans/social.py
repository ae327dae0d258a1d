"""Social-graph reports and the per-person summary job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import circles
from sitelens.operators import components as cc
from sitelens.operators import social as sg
from sitelens.session import scratch_path
from sitelens.sources.tables import read_table, table_path

ADULT_AGE = 30


def _graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "people"), read_table(spark, base_dir, "likes")


def like_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    return sg.graph_vertices(people, likes)


def people_over_30(spark: SparkSession, base_dir: str, age: int = 30) -> DataFrame:
    people, _ = _graph(spark, base_dir)
    return people.where(F.col("age") > age).select("id", "name", "age")


def like_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    return sg.like_listing(likes, people)


def like_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    return sg.triplets(likes, people)


def people_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    return sg.with_degrees(sg.graph_vertices(people, likes), likes).select(
        "id", "name", "age", "in_degree", "out_degree")


def balanced_people(spark: SparkSession, base_dir: str) -> DataFrame:
    degrees = people_degrees(spark, base_dir)
    return (degrees.where(F.col("in_degree") == F.col("out_degree"))
            .select("id", "name", F.col("in_degree").alias("degree")))


def most_followed_people(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    return sg.most_followed(people, likes, k=k)


def oldest_follower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followed vertices with at least one follower of known age, and the oldest one."""
    people, likes = _graph(spark, base_dir)
    best = sg.oldest_followers(likes, people)
    return (best.join(people.select("id", "name"), "id", "left")
            .select("id", "name", "follower_id", "follower_name", "follower_age"))


def oldest_follower_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vertex, with its oldest follower or NULLs."""
    people, likes = _graph(spark, base_dir)
    vertices = sg.graph_vertices(people, likes)
    best = sg.oldest_followers(likes, people)
    return (vertices.join(best, "id", "left")
            .select("id", "name", "follower_id", "follower_name", "follower_age"))


def mean_follower_age(spark: SparkSession, base_dir: str) -> DataFrame:
    people, likes = _graph(spark, base_dir)
    vertices = sg.graph_vertices(people, likes)
    means = sg.mean_follower_ages(likes, people)
    return (vertices.join(means, "id", "left")
            .select("id", "name", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    "mean_follower_age"))


def triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours and triangles of every vertex, 0 where there are none."""
    people, likes = _graph(spark, base_dir)
    counts = circles.triangle_counts(likes)
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("neighbours", "triangles")]
    return sg.graph_vertices(people, likes).join(counts, "id", "left").select("id", "name", *zero)


def follow_suggestions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each person the ``k`` people most often liked by those they like."""
    people, likes = _graph(spark, base_dir)
    names = people.select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return (circles.follow_suggestions(likes, k).join(names, "suggested_id", "left")
            .select("id", "rank", "suggested_id", "suggested_name", "common"))


def _adults(spark: SparkSession, base_dir: str, age: int = ADULT_AGE) -> tuple[DataFrame, DataFrame]:
    people, likes = _graph(spark, base_dir)
    return sg.induced_subgraph(people, likes, F.col("age") >= age)


def adult_subgraph_edges(spark: SparkSession, base_dir: str, age: int = ADULT_AGE) -> DataFrame:
    return _adults(spark, base_dir, age)[1]


def adult_components(spark: SparkSession, base_dir: str, age: int = ADULT_AGE) -> DataFrame:
    kept, edges = _adults(spark, base_dir, age)
    return cc.connected_components(kept.select("id"), edges)


def component_sizes(spark: SparkSession, base_dir: str, age: int = ADULT_AGE) -> DataFrame:
    kept, edges = _adults(spark, base_dir, age)
    comps = cc.connected_components(kept.select("id"), edges)
    return cc.component_sizes(comps, edges)


# ---------------------------------------------------------------- summary job

def person_summary(people: DataFrame, likes: DataFrame, adult_age: int = ADULT_AGE) -> DataFrame:
    """One row per vertex: degrees, oldest follower, mean follower age and, for adults, the
    connected component among adults."""
    vertices = sg.graph_vertices(people, likes)
    with_deg = sg.with_degrees(vertices, likes)
    best = sg.oldest_followers(likes, people).select(
        "id", F.col("follower_id").alias("oldest_follower_id"),
        F.col("follower_name").alias("oldest_follower_name"), F.col("follower_age").alias("oldest_follower_age"))
    means = sg.mean_follower_ages(likes, people).select("id", "mean_follower_age")
    kept, edges = sg.induced_subgraph(people, likes, F.col("age") >= adult_age)
    comps = cc.connected_components(kept.select("id"), edges)
    return (with_deg.join(best, "id", "left").join(means, "id", "left").join(comps, "id", "left")
            .select("id", "name", "age", "in_degree", "out_degree", "oldest_follower_id",
                    "oldest_follower_name", "oldest_follower_age", "mean_follower_age", "component"))


def person_sentences(over_age: int = 30, adult_age: int = ADULT_AGE) -> Column:
    """What the report says of one row of the summary, as an array of ``(kind, message)``. NULL prints as
    ``null`` and the mean age as Java's ``Double.toString``, which is Spark's double-to-string cast."""
    say, name, mean = F.format_string, F.col("name"), F.col("mean_follower_age")
    balanced = "User %s, %s, likes and is liked by the same amount of people (%s)"
    sentences = {
        "over30": (F.col("age") > over_age, say("%s is %s years old", name, "age")),
        "liked": (F.lit(True), say("User %s is called %s and is liked by %s people", "id", name, "in_degree")),
        "balanced": (F.col("in_degree") == F.col("out_degree"), say(balanced, "id", name, "in_degree")),
        "oldest": (F.col("oldest_follower_id").isNotNull(),
                   say("%s is the oldest follower of %s (%s)", "oldest_follower_name", name, "oldest_follower_age")),
        "mean": (F.lit(True), F.when(mean.isNull(), say("%s doesn't have followers", name)).otherwise(
            say("%s's followers' average age is %s", name, mean.cast("string")))),
        "component": (F.col("age") >= adult_age, say("%s is in component %s", name, "component")),
    }
    said = [F.when(holds, F.struct(F.lit(kind).alias("kind"), text.alias("message"))) for kind, (holds, text) in sentences.items()]
    return F.filter(F.array(*said), lambda s: s.isNotNull())


def graph_messages(people: DataFrame, likes: DataFrame, summary: DataFrame, over_age: int = 30, strong_above: int = 5,
                   adult_age: int = ADULT_AGE) -> DataFrame:
    """The graph report as ``(kind, message)`` sentences, from one pass over the summary and one over the
    likes; ``adult_age`` is that of the summary."""
    listing = sg.like_listing(likes, people, strong_above).select(
        F.lit("like").alias("kind"),
        F.concat(F.format_string("%s likes %s", "src_name", "dst_name"),
                 F.when(F.col("strong"), F.lit(" !")).otherwise(F.lit(""))).alias("message"))
    return summary.select(F.inline(person_sentences(over_age, adult_age))).unionByName(listing)


def social_graph_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole report; the summary is saved in the scratch folder first."""
    people, likes = _graph(spark, base_dir)
    path = scratch_path(spark, "person-summary")
    person_summary(people, likes).write.parquet(path)
    return graph_messages(people, likes, spark.read.parquet(path))


def social_graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary job over the tables of ``base_dir``, with its reports in the scratch folder."""
    return social_graph_job(spark, table_path(base_dir, "people"), table_path(base_dir, "likes"),
                            scratch_path(spark, "social-graph"))


def social_graph_job(spark: SparkSession, people_path: str, likes_path: str, output_path: str) -> DataFrame:
    """Summarise a social graph per person and write the results under ``output_path``.

    ``summary/`` holds the per-person summary as Parquet. The three reports, people older
    than 30, positive likes (strong ones marked with `` !``), and people whose in-degree
    equals their out-degree, are written as text folders ``over30/``, ``likes/`` and
    ``balanced/``: they grow with the graph, so executors write them instead of the driver
    printing them. Returns the summary.
    """
    people = spark.read.parquet(people_path)
    likes = spark.read.parquet(likes_path)
    out = output_path.rstrip("/")
    person_summary(people, likes).write.mode("errorifexists").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    msgs = graph_messages(people, likes, summary)
    for kind in ("over30", "like", "balanced"):
        folder = "likes" if kind == "like" else kind
        msgs.where(F.col("kind") == kind).select(F.col("message").alias("value")).write.mode(
            "errorifexists").text(f"{out}/{folder}")
    return summary
