"""Who is close to whom in a social graph: triangles and people that friends like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.components import distinct_edges
from sitelens.operators.iterative import RoundStore
from sitelens.operators.partners import best_partners, known_partners, packed_ids, packed_partners
from sitelens.operators.skew import join_in_parts


def triangle_counts(likes: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` for every vertex with a neighbour; direction, repeats and loops don't matter.

    Every tie points from its end with fewer neighbours to the other. So even a celebrity has few
    outgoing ties, at most the root of twice the number of ties, and each triangle is found once, at
    the vertex with two outgoing ties.
    """
    spark = likes.sparkSession
    store = RoundStore(spark, "triangles")
    ties = store.save(distinct_edges(likes))
    degrees = ties.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours"))
    place = F.struct("neighbours", "id")
    ends = (ties.join(degrees.select(F.col("id").alias("a"), place.alias("pa")), "a")
            .join(degrees.select(F.col("id").alias("b"), place.alias("pb")), "b"))
    pointed = store.save(ends.select(F.least("pa", "pb").alias("low"), F.greatest("pa", "pb").alias("high"))
                         .select(F.col("low.id").alias("x"), F.col("high.id").alias("y"), "high"))
    first = pointed.select("x", "y", F.col("high").alias("near"))
    second = pointed.select("x", F.col("y").alias("z"), F.col("high").alias("far"))
    closing = pointed.select(F.col("x").alias("y"), F.col("y").alias("z"))
    triangles = first.join(second, "x").where(F.col("near") < F.col("far")).select("x", "y", "z").join(closing, ["y", "z"])
    counts = triangles.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    return degrees.join(counts, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def follow_suggestions(likes: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, suggested_id, common)``: for each person the ``k`` others that most of those they like
    like in turn, without themselves and those they like already; equal counts by ascending id.

    Someone with very many followers links each of them to everyone they like themselves. These pairs are
    counted where they arise; only the lists of likes are shuffled.
    """
    pairs = likes.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    followers = packed_ids(pairs.withColumnRenamed("dst", "via"), "via", F.col("src"))
    onward = packed_partners(pairs.withColumnRenamed("src", "via"), "via", F.col("dst"))
    met = join_in_parts(followers, onward, "via").drop("via").withColumn("known", F.lit(False))
    return best_partners(met.unionByName(known_partners(onward, "via")), k).select(
        F.col("a").alias("id"), "rank", F.col("b").alias("suggested_id"), "common")
