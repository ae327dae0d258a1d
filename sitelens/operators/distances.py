"""Fewest steps from one vertex to all others along directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.iterative import RoundStore


def distances(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, steps)`` for every vertex that can be reached from the ids in ``start``, which have 0.

    Only the vertices found last are joined with the edges, and those seen before are taken out. Each
    round is written once, so there are as many rounds as steps to the farthest vertex.
    """
    spark = edges.sparkSession
    links = RoundStore(spark, "distances-edges").save(edges.select("src", "dst").distinct())
    rounds = RoundStore(spark, "distances", keep=None)
    latest, steps = rounds.save(start.select("id", F.lit(0).alias("steps")).distinct()), 0
    while not latest.isEmpty():
        steps += 1
        found = latest.select(F.col("id").alias("src")).join(links, "src").select(F.col("dst").alias("id")).distinct()
        seen = spark.read.parquet(*rounds.live).select("id")
        latest = rounds.save(found.join(seen, "id", "left_anti").select("id", F.lit(steps).alias("steps")))
    return spark.read.parquet(*rounds.live)
