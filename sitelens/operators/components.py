"""Connected components of an undirected graph held as DataFrames.

Each round shrinks the graph. Every vertex picks, among those at most two steps away, the one
that comes first in a random order, and merges into it: edges get the picked vertices as their
new ends, and loops and repeated edges go. Two steps turn a star into one vertex at once, and an
order that is new in every round shortens chains by a fixed share on average. When no edge is
left, the picks are followed from the last round back to the first, and each component takes its
smallest id.

Picks and edges are written to the shared checkpoint folder every round (see ``RoundStore``),
so lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.iterative import RoundStore


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each linked pair once, as ``(a, b)`` with ``a < b``; loops are left out."""
    return (edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
            .where(F.col("a") < F.col("b")).distinct())


def pick_neighbours(edges: DataFrame, order: int) -> DataFrame:
    """``(id, pick)`` for every end of an edge: the first vertex within two steps, in a random order."""
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    links = edges.select(F.inline(both))
    own, other = (F.struct(F.xxhash64(c, F.lit(order)).alias("place"), F.col(c).alias("id")) for c in ("id", "other"))
    near = links.groupBy("id").agg(F.min(F.least(own, other)).alias("first"))
    passed = links.join(near.withColumnRenamed("id", "other"), "other").select("id", "first")
    return near.unionByName(passed).groupBy("id").agg(F.min("first")["id"].alias("pick"))


def merge_ends(edges: DataFrame, picks: DataFrame) -> DataFrame:
    """The edges between the picked vertices."""
    a = picks.select(F.col("id").alias("a"), F.col("pick").alias("src"))
    b = picks.select(F.col("id").alias("b"), F.col("pick").alias("dst"))
    return distinct_edges(edges.join(a, "a").join(b, "b"))


def connected_components(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex id; component is the smallest id it reaches.

    ``edges`` should only join vertices of ``vertices``; direction is ignored.
    """
    spark = vertices.sparkSession
    graphs, picked = RoundStore(spark, "components-edges"), RoundStore(spark, "components-picks", keep=None)
    rest, rounds = graphs.save(distinct_edges(edges, src, dst)), []
    while not rest.isEmpty():
        rounds.append(picked.save(pick_neighbours(rest, len(rounds))))
        rest = graphs.save(merge_ends(rest, rounds[-1]))
    found = vertices.select("id").distinct()
    if rounds:
        ends = rounds.pop()
        while rounds:
            later = ends.select(F.col("id").alias("pick"), F.col("pick").alias("last"))
            ends = rounds.pop().join(later, "pick", "left").select("id", F.coalesce("last", "pick").alias("pick"))
        ends = picked.save(ends)
        smallest = ends.groupBy("pick").agg(F.min("id").alias("component"))
        found = found.join(ends.join(smallest, "pick").select("id", "component"), "id", "left")
    else:
        found = found.withColumn("component", F.col("id"))
    labels = RoundStore(spark, "components").save(found.select("id", F.coalesce("component", "id").alias("component")))
    graphs.close()
    picked.close()
    return labels


def component_sizes(components: DataFrame, edges: DataFrame, src: str = "src") -> DataFrame:
    """Vertices and edges per component; every edge lies inside one component, so it is
    counted at its source. Repeated edges and loops count each time."""
    nv = components.groupBy("component").agg(F.count(F.lit(1)).alias("num_vertices"))
    ne = (edges.select(F.col(src).alias("id")).join(components, "id")
          .groupBy("component").agg(F.count(F.lit(1)).alias("num_edges")))
    return (nv.join(ne, "component", "left")
            .select("component", "num_vertices", F.coalesce("num_edges", F.lit(0)).cast("bigint").alias("num_edges")))
