"""Unnormalised PageRank over DataFrames.

Every vertex starts at ``initial`` and each round computes, for all vertices at once,
``r(v) = reset + (1 - reset) * sum over edges u->v of r(u) / outdeg(u)``. Out-degree counts
edges, repeats included; a vertex without out-edges loses its mass; nothing is normalised.

Plan per round: parallel edges are collapsed once into ``(src, dst, share)`` with share =
multiplicity / outdeg(src), hash-partitioned by ``src`` and persisted. The round state only
holds vertices with incoming edges (every other vertex is at ``reset`` after the first
round), keyed and partitioned by id; joining it to the edge table on ``src`` and summing per
``dst`` is one shuffle of partial sums, pre-aggregated in every task, so a hub's incoming
mass never travels as one row per edge. The state is written to the shared checkpoint
folder every few rounds (see ``RoundStore``), keeping lineage short and recovery local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.iterative import RoundStore, fixed_plans


class NoConvergence(RuntimeError):
    """Raised when ranks do not settle within the iteration budget."""


def edge_shares(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(src, dst, share)`` with share = edges src->dst / edges out of src."""
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    multiplicity = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    outdeg = F.sum("m").over(Window.partitionBy("src"))
    return multiplicity.repartition(n, "src").select("src", "dst", (F.col("m") / outdeg).alias("share"))


def _step(state: DataFrame | None, shares: DataFrame, reset: float, start: float) -> DataFrame:
    """One round: ``(id, rank)`` for every vertex with an incoming edge."""
    if state is None:
        source_rank = F.lit(float(start))
        joined = shares
    else:
        joined = shares.join(state.select(F.col("id").alias("src"), F.col("rank").alias("r")), "src", "left")
        source_rank = F.coalesce(F.col("r"), F.lit(float(reset)))
    sums = joined.groupBy(F.col("dst").alias("id")).agg(F.sum(source_rank * F.col("share")).alias("s"))
    return sums.select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("rank"))


def _complete(vertices: DataFrame, state: DataFrame | None, reset: float, start: float) -> DataFrame:
    default = float(start) if state is None else float(reset)
    ids = vertices.select("id").distinct()
    if state is None:
        return ids.select("id", F.lit(default).alias("rank"))
    return ids.join(state, "id", "left").select("id", F.coalesce("rank", F.lit(default)).alias("rank"))


def static_pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 5, reset: float = 0.15,
                    initial: float | None = None, save_every: int = 5) -> DataFrame:
    """``(id, rank)`` for every vertex after exactly ``iterations`` rounds; ``initial``
    defaults to ``reset``. The state is written out every ``save_every`` rounds."""
    spark = vertices.sparkSession
    store = RoundStore(spark, "pagerank")
    start = reset if initial is None else initial
    shares = edge_shares(edges).persist()
    state = None
    with fixed_plans(spark):
        for i in range(1, iterations + 1):
            state = _step(state, shares, reset, start)
            if i % save_every == 0 or i == iterations:
                state = store.save(state)
    shares.unpersist()
    return _complete(vertices, state, reset, start)


def converged_pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tolerance: float = 1e-7,
                       max_iterations: int = 2000, check_every: int = 10) -> DataFrame:
    """``(id, rank)`` at the fixed point of the same update.

    Iteration stops once no rank changes by more than ``tolerance * reset`` in a round. What
    later rounds still add solves the same equation with at most that change in the place of
    ``reset``, so every rank is then within a share of ``tolerance`` of its fixed point,
    whatever the number of vertices. This is checked every ``check_every`` rounds, when the
    state is written out.
    """
    spark = vertices.sparkSession
    store = RoundStore(spark, "pagerank-fixpoint", keep=3)
    shares = edge_shares(edges).persist()
    with fixed_plans(spark):
        ranks = _iterate_to_fixpoint(vertices, shares, store, reset, tolerance, max_iterations, check_every)
    shares.unpersist()
    return ranks


def _iterate_to_fixpoint(vertices, shares, store, reset, tolerance, max_iterations, check_every):
    """Power iteration with a rigorous stop and an extrapolation step.

    The stopping bound holds after any starting vector. That leaves room to speed convergence: two consecutive checked rounds give the observed
    contraction ratio q = |x2 - x1| / |x1 - x0|, and the vector is moved to
    x2 + (x2 - x1) * q / (1 - q), where a geometrically shrinking error would end up. The
    next rounds run from there and the bound decides when to stop.
    """
    state = _step(None, shares, reset, reset)
    previous_delta = None
    for i in range(2, max_iterations + 1):
        new = _step(state, shares, reset, reset)
        phase = i % check_every
        if phase not in (0, 1):
            state = new
            continue
        # Both states cover the vertices with incoming edges; all others stay at reset.
        paired = store.save(
            new.join(state.select("id", F.col("rank").alias("old")), "id", "full")
            .select("id", F.coalesce("rank", F.lit(reset)).alias("rank"), F.coalesce("old", F.lit(reset)).alias("old")))
        change = F.abs(F.col("rank") - F.col("old"))
        delta, largest = (x or 0.0 for x in paired.agg(F.sum(change), F.max(change)).first())
        if largest <= tolerance * reset:
            return _complete(vertices, paired.select("id", "rank"), reset, reset)
        state = paired.select("id", "rank")
        if phase == 1 and previous_delta:
            ratio = delta / previous_delta
            if 0.0 < ratio < 1.0:
                push = ratio / (1.0 - ratio)
                state = store.save(paired.select(
                    "id", (F.col("rank") + (F.col("rank") - F.col("old")) * F.lit(push)).alias("rank")))
        previous_delta = delta if phase == 0 else None
    raise NoConvergence(f"PageRank did not converge in {max_iterations} rounds")
