"""Dealing rows out to shards on a ring, with a bound on the rows of each shard.

Every shard has many points on a ring of hash values. A key belongs to the next point clockwise from
its own hash. A shard takes its own keys first, in ring order, until it is full. Keys beyond that
continue clockwise to the next point whose shard has room. So no shard exceeds its bound, and when a
shard is added or removed, most keys stay where they are.

Keys need not be placed one by one: rows are sorted along the ring, and only the number of rows before
each point is needed to decide which stretches of the ring go to which shard.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import checkpoint_root

POINTS = 512  # of each shard on the ring


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, list[int]]:
    """The places of all points, ascending, and the shard of each."""
    def place(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8], "big", signed=True)

    placed = sorted((place(s, p), s) for s in range(shards) for p in range(points))
    return np.array([at for at, _ in placed], np.int64), [s for _, s in placed]


def shard_bounds(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows that each shard may take. Without slack, sizes differ by one at most."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def fill_ring(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """``(point, from, to, shard)``: which of the rows before each point go to which shard."""
    room, pieces, over = list(room), [], []

    def take(point: int, start: int, end: int, shard: int) -> int:
        stop = min(end, start + room[shard])
        if stop > start:
            room[shard] -= stop - start
            pieces.append((point, start, stop, shard))
        return stop

    for point, (count, shard) in enumerate(zip(counts, owners)):
        stop = take(point, 0, count, shard)
        if stop < count:
            over.append((point, stop, count))
    for point, start, end in over:
        at = point
        while start < end:
            at = (at + 1) % len(owners)
            start = take(point, start, end, owners[at])
    return pieces


def assign_shards(rows: DataFrame, shards: int = 16, key: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot``, the row's number in its shard, from 0.

    A shard takes at most ``(1 + slack)`` times the mean number of rows; more slack means that fewer keys
    move when the number of shards changes. Without slack, shards differ by one row at most. Rows with a
    null key lie together on the ring. A key that fills more than a shard is spread over several. Present
    columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    places, owners = ring(shards)

    @F.pandas_udf("int")
    def next_point(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy()) % len(places)).astype("int32")

    along = ["place", "key", "row_id"]  # the last deals out a key with very many rows
    ordered = (rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("place"), F.col(key).alias("key"),
                           F.monotonically_increasing_id().alias("row_id"))
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *along)
               .sortWithinPartitions(*along).select("row", next_point("place").alias("point")).checkpoint())
    numbered = ordered.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    # One stretch for each partition and each point of the ring at most.
    stretches = sorted(numbered.groupBy("part", "point").agg(F.count("*"), F.min("line")).collect(), key=lambda s: s[3])

    counts = [0] * len(owners)
    before = []
    for _, point, count, _ in stretches:
        before.append(counts[point])
        counts[point] += count
    pieces = fill_ring(counts, owners, shard_bounds(sum(counts), shards, slack))
    used, by_point = [0] * shards, {}
    for point, start, end, shard in pieces:
        by_point.setdefault(point, []).append((start, end, shard, used[shard]))
        used[shard] += end - start
    plan = []
    for (part, point, count, line), first in zip(stretches, before):
        for start, end, shard, slot in by_point[point]:
            low, high = max(start, first), min(end, first + count)
            if low < high:
                plan.append((part, point, line + low - first, line + high - first, shard, slot + low - start))
    table = spark.createDataFrame(plan, "part int, point int, low long, high long, shard int, slot long")
    placed = numbered.join(F.broadcast(table), ["part", "point"]).where((F.col("line") >= F.col("low")) & (F.col("line") < F.col("high")))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("slot") + F.col("line") - F.col("low")).alias("slot"))
