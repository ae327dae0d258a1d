"""Joins whose output per key is the product of both sides, with very common keys shared out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 10_000  # of one key on the left that a task joins


def join_in_parts(left: DataFrame, right: DataFrame, key: str, most: int = ROWS) -> DataFrame:
    """Inner join on ``key``. The left rows of a key with more than ``most`` of them are dealt out to several
    parts by hash, and the right rows of that key go to each part. Other keys stay whole. The left rows
    should differ from each other, as equal ones share a part."""
    parts = (left.groupBy(key).agg(F.ceil(F.count("*") / most).alias("__parts")).where(F.col("__parts") > 1))
    of_key = F.coalesce("__parts", F.lit(1))
    dealt = (left.join(parts, key, "left")
             .withColumn("__part", F.pmod(F.xxhash64(*left.columns), of_key)).drop("__parts"))
    repeated = (right.join(parts, key, "left")
                .withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), of_key - 1))).drop("__parts"))
    return dealt.join(repeated, [key, "__part"]).drop("__part")
