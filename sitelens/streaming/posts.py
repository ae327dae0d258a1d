"""Removing redelivered and repeated posts from a post stream.

A post may arrive again at any time later (same ``post_id``, later ``received_at``) or be
stored twice. Each post is emitted once, as its first arrival in the batch that brings it.

What has been emitted is also the memory: every batch is compared with the rows that earlier
batches wrote. They are stored by range of the id, and ids grow with time, so a batch reads
only the ranges that its own posts fall into. Nothing expires, and no row is too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.streaming.hashtags import POST_SCHEMA
from sitelens.streaming.sinks import new_run_id, read_written

# Posts whose ids agree above this bit are stored together.
RANGE_BITS = 42
NO_ID = -1
COLUMNS = [f.name for f in POST_SCHEMA.fields]
STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_SCHEMA.fields)
PARTITIONS = {"id_range": "bigint", "batch_id": "bigint", "run": "string"}


def _id_range() -> Column:
    return F.coalesce(F.shiftright("post_id", RANGE_BITS), F.lit(NO_ID))


def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post: the one received first (a missing time counts as last)."""
    rest = [c for c in COLUMNS if c not in ("post_id", "received_at")]
    first = F.min(F.struct(F.col("received_at").isNull().alias("unknown"), "received_at", *rest)).alias("first")
    return posts.groupBy("post_id").agg(first).select(
        *[F.col(c) if c == "post_id" else F.col(f"first.{c}").alias(c) for c in COLUMNS])


class FirstArrivalLog:
    """``foreachBatch`` handler that adds the posts no earlier batch has written.

    A batch repeated after a restart is compared with the batches before it only. Reading takes
    the latest run of each batch, so its rows count once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.run = new_run_id()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = first_arrivals(batch).withColumn("id_range", _id_range()).persist()
        touched = [r[0] for r in arrived.select("id_range").distinct().collect()]
        earlier = read_written(spark, self.path, STORED, PARTITIONS).where(
            F.col("id_range").isin(touched) & (F.col("batch_id") < int(batch_id))).select(
            F.col("post_id").alias("known_id"))
        new = arrived.join(earlier, F.col("post_id").eqNullSafe(F.col("known_id")), "left_anti")
        (new.withColumns({"batch_id": F.lit(int(batch_id)).cast("bigint"), "run": F.lit(self.run)})
         .write.mode("append").partitionBy(*PARTITIONS).parquet(self.path))
        arrived.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        rows = read_written(spark, self.path, STORED, PARTITIONS)
        latest = rows.groupBy("batch_id").agg(F.max("run").alias("run"))
        # One row per batch. Dealt out by batch, all posts of a batch would go to one task.
        return rows.join(F.broadcast(latest), ["batch_id", "run"], "left_semi").select(*COLUMNS)


def run_dedupe(posts: DataFrame, sink_path: str, checkpoint_path: str, trigger: str | None = None, wait: bool = True):
    """Write each post of the stream once to ``sink_path``; a restarted query goes on where it stopped."""
    writer = posts.writeStream.foreachBatch(FirstArrivalLog(sink_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def deduplicated_posts(spark: SparkSession, sink_path: str) -> DataFrame:
    return FirstArrivalLog(sink_path).read(spark)
