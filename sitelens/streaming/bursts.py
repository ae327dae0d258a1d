"""Hashtags that suddenly spread to many more authors.

The stream only notes who used which tag when, in files that Spark commits once per batch; it keeps no state,
so posts may come late or again. Bursts are found over these notes after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.fields import split_keep_empty
from sitelens.streaming.hashtags import read_post_stream
from sitelens.streaming.sinks import new_run_id

SLOT = 120  # seconds
SLOTS_BEFORE = 30
MIN_AUTHORS = 5
FACTOR = 3
USES = "slot long, tag string, author_id long"


def tag_uses(posts: DataFrame) -> DataFrame:
    """``(slot, tag, author_id)`` for each tag of each post, and once without a tag, so that every post shows."""
    seconds = F.unix_seconds("created_at")
    tags = F.filter(split_keep_empty(F.col("text"), " "), lambda word: word.startswith("#"))
    every = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_distinct(tags), F.array().cast("array<string>")))
    return posts.select((seconds - F.pmod(seconds, F.lit(SLOT))).alias("slot"), F.explode(every).alias("tag"), "author_id")


def find_bursts(uses: DataFrame) -> DataFrame:
    """``(tag, burst_start, burst_end, peak_authors)`` for each unbroken run of slots in which a tag surges.

    It surges with at least five authors and more than three times their mean over the thirty slots before,
    in which it may be absent. The first thirty slots of all posts are not judged.
    """
    first = uses.agg(F.min("slot")).first()[0] or 0
    authors = (uses.where(F.col("tag").isNotNull()).distinct().groupBy("tag", "slot").agg(F.count("*").alias("authors")))
    order = Window.partitionBy("tag").orderBy("slot")
    earlier = F.coalesce(F.sum("authors").over(order.rangeBetween(-SLOTS_BEFORE * SLOT, -SLOT)), F.lit(0))
    surging = (authors.withColumn("earlier", earlier)
               .where((F.col("authors") >= MIN_AUTHORS) & (SLOTS_BEFORE * F.col("authors") > FACTOR * F.col("earlier"))
                      & (F.col("slot") >= first + SLOTS_BEFORE * SLOT)))
    runs = surging.withColumn("run", F.col("slot") - SLOT * F.row_number().over(order))
    return runs.groupBy("tag", "run").agg(
        F.timestamp_seconds(F.min("slot")).alias("burst_start"), F.timestamp_seconds(F.max("slot") + SLOT).alias("burst_end"),
        F.max("authors").alias("peak_authors")).drop("run")


def hashtag_bursts_job(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Take in the posts that have arrived since the last run, and report the bursts of all posts so far.

    Run it again with the same paths to go on from the checkpoint, also after a stop within a run. Notes are kept
    under ``output_path/uses``; each run writes its bursts to a new folder under ``output_path/bursts``.
    """
    root = output_path.rstrip("/")
    query = (tag_uses(read_post_stream(spark, input_path, files_per_batch)).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint_path).trigger(availableNow=True)
             .start(f"{root}/uses"))
    query.awaitTermination()
    result = f"{root}/bursts/{new_run_id()}"
    find_bursts(spark.read.schema(USES).parquet(f"{root}/uses")).write.mode("errorifexists").parquet(result)
    return spark.read.parquet(result)
