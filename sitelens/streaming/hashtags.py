"""Streaming hashtag windows and the trending-tags job.

Posts are read as an unbounded stream with a declared schema. Counting uses the same tag
extraction and epoch-aligned sliding windows as the batch reports, so after the stream has
consumed a table its final state equals the batch count over that table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.operators import hashtags as ht
from sitelens.streaming.sinks import AppendLog, CurrentFolders, UpsertLog

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

WINDOW_KEYS = ["window_start", "tag"]
COUNTS = "window_start timestamp, window_end timestamp, tag string, count bigint"


def read_post_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1,
                     fmt: str = "parquet") -> DataFrame:
    """A folder of post files as a stream, oldest file first, ``files_per_batch`` per batch."""
    reader = spark.readStream.schema(POST_SCHEMA).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def windowed_counts(posts: DataFrame, lateness: str | None = None, time_col: str = "created_at") -> DataFrame:
    """Tag counts per sliding window of a post stream. Every post counts, however late; state
    holds one row per window and tag, like the result. With ``lateness``, windows that ended
    longer ago than that before the newest post are dropped, and so are later posts for them."""
    watermarked = posts.withWatermark(time_col, lateness) if lateness else posts
    return ht.window_tag_counts(ht.tags_only(watermarked, time_col), time_col)


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_window_counts(posts: DataFrame, sink_path: str, checkpoint_path: str, lateness: str | None = None,
                      trigger: str | None = None, wait: bool = True):
    """Maintain window counts in an upsert sink: update mode emits each batch's changed
    (window, tag) counts, the sink keeps them per batch, and ``UpsertLog.current`` reads
    the latest. Offsets and window state are checkpointed to ``checkpoint_path``, so a
    restarted query resumes without losing or double counting input. ``trigger`` is a
    processing-time interval such as ``"1 second"``; by default the query drains what is
    available and stops."""
    sink = UpsertLog(sink_path, WINDOW_KEYS, COUNTS)
    writer = (windowed_counts(posts, lateness).writeStream.outputMode("update")
              .foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint_path))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def current_window_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return (UpsertLog(sink_path, WINDOW_KEYS, COUNTS).current(spark)
            .select("window_start", "window_end", "tag", "count"))


def run_watermarked_counts(posts: DataFrame, sink_path: str, checkpoint_path: str, delay: str = "10 minutes",
                           trigger: str | None = None, wait: bool = True):
    """Append mode: each window is emitted once, when the watermark (newest post time minus
    ``delay``) passes its end; posts older than the watermark are dropped."""
    sink = AppendLog(sink_path, COUNTS)
    writer = (windowed_counts(posts, delay).writeStream.outputMode("append")
              .foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint_path))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def emitted_watermarked_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return AppendLog(sink_path, COUNTS).read(spark).select("window_start", "window_end", "tag", "count")


# ---------------------------------------------------------------- trending job

class TrendingWriter:
    """``foreachBatch`` handler of the trending job.

    Per batch it (1) appends the changed counts to a count log partitioned by window end,
    (2) re-reads only the touched windows' partition folders, takes their latest counts and
    ranks the top ``k``, (3) puts the ``(count,tag)`` lines of each touched window end in its folder
    ``window_end_ms=E``, which holds only the current list, and (4) passes each touched window's
    top list to ``report`` (one collect of at most ``k`` rows per touched window). A replayed batch
    writes identical content.
    """

    def __init__(self, counts_path: str, output_path: str, k: int = 10,
                 report: Callable[[object, list], None] | None = None):
        self.log = UpsertLog(counts_path, WINDOW_KEYS, COUNTS, partition_by=["window_end_ms"])
        self.lists = CurrentFolders(output_path, "window_end_ms")
        self.k = k
        self.report = report

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("window_end_ms", F.unix_millis("window_end")).persist()
        touched = [r[0] for r in changed.select("window_end_ms").distinct().collect()]
        if not touched:
            changed.unpersist()
            return
        self.log.write_batch(changed, batch_id)
        changed.unpersist()
        log = self.log.read_log(spark, touched)
        top = ht.rank_in_windows(self.log.current(spark, log), k=self.k).persist()
        self.lists.write_batch(top.select(F.unix_millis("window_end").alias("window_end_ms"), "rank",
                                          F.format_string("(%s,%s)", "count", "tag").alias("value")))
        if self.report is not None:
            by_window: dict = {}
            for row in top.orderBy("window_end", "rank").collect():
                by_window.setdefault(row["window_end"], []).append(row)
            for end, rows in by_window.items():
                self.report(end, rows)
        top.unpersist()


def trending_hashtags_job(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                          k: int = 10, lateness: str | None = None, trigger: str | None = "1 second",
                          files_per_batch: int | None = 1, report=None, wait: bool = True):
    """Keep the ``k`` most frequent tags of each two-minute window sliding every 30 s.

    Reads posts from ``input_path`` as a stream in one-second micro-batches, checkpoints
    offsets and window state to ``checkpoint_path`` (a restart resumes there), keeps the
    count log under ``output_path/counts`` and writes ``(count,tag)`` lines per window end
    under ``output_path/top``. Pass ``trigger=None`` to drain the available input and stop.
    """
    posts = read_post_stream(spark, input_path, files_per_batch)
    handler = TrendingWriter(f"{output_path.rstrip('/')}/counts", f"{output_path.rstrip('/')}/top", k, report)
    writer = (windowed_counts(posts, lateness).writeStream.outputMode("update")
              .foreachBatch(handler).option("checkpointLocation", checkpoint_path))
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def trending_top_tags(spark: SparkSession, output_path: str, k: int = 10) -> DataFrame:
    """The job's current top ``k`` per window, from its count log."""
    log = UpsertLog(f"{output_path.rstrip('/')}/counts", WINDOW_KEYS, COUNTS, partition_by=["window_end_ms"])
    return ht.rank_in_windows(log.current(spark).drop("window_end_ms"), k=k)
