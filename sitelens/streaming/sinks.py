"""Replay-safe sinks for micro-batch output. Nothing that was written is changed or deleted.

``UpsertLog`` appends each micro-batch's changed rows under ``batch_id=N``. The current
table is read on demand: for each key, the row of the highest batch (merge on read). A batch
replayed after a restart recomputes the same rows from the same offsets and state, so a
repeated copy inside one batch folder never changes what is read.

``AppendLog`` appends each batch's rows under ``batch_id=N`` tagged with the writer's run;
reading keeps, per batch, only the rows of its latest run, so a batch written again after a
restart is counted once.

``CurrentFolders`` keeps one folder for each group, with what the latest batch wrote for it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run tag that sorts by start time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def read_written(spark: SparkSession, path: str, schema: str, partitions: dict[str, str]) -> DataFrame:
    """What batches have written under ``path`` so far; no rows if none has written yet."""
    full = ", ".join([schema, *(f"{name} {kind}" for name, kind in partitions.items())])
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


class UpsertLog:
    """``schema`` lists the columns of a batch, without those in ``partition_by`` (whole numbers)."""

    def __init__(self, path: str, keys: list[str], schema: str, partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = list(partition_by or [])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append this batch's changed rows."""
        out = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        if self.partition_by:
            # One task per partition value writes it, so each partition gets one file.
            out = out.repartition(*self.partition_by)
        out.write.mode("append").partitionBy(*self.partition_by, "batch_id").parquet(self.path)

    def read_log(self, spark: SparkSession, partition_values: list | None = None) -> DataFrame:
        """The whole log, or only the folders of the given values of the first partition
        column, so that a batch touching a few partitions lists and reads only those."""
        if partition_values is None or not self.partition_by:
            return read_written(spark, self.path, self.schema, dict.fromkeys([*self.partition_by, "batch_id"], "bigint"))
        paths = [f"{self.path}/{self.partition_by[0]}={v}" for v in partition_values]
        return spark.read.option("basePath", self.path).parquet(*paths)

    def current(self, spark: SparkSession, log: DataFrame | None = None) -> DataFrame:
        """The table as of the last committed batch: one row per key."""
        log = self.read_log(spark) if log is None else log
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


class AppendLog:
    """Append-only sink; per batch, only the latest run's rows are read."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self.run = new_run_id()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).withColumn("run", F.lit(self.run))
         .write.mode("append").partitionBy("batch_id", "run").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        rows = read_written(spark, self.path, self.schema, {"batch_id": "bigint", "run": "string"})
        latest = rows.groupBy("batch_id").agg(F.max("run").alias("run"))
        # One row per batch. Dealt out by batch, all rows of a batch would go to one task.
        return rows.join(F.broadcast(latest), ["batch_id", "run"], "left_semi").drop("batch_id", "run")


class CurrentFolders:
    """Text folders ``<path>/<column>=<value>`` that hold only the latest lines of their group.

    A batch is written beside them first. Then each of its folders takes its place, and the one that was
    there moves to ``<path>-earlier``. A batch that is written again after a restart does the same, so an
    interruption leaves no mixture.
    """

    def __init__(self, path: str, column: str):
        self.path = path.rstrip("/")
        self.column = column

    def write_batch(self, lines: DataFrame) -> None:
        """Publish the groups of ``lines``, which has the column, ``value`` and an order in ``rank``."""
        spark, run = lines.sparkSession, new_run_id()
        staged = f"{self.path}-staged/{run}"
        (lines.repartition(self.column).sortWithinPartitions(self.column, "rank").select(self.column, "value")
         .write.partitionBy(self.column).text(staged))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for folder in (path(self.path), path(f"{self.path}-earlier/{run}")):
            files.mkdirs(folder)

        def move(source: str, target: str) -> None:
            if not files.rename(path(source), path(target)):
                raise OSError(f"could not move {source} to {target}")

        for status in files.listStatus(path(staged)):
            name = status.getPath().getName()
            if status.isDirectory():
                if files.exists(path(f"{self.path}/{name}")):
                    move(f"{self.path}/{name}", f"{self.path}-earlier/{run}/{name}")
                move(f"{staged}/{name}", f"{self.path}/{name}")
        files.delete(path(staged), True)
