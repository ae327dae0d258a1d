"""State of iterative jobs, written to the shared checkpoint folder between rounds.

Each round's state is written as Parquet and read back. This cuts the lineage like a
checkpoint, survives the loss of executors, and also resets the optimizer's size
estimates, which a checkpoint would carry over from the whole lineage (for joins the
estimate is a product, so it grows without bound over many rounds). Only the last rounds are
kept, two unless asked otherwise; older round folders, all written by this object, are removed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import scratch_path


class RoundStore:
    def __init__(self, spark: SparkSession, name: str, keep: int | None = 2):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.keep = keep
        self.rounds = 0
        self.live: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write one round's state and return it read back from storage."""
        path = f"{self.root}/round-{self.rounds:05d}"
        self.rounds += 1
        df.write.parquet(path)
        self.live.append(path)
        while self.keep is not None and len(self.live) > self.keep:
            self._delete(self.live.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Remove every round folder still kept, once the result has been consumed."""
        while self.live:
            self._delete(self.live.pop(0))

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)


@contextmanager
def fixed_plans(spark: SparkSession):
    """Run an iterative loop with adaptive re-planning off, restoring the setting after.

    The loops join a small per-round state to a pre-partitioned, persisted edge table and
    shuffle only pre-aggregated partial sums, so there is no skewed shuffle for adaptive
    execution to split; re-optimising the growing plan after every stage would only add
    driver time to each round.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
