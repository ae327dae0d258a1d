"""Global ordering helpers that keep the work distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """Add a 1-based BIGINT position in a total order, without a single-partition window.

    The rows are range-sorted across partitions and checkpointed, so that the partition
    boundaries are fixed; then one small action counts rows per partition (one number per
    partition reaches the driver) and each row's position is its partition's offset plus
    its index within the partition. ``order_by`` must be a total order for positions to be
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order_by)
    fixed = sorted_df.checkpoint(eager=True)
    tagged = fixed.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    counts = sorted(tagged.groupBy("__pid").count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["__pid"], running))
        running += row["count"]
    spark = df.sparkSession
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset bigint")
    local_index = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = (tagged.join(F.broadcast(offset_df), "__pid")
           .withColumn(name, F.col("__offset") + local_index + 1)
           .drop("__pid", "__mid", "__offset"))
    return out
