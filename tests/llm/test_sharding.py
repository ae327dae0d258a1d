from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelens.llm.sharding import assign_shards, fill_ring, shard_bounds


def test_full_shards_pass_rows_on_clockwise():
    # Points of shards 0, 1, 2, 1; shard 0 may take 3 rows, the others 4.
    pieces = fill_ring([6, 1, 0, 4], [0, 1, 2, 1], [3, 4, 4])
    assert pieces == [(0, 0, 3, 0), (1, 0, 1, 1), (3, 0, 3, 1), (0, 3, 6, 2), (3, 3, 4, 2)]


@pytest.mark.parametrize("hot", [False, True])
def test_sizes_and_slots(spark, hot):
    key = F.when(F.col("id") % 3 > 0, F.col("id")) if hot else F.col("id")
    rows = spark.range(5003).select(key.alias("doc_id"), "id", F.lit("x").alias("shard"))
    found = assign_shards(rows, 7).collect()
    assert sorted(r.id for r in found) == list(range(5003))
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes.values()) == sorted(shard_bounds(5003, 7))
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_few_rows_move_to_other_old_shards(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    for slack, most in ((0.0, 0.04), (0.25, 0.0)):
        before, after = ({r.doc_id: r.shard for r in assign_shards(rows, n, slack=slack).collect()} for n in (16, 17))
        assert max(Counter(before.values()).values()) <= (1 + slack) * 1250
        assert sum(before[d] != s != 16 for d, s in after.items()) <= most * 20_000


def test_empty_and_tiny_tables(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    assert assign_shards(rows.limit(0), 4).collect() == []
    assert sorted(r.slot for r in assign_shards(rows, 4).collect()) == [0, 0, 0]
