"""Bounded-error operators against exact answers, and factor-model quality."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sitelens.operators import hashtags as ht
from sitelens.operators import pagecounts as pc
from sitelens.plans import hashtags, pageviews, ratings
from sitelens.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_heavy_hitters_guarantees(spark, mid_dir):
    tags = ht.tags_only(read_table(spark, mid_dir, "posts"))
    exact = {r["tag"]: r["c"] for r in tags.groupBy("tag").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r["tag"]: r["est_count"] for r in hashtags.approx_hashtag_heavy_hitters(spark, mid_dir).collect()}
    for tag, c in exact.items():
        if c >= 0.001 * n:
            assert tag in got
        if c < 0.0005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.0005 * n


def test_heavy_hitters_small_capacity(spark):
    # With a tiny error budget the summary must still bound its error when it evicts.
    rows = [("#hot",)] * 500 + [(f"#t{i}",) for i in range(400)]
    tags = spark.createDataFrame(rows, "tag string").repartition(4)
    got = {r["tag"]: r["est_count"] for r in ht.heavy_hitters(tags, support=0.2, error=0.1).collect()}
    assert set(got) == {"#hot"} and abs(got["#hot"] - 500) <= 0.1 * 900


def test_approx_distinct_pages(spark, mid_dir):
    lines = read_table(spark, mid_dir, "pagecounts").where(F.col("line") != "")
    parsed = lines.select(*pc.parse_fields(F.col("line"))).where(F.col("project_code").isNotNull())
    exact = {r[0]: r[1] for r in parsed.groupBy("project_code").agg(F.count_distinct("page_name")).collect()}
    got = {r[0]: r[1] for r in pageviews.approx_distinct_pages_per_project(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for code, e in exact.items():
        assert abs(got[code] - e) <= max(2, 0.05 * e)


def test_approx_quantiles_rank_error(spark, mid_dir):
    lines = read_table(spark, mid_dir, "pagecounts")
    parsed = lines.select(*pc.parse_fields(F.col("line"))).where(
        F.col("project_code").isNotNull() & F.col("page_views").isNotNull())
    values = {}
    for r in parsed.select("project_code", "page_views").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in pageviews.approx_page_view_quantiles(spark, mid_dir).collect():
        vs = values[r["project_code"]]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = r[col]
            assert x in vs
            below = sum(1 for v in vs if v < x) / len(vs)
            at_or_below = sum(1 for v in vs if v <= x) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.fixture(scope="module")
def splits(spark, mid_dir):
    return ratings.SplitSet(ratings.rating_splits(spark, mid_dir))


def _item_mean_rmse(splits, split):
    from sitelens.operators import ratings as rt
    preds = rt.item_mean_predictions(splits.all)
    return {r["split"]: r["rmse"] for r in rt.rmse_by_split(preds).collect()}[split]
