"""Physical-plan properties: no Python in the row path, top-k without a global sort,
filters and column pruning reaching the Parquet scan."""

import os

import pytest

from sitelens.plans import hashtags, links, pageviews, ratings, social


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("report", [
    pageviews.parsed_pagecounts, pageviews.project_page_totals, pageviews.english_page_totals,
    hashtags.hashtag_totals, hashtags.hashtag_window_top10, ratings.rating_stats, ratings.most_rated_items,
    social.people_degrees, social.oldest_follower_all, links.parse_articles, links.article_vertices,
], ids=lambda f: f.__name__)
def test_no_python_in_row_path(spark, base, report):
    plan = _plan(report(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_not_a_global_sort(spark, base):
    plan = _plan(ratings.most_rated_items(spark, base))
    assert "TakeOrderedAndProject" in plan


def test_window_top_k_cut_before_shuffle(spark, base):
    plan = _plan(hashtags.hashtag_window_top10(spark, base))
    assert "WindowGroupLimit" in plan


def test_shard_glob_pushed_to_scan(spark, base):
    plan = _plan(links.article_shard_scan(spark, base))
    assert "StringStartsWith(shard,part)" in plan and "StringEndsWith(shard,1)" in plan


def test_column_pruning(spark, base):
    plan = _plan(social.people_over_30(spark, base))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,30)]" in plan
    plan = _plan(hashtags.hashtag_window_counts(spark, base))
    assert "ReadSchema: struct<created_at:timestamp,text:string>" in plan
