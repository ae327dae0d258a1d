"""Every deterministic report against its DuckDB reference statement, unordered, with
floats rounded to six places."""

import os

import pytest

from sitelens.plans import hashtags, hashtags_sql, links, links_sql, pageviews, pageviews_sql
from sitelens.plans import ratings, ratings_sql, social, social_sql
from tests.conftest import duck, rows_of

CASES = [
    (pageviews.parsed_pagecounts, pageviews_sql.PARSED_PAGECOUNTS_SQL),
    (pageviews.pagecounts_quarantine, pageviews_sql.QUARANTINED_LINES_SQL),
    (pageviews.project_page_totals, pageviews_sql.PROJECT_PAGE_TOTALS_SQL),
    (pageviews.daily_english_views, pageviews_sql.DAILY_ENGLISH_VIEWS_SQL),
    (pageviews.project_daily_views, pageviews_sql.PROJECT_DAILY_VIEWS_SQL),
    (pageviews.english_page_totals, pageviews_sql.ENGLISH_PAGE_TOTALS_SQL),
    (pageviews.ranked_english_pages, pageviews_sql.RANKED_ENGLISH_PAGES_SQL),
    (pageviews.preview_dump_file, pageviews_sql.FILE_PREVIEW_SQL),
    (hashtags.hashtag_occurrences, hashtags_sql.HASHTAG_OCCURRENCES_SQL),
    (hashtags.hashtag_totals, hashtags_sql.HASHTAG_TOTALS_SQL),
    (hashtags.hashtag_window_counts, hashtags_sql.HASHTAG_WINDOW_COUNTS_SQL),
    (hashtags.hashtag_window_top10, hashtags_sql.HASHTAG_WINDOW_TOP10_SQL),
    (hashtags.hashtag_window_top10_arrival, hashtags_sql.HASHTAG_WINDOW_TOP10_ARRIVAL_SQL),
    (hashtags.hashtag_window_rarest10, hashtags_sql.HASHTAG_WINDOW_RAREST10_SQL),
    (hashtags.hashtag_arrival_windows, hashtags_sql.HASHTAG_ARRIVAL_WINDOWS_SQL),
    (ratings.rating_stats, ratings_sql.RATING_STATS_SQL),
    (ratings.ratings_per_item, ratings_sql.RATINGS_PER_ITEM_SQL),
    (ratings.most_rated_items, ratings_sql.MOST_RATED_ITEMS_SQL),
    (ratings.top_items_by_rating_sum, ratings_sql.TOP_ITEMS_BY_RATING_SUM_SQL),
    (ratings.rating_candidates, ratings_sql.RATING_CANDIDATES_SQL),
    (ratings.personal_ratings, ratings_sql.PERSONAL_RATINGS_SQL),
    (ratings.rating_splits, ratings_sql.RATING_SPLITS_SQL),
    (ratings.split_counts, ratings_sql.SPLIT_COUNTS_SQL),
    (ratings.item_mean_baseline_rmse, ratings_sql.ITEM_MEAN_BASELINE_RMSE_SQL),
    (ratings.rmse_set_difference, ratings_sql.RMSE_SET_DIFFERENCE_SQL),
    (social.like_graph_vertices, social_sql.LIKE_GRAPH_VERTICES_SQL),
    (social.people_over_30, social_sql.PEOPLE_OVER_30_SQL),
    (social.like_listing, social_sql.LIKE_LISTING_SQL),
    (social.like_triplets, social_sql.LIKE_TRIPLETS_SQL),
    (social.people_degrees, social_sql.PEOPLE_DEGREES_SQL),
    (social.balanced_people, social_sql.BALANCED_PEOPLE_SQL),
    (social.most_followed_people, social_sql.MOST_FOLLOWED_PEOPLE_SQL),
    (social.oldest_follower, social_sql.OLDEST_FOLLOWER_SQL),
    (social.oldest_follower_all, social_sql.OLDEST_FOLLOWER_ALL_SQL),
    (social.mean_follower_age, social_sql.MEAN_FOLLOWER_AGE_SQL),
    (social.adult_subgraph_edges, social_sql.ADULT_SUBGRAPH_EDGES_SQL),
    (social.adult_components, social_sql.ADULT_COMPONENTS_SQL),
    (social.component_sizes, social_sql.COMPONENT_SIZES_SQL),
    (links.article_shard_scan, links_sql.ARTICLE_SHARD_SCAN_SQL),
    (links.parse_articles, links_sql.PARSED_ARTICLES_SQL),
    (links.article_vertices, links_sql.ARTICLE_VERTICES_SQL),
    (links.title_hash_collisions, links_sql.TITLE_HASH_COLLISIONS_SQL),
    (links.link_edges, links_sql.LINK_EDGES_SQL),
    (links.link_pagerank, links_sql.LINK_PAGERANK_SQL),
    (links.topic_pagerank, links_sql.TOPIC_PAGERANK_SQL),
    (links.link_components, links_sql.LINK_COMPONENTS_SQL),
    (links.missing_link_targets, links_sql.MISSING_LINK_TARGETS_SQL),
    (links.link_distances, links_sql.LINK_DISTANCES_SQL),
    (links.resolved_article_ranking, links_sql.RESOLVED_ARTICLE_RANKING_SQL),
    (links.article_search, links_sql.ARTICLE_SEARCH_SQL),
    (links.article_traffic, links_sql.ARTICLE_TRAFFIC_SQL),
    (ratings.similar_movies, ratings_sql.SIMILAR_MOVIES_SQL),
    (ratings.top_movies_per_genre, ratings_sql.TOP_MOVIES_PER_GENRE_SQL),
    (social.triangle_counts, social_sql.TRIANGLE_COUNTS_SQL),
    (social.follow_suggestions, social_sql.FOLLOW_SUGGESTIONS_SQL),
    (pageviews.trending_pages, pageviews_sql.TRENDING_PAGES_SQL),
    (hashtags.hashtag_pairs, hashtags_sql.HASHTAG_PAIRS_SQL),
]

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, report, sql):
    base = os.path.join(data_dir, scale)
    df = report(spark, base)
    rel = duck(base).sql(sql)
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
