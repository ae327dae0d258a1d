"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitelens.functions.fields import glob_to_like
from sitelens.functions.titles import java_string_hash
from sitelens.operators import components as cc
from sitelens.operators import hashtags as ht
from sitelens.operators import links as lk
from sitelens.operators import pagecounts as pc
from sitelens.operators import pagerank as pr
from sitelens.operators import ratings as rt
from sitelens.plans import links as link_plans
from sitelens.plans import social as social_plans

PEOPLE = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55), (6, "Fran", 50)]
LIKES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]


@pytest.fixture()
def graph(spark):
    people = spark.createDataFrame(PEOPLE, "id bigint, name string, age int")
    likes = spark.createDataFrame(LIKES, "src bigint, dst bigint, weight int")
    return people, likes


def test_social_summary(graph):
    people, likes = graph
    rows = {r["id"]: r for r in social_plans.person_summary(people, likes).collect()}
    assert {i: (r["in_degree"], r["out_degree"]) for i, r in rows.items()} == {
        1: (2, 0), 2: (2, 2), 3: (1, 2), 4: (1, 1), 5: (0, 3), 6: (2, 0)}
    assert {i: r["oldest_follower_name"] for i, r in rows.items()} == {
        1: "David", 2: "Charlie", 3: "Ed", 4: "Bob", 5: None, 6: "Charlie"}
    assert {i: r["mean_follower_age"] for i, r in rows.items()} == {
        1: 34.5, 2: 60.0, 3: 55.0, 4: 27.0, 5: None, 6: 60.0}
    assert {i: r["component"] for i, r in rows.items()} == {1: None, 2: None, 3: 3, 4: 4, 5: 3, 6: 3}


def test_social_messages(graph):
    people, likes = graph
    msgs = {(r["kind"], r["message"]) for r in social_plans.graph_messages(
        people, likes, social_plans.person_summary(people, likes)).collect()}
    assert ("over30", "Charlie is 65 years old") in msgs
    assert ("like", "Bob likes Alice !") in msgs
    assert ("like", "Ed likes Charlie !") in msgs
    assert ("like", "Bob likes David") in msgs
    assert ("balanced", "User 2, Bob, likes and is liked by the same amount of people (2)") in msgs
    assert ("oldest", "David is the oldest follower of Alice (42)") in msgs
    assert ("mean", "Alice's followers' average age is 34.5") in msgs
    assert ("mean", "Ed doesn't have followers") in msgs
    assert ("component", "Fran is in component 3") in msgs
    assert sum(1 for k, _ in msgs if k == "over30") == 4


def test_components_chain(spark):
    # A long path with ids in an unfavourable order converges and labels by the minimum.
    n = 200
    ids = [(i,) for i in range(n)]
    edges = [(i, i + 1) for i in range(n - 1)] + [(1000, 1001)]
    v = spark.createDataFrame(ids + [(1000,), (1001,), (2000,)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    comp = {r["id"]: r["component"] for r in cc.connected_components(v, e).collect()}
    assert all(comp[i] == 0 for i in range(n))
    assert comp[1000] == comp[1001] == 1000 and comp[2000] == 2000


def test_components_shrink_the_graph(spark):
    edges = cc.distinct_edges(spark.createDataFrame([(i, i + 1) for i in range(300)], "src bigint, dst bigint"))
    sizes = [edges.count()]
    while sizes[-1]:
        edges = spark.createDataFrame(cc.merge_ends(edges, cc.pick_neighbours(edges, len(sizes))).collect(), edges.schema)
        sizes.append(edges.count())
    assert sizes == sorted(set(sizes), reverse=True) and len(sizes) < 12
    star = spark.createDataFrame([(i, 500) for i in range(400)], "a bigint, b bigint")
    assert cc.merge_ends(star, cc.pick_neighbours(star, 0)).isEmpty()


ARTICLE_LINES = [
    "Berkeley\t[[UC Berkeley]] [[uc berkeley]] [[California]] [[Nowhere]]",
    "UC Berkeley\t[[Berkeley]] [[California|the state]]",
    "California\t[[Berkeley]] [[California]] [[Pacific]]",
    "Pacific\tno links",
    "Island\t[[Cal]]",
    "Cal\t#REDIRECT [[California]]",
    "NoBody\t",
    "NoTab",
]


def _articles(spark):
    lines = spark.createDataFrame([(line,) for line in ARTICLE_LINES], "line string")
    return lk.parse_articles(lines, keep=())


def test_article_graph_and_pagerank(spark):
    vertices, edges = link_plans.link_graph(_articles(spark))
    assert vertices.count() == 5
    assert edges.count() == 7
    ranks = {r["title"]: round(r["rank"], 6) for r in link_plans.ranked_vertices(vertices, edges).collect()}
    assert ranks == {"Berkeley": 0.639973, "UC Berkeley": 0.477886, "California": 0.426582,
                     "Pacific": 0.262639, "Island": 0.15}
    kept, inside = link_plans.topic_subgraph(vertices, edges, "berkeley")
    topical = {r["title"]: round(r["rank"], 6) for r in link_plans.ranked_vertices(kept, inside).collect()}
    assert topical == {"Berkeley": 0.62285, "UC Berkeley": 0.62285}


def test_pagerank_start_value(spark):
    vertices, edges = link_plans.link_graph(_articles(spark))
    ranks = pr.static_pagerank(vertices, edges, 5, initial=1.0)
    by_id = {r["id"]: r["rank"] for r in ranks.collect()}
    titles = {r["id"]: r["title"] for r in vertices.collect()}
    assert round(by_id[[i for i, t in titles.items() if t == "Berkeley"][0]], 6) == 0.987634


def test_converged_pagerank_is_fixed_point(spark):
    vertices, edges = link_plans.link_graph(_articles(spark))
    ranks = {r["id"]: r["rank"] for r in pr.converged_pagerank(vertices, edges).collect()}
    e = [(r["src"], r["dst"]) for r in edges.collect()]
    out = {}
    for s, _ in e:
        out[s] = out.get(s, 0) + 1
    for v, r in ranks.items():
        expected = 0.15 + 0.85 * sum(ranks[s] / out[s] for s, d in e if d == v)
        assert abs(expected - r) <= 1e-7 * r


def test_java_hashes(spark):
    words = ["berkeley", "ucberkeley", "zürich", "a😀", "", "an", "c0"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["h"] for r in df.select("w", java_string_hash(F.col("w")).alias("h")).collect()}
    assert got == {"berkeley": 1805935447, "ucberkeley": 1739326437, "zürich": -565983330, "a😀": 1866116,
                   "": 0, "an": 3117, "c0": 3117}


def test_parse_articles_edges(spark):
    # Made-up dump lines: control characters, extra fields, lower-case redirect.
    lines = spark.createDataFrame([("\x01 Title \t body \x02\textra\t\t",), ("T2\t#redirect [[X]]",),
                                   ("T3\tsee REDIRECT here",), ("\tbody only",)], "line string")
    rows = [(r["title"], r["body"]) for r in lk.parse_articles(lines, keep=()).collect()]
    assert sorted(rows) == sorted([("Title", "body"), ("T2", "#redirect [[X]]"), ("", "body only")])


def _posts(spark, rows):
    data = [(i, dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None), text)
            for i, (ts, text) in enumerate(rows)]
    return spark.createDataFrame(data, "post_id bigint, created_at timestamp, text string")


def test_tag_windows(spark):
    posts = _posts(spark, [(5, "#a #a #b"), (40, "#a  #B"), (130, "#c x#y #"), (10, None)])
    counts = ht.window_tag_counts(ht.tags_only(posts, "created_at"), "created_at")
    got = {}
    for r in counts.collect():
        end = int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp())
        got.setdefault(end, {})[r["tag"]] = r["count"]
    assert got[30] == {"#a": 2, "#b": 1}
    for end in (60, 90, 120):
        assert got[end] == {"#a": 3, "#B": 1, "#b": 1}
    assert got[150] == {"#": 1, "#B": 1, "#a": 1, "#c": 1}
    for end in (180, 210, 240):
        assert got[end] == {"#": 1, "#c": 1}


def test_tag_positions_keep_empty_words(spark):
    posts = _posts(spark, [(0, "u1  #x\t#y #z")])
    rows = [(r["position"], r["tag"]) for r in ht.tag_occurrences(posts).collect()]
    assert sorted(rows) == [(3, "#x\t#y"), (4, "#z")]


def test_rank_in_windows_orders(spark):
    posts = _posts(spark, [(5, "#b #a #a #c #c")])
    counts = ht.window_tag_counts(ht.tags_only(posts, "created_at"), "created_at")
    top = [(r["rank"], r["tag"]) for r in ht.rank_in_windows(counts, 2).where(F.col("window_start") == dt.datetime(1970, 1, 1)).orderBy("rank").collect()]
    assert top == [(1, "#a"), (2, "#c")]
    low = [(r["rank"], r["tag"]) for r in ht.rank_in_windows(counts, 2, ascending=True).where(F.col("window_start") == dt.datetime(1970, 1, 1)).orderBy("rank").collect()]
    assert low == [(1, "#b"), (2, "#a")]


def test_pagecount_fields(spark):
    # Made-up dump lines covering each malformed case.
    lines = ["20090505-000000 en Main_Page 7 100", '20090505-000000 en "Quoted 2 10', "20090505-000000 en Bad x 10",
             "20090505-000000 en Short", "20090505-000000 en \\N 1 1", "20090505-000000 en Big 1 3000000000 extra",
             "20090505-000000 en  Doubled 5 5", "20090505-000000 en Neg -3 1", ""]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    rows = [(r["page_name"], r["page_views"], r["bytes"]) for r in pc.parse_pagecounts(df).orderBy("line_no").collect()]
    assert rows == [("Main_Page", 7, 100), ('"Quoted', 2, 10), ("Bad", None, 10), ("Short", None, None),
                    (None, 1, 1), ("Big", 1, None), (None, None, 5), ("Neg", -3, 1)]
    reasons = {r["line_no"]: r["reason"] for r in pc.quarantined_lines(df).collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 8, 9}
    assert reasons[4] == "field count is not 5" and reasons[5] == "null project or page"
    assert reasons[3] == "bad page_views" and reasons[8] == "bad page_views"
    with pytest.raises(Exception, match="malformed page-count line"):
        pc.parse_pagecounts(df.where("line_no = 3"), strict=True).collect()
    assert pc.parse_pagecounts(df.where("line_no = 1"), strict=True).count() == 1


def test_page_totals_project_and_overflow(spark):
    lines = ["d en P 2147483647 1", "d en P 2147483647 1", "d EN P 5 1", "d en.b P 5 1", "d en Q x 1"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r["page_name"]: r["views"] for r in pc.page_totals(df).collect()}
    assert got == {"P": 2 * 2147483647, "Q": None}


def test_set_difference_rmse(spark):
    values = spark.createDataFrame([(v,) for v in (1.0, 1.0, 2.0, 2.0, 3.0)], "rating double")
    predicted = spark.createDataFrame([(2.0,)], "prediction double")
    row = rt.set_difference_rmse(values, predicted).first()
    assert row["n_remaining"] == 3
    assert abs(row["value"] - ((1 + 1 + 9) / 3) ** 0.5) < 1e-12


def test_java_random_candidates():
    assert rt.java_random_sample_positions(0, 50, 0.2) == [12, 13, 14, 17, 29, 30, 34, 36, 37, 44, 47]


def test_personal_ratings_latest_answer(spark):
    answers = spark.createDataFrame([(1, 4.0, dt.datetime(2024, 1, 1)), (1, 0.0, dt.datetime(2024, 1, 2)),
                                     (2, 3.0, dt.datetime(2024, 1, 1)), (3, 0.0, dt.datetime(2024, 1, 1)),
                                     (4, 0.0, dt.datetime(2024, 1, 1)), (4, 5.0, dt.datetime(2024, 1, 3))],
                                    "item_id bigint, rating double, answered_at timestamp")
    got = sorted((r["item_id"], r["rating"]) for r in rt.personal_ratings(answers).collect())
    assert got == [(2, 3.0), (4, 5.0)]


def test_glob_to_like():
    assert glob_to_like("part*1") == "part%1"
    assert glob_to_like("a?b_c%") == "a_b\\_c\\%"
