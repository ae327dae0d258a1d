"""Redirects, distances, circles, similar items and unseen recommendations on small made-up data."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from sitelens.operators import circles, distances, partners, redirects, similarity, skew
from sitelens.operators import ratings as rt
from sitelens.plans import links, ratings


def pairs(spark, rows, names="src long, dst long"):
    return spark.createDataFrame(rows, names)


def test_redirect_chains_and_circles(spark):
    chain = [(f"r{i:02}", f"r{i + 1:02}") for i in range(20)] + [("r20", "end")]
    circle = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "b"), ("self", "self"), ("gone", "missing"), ("none", None)]
    articles = pairs(spark, [("end", "End"), ("other", "Other")], "key string, title string")
    found = redirects.follow_redirects(pairs(spark, chain + circle, "key string, target string"), articles)
    assert {(r.key, r.article) for r in found.collect()} == {(key, "end") for key, _ in chain}


def test_resolved_ranking_job(spark, scratch):
    lines = ["Main Page\tsee [[Old_name#Part|that]] and [[missing]] and [[ ]]", "New Name\t[[Main_Page]] [[new name]]",
             "old NAME\t#Redirect [[Older]]", "Older\t#REDIRECT [[New Name]]", "MAIN page\t#redirect [[Older]]", "no body", " _\tx"]
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/part-1", "w") as out:
        out.write("\n".join(lines))
    ranked = {r.key: (r.title, r.rank) for r in links.resolved_article_ranking_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    main = new = 0.15
    for _ in range(5):
        main, new = 0.15 + 0.85 * new / 2, 0.15 + 0.85 * (main + new / 2)
    assert ranked == {"mainpage": ("Main Page", pytest.approx(main)), "newname": ("New Name", pytest.approx(new))}
    written = spark.read.text(f"{scratch}/out").collect()
    assert [r.value.split(",")[1] for r in written] == ["New Name)", "Main Page)"]


def test_distances(spark):
    edges = pairs(spark, [(0, 1), (1, 2), (2, 0), (2, 3), (0, 3), (3, 3), (5, 0), (3, 4), (3, 4)])
    start = pairs(spark, [(0,)], "id long")
    assert {tuple(r) for r in distances.distances(start, edges).collect()} == {(0, 0), (1, 1), (3, 1), (2, 2), (4, 2)}
    assert distances.distances(start.limit(0), edges).collect() == []


@pytest.fixture(scope="module")
def likes():
    """Random likes, where vertex 0 is liked by everyone, with repeats and loops."""
    draw = random.Random(3)
    rows = [(draw.randrange(40), draw.randrange(40)) for _ in range(250)]
    return rows + [(i, 0) for i in range(60)] + [(0, i) for i in range(5)] + rows[:20]


def test_triangles(spark, likes):
    near = {v: set() for v in {x for pair in likes for x in pair}}
    for a, b in likes:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {(v, len(n), sum(b in near[a] for a in n for b in n if a < b)) for v, n in near.items() if n}
    assert {tuple(r) for r in circles.triangle_counts(pairs(spark, likes)).collect()} == want


@pytest.mark.parametrize("most", [4, 10_000])
def test_follow_suggestions(spark, likes, monkeypatch, most):
    monkeypatch.setattr(circles, "join_in_parts", lambda *a: skew.join_in_parts(*a, most=most))
    liked = {}
    for a, b in likes:
        liked.setdefault(a, set()).add(b)
    want = set()
    for a, first in liked.items():
        seen = Counter(v for w in first if w != a for v in liked.get(w, ()) if v != w and v != a and v not in first)
        best = sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:3]
        want |= {(a, rank, v, n) for rank, (v, n) in enumerate(best, 1)}
    assert {tuple(r) for r in circles.follow_suggestions(pairs(spark, likes), k=3).collect()} == want


@pytest.mark.parametrize("most", [7, 10_000])
def test_similar_items_of_a_user_who_likes_all(spark, monkeypatch, most):
    monkeypatch.setattr(similarity, "join_in_parts", lambda *a: skew.join_in_parts(*a, most=most))
    draw = random.Random(9)
    rows = [(0, i, 5.0, 1) for i in range(50)] + [(draw.randrange(1, 20), draw.randrange(50), draw.choice([3.0, 4.0, None]), t)
                                                  for t in range(300)]
    latest = {}
    for user, item, rating, ts in rows:
        if rating is not None:
            latest[user, item] = max(latest.get((user, item), (-1, 0)), (ts, rating))
    fans = {}
    for (user, item), (_, rating) in latest.items():
        if rating >= 4:
            fans.setdefault(item, set()).add(user)
    want = set()
    for a, x in fans.items():
        near = sorted((-len(x & y) / len(x | y), -len(x & y), b) for b, y in fans.items() if a != b and x & y)[:4]
        want |= {(a, rank, b, -n, round(-s, 9)) for rank, (s, n, b) in enumerate(near, 1)}
    liked = similarity.liked_items(pairs(spark, rows, "user_id long, item_id long, rating double, ts long"))
    assert {(*r[:4], round(r[4], 9)) for r in similarity.similar_items(liked, k=4).collect()} == want


def shuffles_pairs(found):
    """Whether rows are dealt out by two ids together, as pairs are when they are counted after a shuffle."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"hashpartitioning\((a|id)#\d+L?, (b|suggested_id)#", plan))


def test_similar_items_shuffle_no_pairs(spark):
    likes = pairs(spark, [(1, 10), (1, 11), (2, 10)], "user_id long, item_id long")
    assert not shuffles_pairs(similarity.similar_items(likes))


def test_follow_suggestions_shuffle_no_pairs(spark):
    assert not shuffles_pairs(circles.follow_suggestions(pairs(spark, [(1, 2), (2, 3), (4, 2)])))


def test_suggestions_of_small_blocks(spark, likes, monkeypatch):
    whole = set(circles.follow_suggestions(pairs(spark, likes), k=3).collect())
    monkeypatch.setattr(partners, "LINKS_TOGETHER", 40)
    assert set(circles.follow_suggestions(pairs(spark, likes), k=3).collect()) == whole


def test_partners_of_small_blocks(spark, monkeypatch):
    draw = random.Random(4)
    rows = {(draw.randrange(30), draw.randrange(40)) for _ in range(250)}
    likes = pairs(spark, list(rows), "user_id long, item_id long")
    whole = set(similarity.similar_items(likes, k=3).collect())
    monkeypatch.setattr(partners, "LINKS_TOGETHER", 60)
    assert set(similarity.similar_items(likes, k=3).collect()) == whole


@pytest.fixture(scope="module")
def taste(spark):
    """Ratings of 30 users for 60 items; user 7 has rated nearly everything."""
    draw = random.Random(2)
    rows = [(u, i, float(draw.randint(1, 5)), draw.randrange(10)) for u in range(1, 31) for i in draw.sample(range(60), 20)]
    rows += [(7, i, 3.0, 6) for i in range(56)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").persist()


def test_answers_are_refused_for_a_known_user(spark, taste, scratch):
    answers = spark.createDataFrame([(1, 5.0, 1), (2, 0.0, 1), (3, 4.0, 1)], "item_id long, rating double, answered_at long")
    said = []
    assert rt.accept_personal(taste, rt.personal_ratings(answers), 0, said.append).count() == 2 and not said
    taken = taste.unionByName(spark.createDataFrame([(0, 9, 1.0, 1)], taste.schema))
    taken.write.parquet(f"{scratch}/ratings")
    answers.write.parquet(f"{scratch}/answers")
    table = ratings.unseen_recommendations_job(spark, f"{scratch}/ratings", f"{scratch}/answers", f"{scratch}/out", report=said.append)
    assert said == ["Refused 2 personal ratings: user 0 already has ratings."]
    own = ratings.stored_recommendations(spark, f"{scratch}/out", 0)
    assert sorted(map(tuple, own.collect())) == sorted(map(tuple, table.where("user_id = 0").collect())) and own.count() == 10
