"""Article traffic and search, recommendation quality and hashtag bursts on small made-up data."""

import datetime
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelens.operators import recommendation_quality as rq
from sitelens.operators import search, traffic
from sitelens.plans import links, ratings
from sitelens.streaming import bursts
from sitelens.streaming.hashtags import POST_SCHEMA


def test_percent_decoding(spark):
    names = {"%C3%BCber": "über", "100%": "100%", "a+b%2Bc": "a+b+c", "%FF_x%41": "%FF_xA", "%zz%4": "%zz%4", "": "", "%25C3": "%C3"}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    found = rows.select("name", traffic.percent_decoded(F.col("name")).alias("text")).collect()
    assert {r["name"]: r["text"] for r in found} == names


def test_article_traffic(spark, scratch):
    articles = ["Über Uns\ttext", "uber\t#Redirect [[Old_name#Part|x]]", "old name\t#redirect [[über uns]]", "Quiet\tbody",
                "lost\t#REDIRECT [[nowhere]]", "loop\t#redirect [[loop]]"]
    counts = ["en %C3%9Cber_Uns 5", "en UBER 7", "en Old_Name -2", "en lost 1", "en loop 3", "en _ 9", "EN uber 50", "en uber x",
              "en \\N 4", "en.m uber 8", "en new%20page 0", "en uber 3000000000"]
    spark.createDataFrame([("part-1", i, a) for i, a in enumerate(articles)], "shard string, line_no long, line string").write.parquet(f"{scratch}/a")
    lines = [("f", i, f"20240512-000000 {c} 1") for i, c in enumerate(counts)]
    spark.createDataFrame(lines + lines[:3], "file_name string, line_no long, line string").write.parquet(f"{scratch}/p")
    table = links.article_traffic_job(spark, f"{scratch}/p", f"{scratch}/a", f"{scratch}/out", fmt="parquet")
    assert {tuple(r) for r in table.collect()} == {
        ("überuns", "Über Uns", 10), ("quiet", "Quiet", 0), ("lost", None, 1), ("loop", None, 3), ("newpage", None, 0)}


def test_search_odd_articles(spark, scratch):
    rows = [("Big Hill", "hill hill"), ("big hill", "hill hill"), ("BIG HILL", "Ünder the HILL"), ("", "hill"), ("!", "?"), ("Flat", "")]
    search.write_word_index(spark.createDataFrame(rows, "title string, body string"), scratch + "/index")
    words = {(r.word, r.title): (r.hits, r.length) for r in spark.read.parquet(scratch + "/index/words").collect()}
    assert words == {("big", "BIG HILL"): (1, 7), ("hill", "BIG HILL"): (4, 7), ("ünder", "BIG HILL"): (1, 7),
                     ("the", "BIG HILL"): (1, 7), ("flat", "Flat"): (1, 1)}
    found = search.search_articles(spark, scratch + "/index", ["flat HILL hill", "none", "", "flat HILL hill"]).collect()
    rarity, mean = math.log(1 + 2.5 / 1.5), 8 / 3
    flat, hill = (round(rarity * 2.2 * f / (f + 0.3 + 0.9 * length / mean), 6) for f, length in ((1, 1), (4, 7)))
    assert sorted(map(tuple, found)) == [("flat HILL hill", 1, "Flat", flat), ("flat HILL hill", 2, "BIG HILL", hill)]
    search.write_word_index(spark.createDataFrame([], "title string, body string"), scratch + "/none")
    assert search.search_articles(spark, scratch + "/none", ["hill"]).collect() == []


def test_recommendation_quality_equals_plain_lists(spark, scratch):
    draw = random.Random(5)
    rows = [(draw.randrange(25), draw.randrange(60), draw.choice([2.0, 4.0, 5.0, None, float("nan")]), draw.randrange(100)) for _ in range(900)]
    rows += [(1, item, 3.0, 10) for item in range(55)]
    spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").write.parquet(f"{scratch}/ratings")
    said = []
    table = ratings.recommendation_quality_job(spark, f"{scratch}/ratings", f"{scratch}/out", report=said.append)
    rated = [r for r in rows if r[2] is not None and r[2] == r[2]]
    training = [r for r in rated if r[3] % 10 <= 5]
    counts, seen, last = Counter(r[1] for r in training), {}, {}
    for user, item, _, _ in training:
        seen.setdefault(user, set()).add(item)
    for user, item, rating, ts in rated:
        if ts % 10 in (6, 7):
            last[user, item] = max(last.get((user, item), (-1, 0)), (ts, rating))
    want = {}
    for user, had in seen.items():
        open_items = sorted(counts.keys() - had, key=lambda i: (-counts[i], i))
        liked = {i for i in open_items if last.get((user, i), (0, 0))[1] >= 4}
        if liked:
            want[user] = (len(liked), len(liked & set(open_items[:10])), liked, set(open_items))
    found = {r.user_id: r for r in table.collect()}
    assert {u: (r.relevant, r.popular_hits) for u, r in found.items()} == {u: w[:2] for u, w in want.items()}
    for user, (_, _, liked, open_items) in want.items():
        items = found[user].model_items
        assert len(items) == len(set(items)) == min(10, len(open_items)) and set(items) <= open_items
        assert found[user].model_hits == len(liked & set(items))
    assert [s.split(":")[0] for s in said] == ["model", "popular"]


def test_quality_without_test_rows(spark):
    training = spark.createDataFrame([(1, 2, 3.0, 0), (2, 3, 3.0, 1)], "user_id long, item_id long, rating double, ts long")
    assert rq.recommendation_quality(training, rq.liked_later(training, training.limit(0))).collect() == []


def test_bursts_go_on_after_a_stop(spark, scratch):
    start = datetime.datetime(2024, 5, 14, 8)

    def posts(minute, tag, authors):
        at = start + datetime.timedelta(minutes=minute)
        return [(a, at, at, a, "en", text) for a in authors for text in (f"x {tag} {tag}", None)]

    def arrive(rows):
        spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return {tuple(r) for r in bursts.hashtag_bursts_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").collect()}

    def burst(tag, first, last, peak):
        return tag, start + datetime.timedelta(minutes=first), start + datetime.timedelta(minutes=last), peak

    early = posts(0, "plain", [1]) + posts(10, "#early", range(9)) + posts(60, "#new", range(5)) + posts(60, "#few", range(4))
    assert arrive(early) == {burst("#new", 60, 62, 5)}
    late = posts(62, "#new", range(6)) + posts(66, "#new", range(7)) + posts(61, "#few", range(3, 6)) + posts(64, "#early", range(5))
    want = {burst("#new", 60, 64, 6), burst("#new", 66, 68, 7), burst("#few", 60, 62, 6), burst("#early", 64, 66, 5)}
    assert arrive(late) == want
    assert arrive(late + early) == want


@pytest.mark.parametrize("authors,found", [(6, 0), (7, 1)])
def test_bursts_exceed_three_times_the_mean(spark, authors, found):
    uses = [(0, None, 0)] + [(3600 + 120 * slot, "#t", a) for slot in range(30) for a in range(2)]
    uses += [(7200, "#t", a) for a in range(authors)]
    assert bursts.find_bursts(spark.createDataFrame(uses, bursts.USES)).count() == found
