"""End-to-end jobs: text inputs and outputs, written then read back."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sitelens.plans import links as link_plans
from sitelens.plans import pageviews, ratings, social
from sitelens.sources.tables import read_table

# Made-up dump lines, including a quoted name, a NULL name and a bad count.
DUMP = ["20240512-000000 en Main_Page 7 100", "20240512-000000 en Main_Page 3 100", '20240512-000000 en "Q 2 10',
        "20240512-000000 en \\N 1 1", "20240512-000000 EN Main_Page 9 1", "20240512-000000 en Bad x 1",
        "20240512-000000 de Main_Page 4 1", "", "20240512-000000 en Zed 3 1"]


@pytest.fixture()
def dump_dir(scratch):
    path = os.path.join(scratch, "dumps")
    os.makedirs(path)
    with open(os.path.join(path, "pagecounts-20240512-000000-c000"), "w") as f:
        f.write("\n".join(DUMP[:5]) + "\n")
    with open(os.path.join(path, "pagecounts-20240512-000000-c001"), "w") as f:
        f.write("\n".join(DUMP[5:]) + "\n")
    return path


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out.append(f.read().splitlines())
    return out


def test_site_counts_job(spark, dump_dir, scratch):
    out = os.path.join(scratch, "site")
    totals = pageviews.site_counts_job(spark, dump_dir, out)
    assert {r["page_name"]: r["views"] for r in totals.collect()} == {
        "Main_Page": 10, '"Q': 2, None: 1, "Bad": None, "Zed": 3}
    files = _lines(out)
    assert 1 <= len(files) <= 4
    assert sorted(line for f in files for line in f) == sorted(
        ["(Main_Page,10)", '("Q,2)', "(null,1)", "(Bad,null)", "(Zed,3)"])
    with pytest.raises(Exception):
        pageviews.site_counts_job(spark, dump_dir, out)


def test_sql_page_ranking_job(spark, dump_dir, scratch):
    out = os.path.join(scratch, "ranked")
    ranked = pageviews.sql_page_ranking_job(spark, dump_dir, out, table="dump_table_test")
    rows = [(r["position"], r["page_name"], r["views"]) for r in ranked.orderBy("position").collect()]
    assert rows == [(1, "Main_Page", 10), (2, "Zed", 3), (3, '"Q', 2), (4, None, 1), (5, "Bad", None)]
    lines = [line for f in _lines(out) for line in f]
    assert lines == ["[Main_Page,10]", "[Zed,3]", '["Q,2]', "[null,1]", "[Bad,null]"]
    pageviews.register_pagecount_table(spark, "dump_table_test", dump_dir)


def test_external_table_follows_its_folder(spark, scratch):
    def totals(folder):
        pageviews.register_pagecount_table(spark, "moving_dumps", folder)
        return {(r["page_name"], r["views"]) for r in pageviews.ranked_pages_sql(spark, "moving_dumps").collect()}

    folders = [os.path.join(scratch, name) for name in ("first", "second")]
    for folder, page in zip(folders, "AB"):
        os.makedirs(folder)
        with open(os.path.join(folder, "f1"), "w") as f:
            f.write(f"d en {page} 1 1\n")
    assert totals(folders[0]) == {("A", 1)}
    assert totals(folders[1]) == {("B", 1)}
    with open(os.path.join(folders[1], "f2"), "w") as f:
        f.write("d en C 2 1\n")
    assert totals(folders[1]) == {("B", 1), ("C", 2)}
    assert totals(folders[0]) == {("A", 1)}


def test_shard_preview_text(spark, dump_dir):
    rows = pageviews.shard_preview_job(spark, dump_dir, "pagecounts-20240512-000000-c001", n=2).collect()
    assert [(r["line_no"], r["line"]) for r in rows] == [(1, DUMP[5]), (2, DUMP[6])]
    assert pageviews.shard_preview_job(spark, dump_dir, "no-such-file", n=2).count() == 0


def test_article_links_job(spark, scratch):
    src = os.path.join(scratch, "wiki")
    os.makedirs(src)
    with open(os.path.join(src, "part-00001"), "w") as f:
        f.write("Berkeley\t[[UC Berkeley]] [[California]]\nUC Berkeley\t[[Berkeley]]\nCalifornia\t[[Berkeley]]\n")
    with open(os.path.join(src, "part-00002"), "w") as f:
        f.write("Ignored\t[[Berkeley]]\n")
    seen = []
    out = os.path.join(scratch, "out")
    result = link_plans.article_links_job(spark, src, out, report=seen.append)
    assert seen == ["Berkeley\t[[UC Berkeley]] [[California]]"]
    graphs = {(r["graph"], r["title"]) for r in result.collect()}
    assert ("all", "California") in graphs and ("berkeley", "UC Berkeley") in graphs
    assert ("all", "Ignored") not in graphs
    top = [line for f in _lines(out + "-top10") for line in f]
    assert top[0].startswith("(") and top[0].endswith(",Berkeley)")
    assert len([line for f in _lines(out + "-top10-berkeley") for line in f]) == 2


def test_social_graph_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "graph")
    summary = social.social_graph_job(spark, f"{small_dir}/people.parquet", f"{small_dir}/likes.parquet", out)
    people = read_table(spark, small_dir, "people")
    assert summary.count() >= people.count()
    assert spark.read.parquet(os.path.join(out, "summary")).count() == summary.count()
    likes = [line for f in _lines(os.path.join(out, "likes")) for line in f]
    positive = read_table(spark, small_dir, "likes").where("weight > 0").count()
    assert len(likes) == positive and all(" likes " in s for s in likes)
    over = [line for f in _lines(os.path.join(out, "over30")) for line in f]
    assert over and all(s.endswith("years old") for s in over)
    assert _lines(os.path.join(out, "balanced"))


def test_load_pagecounts_job(spark, scratch):
    src, out, said = os.path.join(scratch, "dumps"), os.path.join(scratch, "loaded"), []
    os.makedirs(src)
    with open(os.path.join(src, "pagecounts-1"), "w") as f:
        f.write("20090505-000000 en Main_Page 3 40\n20090505-000000 en Main_Page three 40\n\n")
    bad = pageviews.load_pagecounts_job(spark, src, out, report=said.append)
    assert {r["line"] for r in bad.collect()} == {"20090505-000000 en Main_Page three 40", ""}
    good = spark.read.parquet(os.path.join(out, "loaded")).collect()
    assert [(r["page_name"], r["page_views"]) for r in good] == [("Main_Page", 3)]
    assert said == ["loaded: 1 lines", "quarantined: 2 lines"]


def test_saved_selection(spark, small_dir, scratch):
    saved = os.path.join(scratch, "model")
    metrics = ratings.factor_model_grid_search(spark, small_dir, save_path=saved)
    best = metrics.where("best").first()
    error = ratings.factor_model_test_rmse(spark, small_dir, saved=saved).first()
    assert (error["rank"], error["iterations"], error["lambda"]) == (best["rank"], best["iterations"], best["lambda"])
    assert error["test_rmse"] > 0
    assert ratings.recommendations_user0(spark, small_dir, k=5, saved=saved).count() == 5


def test_degree_law(spark, small_dir):
    deg = social.people_degrees(spark, small_dir).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    n = read_table(spark, small_dir, "likes").count()
    assert deg[0] == deg[1] == n


def test_component_law(spark, small_dir):
    comps = social.adult_components(spark, small_dir)
    edges = social.adult_subgraph_edges(spark, small_dir)
    c = comps.select(F.col("id").alias("src"), F.col("component").alias("cs"))
    d = comps.select(F.col("id").alias("dst"), F.col("component").alias("cd"))
    joined = edges.join(c, "src").join(d, "dst")
    assert joined.count() == edges.count()
    assert joined.where(F.col("cs") != F.col("cd")).count() == 0


def test_movie_recommendation_job_text(spark, small_dir, scratch):
    r_path, m_path = os.path.join(scratch, "ratings.dat"), os.path.join(scratch, "movies.dat")
    r = read_table(spark, small_dir, "ratings").where(F.col("rating").isNotNull())
    r.select(F.concat_ws("::", "user_id", "item_id", "rating", "ts")).write.text(r_path)
    m = read_table(spark, small_dir, "movies")
    m.select(F.concat_ws("::", "item_id", "title", "genres")).write.text(m_path)
    said = []
    recs = ratings.movie_recommendation_job(spark, r_path, m_path, read_table(spark, small_dir, "elicited_ratings"),
                                            os.path.join(scratch, "recs"), k=10, report=said.append)
    rows = recs.orderBy("position").collect()
    assert [row["position"] for row in rows] == list(range(10))
    assert len({row["item_id"] for row in rows}) == 10
    assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    assert sum(1 for s in said if s.startswith("RMSE (validation)")) == 8
