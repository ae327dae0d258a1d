"""Article link-graph reports and the link-ranking job."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.titles import title_id
from sitelens.operators import components as cc
from sitelens.operators import links as lk
from sitelens.operators import pagerank as pr
from sitelens.operators import redirects as rd
from sitelens.operators import search, traffic
from sitelens.operators.distances import distances
from sitelens.session import scratch_path
from sitelens.sources.dumps import read_dump_lines, read_shard_lines
from sitelens.sources.sinks import format_pair, write_text_lines
from sitelens.sources.tables import read_table, table_path

DEFAULT_GLOB = "part*1"
DEFAULT_TOPIC = "berkeley"
DEFAULT_PHRASES = ("berkeley", "berkeley hills")


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.parse_articles(read_table(spark, base_dir, "articles"))


def article_shard_scan(spark: SparkSession, base_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    return read_shard_lines(read_table(spark, base_dir, "articles"), glob)


def parse_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _articles(spark, base_dir).select("shard", "line_no", "title", "body")


def article_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.article_vertices(_articles(spark, base_dir))


def title_hash_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.title_hash_collisions(_articles(spark, base_dir))


def link_graph(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices ``(id, title)`` and edges ``(src, dst, weight)`` of the link graph. Parsed
    articles are persisted because both the vertices and the edges read them."""
    parsed = articles.persist()
    vertices = lk.article_vertices(parsed).select("id", "title")
    edges = lk.link_edges(parsed, vertices)
    return vertices, edges


def link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_graph(_articles(spark, base_dir))[1]


def ranked_vertices(vertices: DataFrame, edges: DataFrame, iterations: int = 5) -> DataFrame:
    ranks = pr.static_pagerank(vertices, edges, iterations=iterations)
    return vertices.join(ranks, "id", "left").select("id", "title", F.coalesce("rank", F.lit(0.0)).alias("rank"))


def topic_subgraph(vertices: DataFrame, edges: DataFrame, term: str = DEFAULT_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Vertices whose lower-cased title contains the lower-cased term, and edges inside."""
    kept = vertices.where(F.lower("title").contains(term.lower()))
    ids = kept.select("id")
    inside = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, inside


def link_pagerank(spark: SparkSession, base_dir: str, iterations: int = 5) -> DataFrame:
    vertices, edges = link_graph(_articles(spark, base_dir))
    return ranked_vertices(vertices, edges, iterations)


def topic_pagerank(spark: SparkSession, base_dir: str, term: str = DEFAULT_TOPIC, iterations: int = 5) -> DataFrame:
    vertices, edges = link_graph(_articles(spark, base_dir))
    kept, inside = topic_subgraph(vertices, edges, term)
    return ranked_vertices(kept, inside, iterations)


def link_pagerank_converged(spark: SparkSession, base_dir: str, tolerance: float = 1e-7) -> DataFrame:
    return _converged_ranks(*link_graph(_articles(spark, base_dir)), tolerance)


def topic_pagerank_converged(spark: SparkSession, base_dir: str, term: str = DEFAULT_TOPIC,
                             tolerance: float = 1e-7) -> DataFrame:
    return _converged_ranks(*topic_subgraph(*link_graph(_articles(spark, base_dir)), term), tolerance)


def _converged_ranks(vertices: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    ranks = pr.converged_pagerank(vertices, edges, tolerance=tolerance)
    return vertices.join(ranks, "id", "left").select("id", "title", F.coalesce("rank", F.lit(0.15)).alias("rank"))


def link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = link_graph(_articles(spark, base_dir))
    return cc.connected_components(vertices.select("id"), edges)


def missing_link_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = _articles(spark, base_dir).persist()
    vertices = lk.article_vertices(parsed)
    return lk.missing_targets(parsed, vertices)


def link_distances(spark: SparkSession, base_dir: str, start: str = "Berkeley") -> DataFrame:
    """Fewest clicks from the article ``start`` to every article that links lead to."""
    vertices, edges = link_graph(_articles(spark, base_dir))
    first = vertices.where(F.col("id") == title_id(F.lit(start)))
    return distances(first, edges).join(vertices, "id").select("id", "title", F.col("steps").alias("clicks"))


def resolved_article_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking with redirects followed, over the articles table, with its text in the scratch folder."""
    return resolved_article_ranking_job(spark, table_path(base_dir, "articles"), scratch_path(spark, "resolved-ranking"),
                                        fmt="parquet")


def article_search(spark: SparkSession, base_dir: str, phrases: tuple[str, ...] = DEFAULT_PHRASES) -> DataFrame:
    """The search job over the articles table, with its index in the scratch folder."""
    return article_search_job(spark, table_path(base_dir, "articles"), scratch_path(spark, "article-index"), phrases,
                              fmt="parquet")


def article_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """English views per article over the tables of ``base_dir``, with the result in the scratch folder."""
    return article_traffic_job(spark, table_path(base_dir, "pagecounts"), table_path(base_dir, "articles"),
                               scratch_path(spark, "article-traffic"), fmt="parquet")


def link_rankings(spark: SparkSession, base_dir: str, glob: str = DEFAULT_GLOB, term: str = DEFAULT_TOPIC,
                  iterations: int = 5) -> DataFrame:
    """The link job over the articles table, with its text output in the scratch folder."""
    return article_links_job(spark, table_path(base_dir, "articles"), scratch_path(spark, "article-links"), glob,
                             term, iterations, fmt="parquet")


# ---------------------------------------------------------------- job

def _first_line(spark: SparkSession, lines: DataFrame, input_path: str, fmt: str) -> list:
    """The first line of the first shard by name; of text shards only that one is opened."""
    if fmt != "text":
        return lines.orderBy("shard", "line_no").take(1)
    names = sorted(unquote(path.rpartition("/")[2]) for path in lines.inputFiles())
    return read_dump_lines(spark, input_path, file_col="shard", glob=names[0]).take(1) if names else []


def article_links_job(spark: SparkSession, input_path: str, output_path: str, glob: str = DEFAULT_GLOB,
                      term: str = DEFAULT_TOPIC, iterations: int = 5, fmt: str = "text",
                      report=print) -> DataFrame:
    """Rank articles of the shards matching ``glob`` by PageRank, and the topic subgraph.

    Writes every vertex as ``(rank,title)`` lines, rank descending, to
    ``output_path + "-top10"`` and the topic graph's to ``output_path + "-top10-" + term``.
    The first line of the first shard goes to ``report``. Returns ``graph, id, title, rank`` rows, graph
    being ``all`` or the term.
    """
    lines = read_dump_lines(spark, input_path, fmt=fmt, file_col="shard", glob=glob)
    for row in _first_line(spark, lines, input_path, fmt):
        report(row["line"])
    vertices, edges = link_graph(lk.parse_articles(lines, keep=()))
    everything = ranked_vertices(vertices, edges, iterations).persist()
    kept, inside = topic_subgraph(vertices, edges, term)
    topical = ranked_vertices(kept, inside, iterations).persist()
    for ranked, suffix in ((everything, "-top10"), (topical, f"-top10-{term}")):
        rendered = ranked.select("rank", "title", format_pair(F.col("rank"), F.col("title")).alias("value"))
        write_text_lines(rendered, output_path + suffix, sort_by=[F.col("rank").desc(), F.col("title")])
    return (everything.select(F.lit("all").alias("graph"), "id", "title", "rank")
            .unionByName(topical.select(F.lit(term).alias("graph"), "id", "title", "rank")))


def resolved_article_ranking_job(spark: SparkSession, input_path: str, output_path: str, iterations: int = 5,
                                 fmt: str = "text") -> DataFrame:
    """Rank articles by PageRank over links that are resolved: redirects followed, labels and sections cut off,
    names compared in lower case without spaces and underscores.

    Writes ``(rank,title)`` lines of every article, rank descending, to a new folder and returns
    ``key, title, rank``.
    """
    rows = rd.named_rows(read_dump_lines(spark, input_path, fmt=fmt, file_col="shard")).persist()
    articles, redirects = rd.articles_and_redirects(rows)
    articles = articles.persist()
    edges = rd.resolved_links(rows, articles, rd.follow_redirects(redirects, articles))
    ranks = pr.static_pagerank(articles.select(F.col("key").alias("id")), edges, iterations=iterations)
    ranked = articles.join(ranks.withColumnRenamed("id", "key"), "key").select("key", "title", "rank").persist()
    lines = ranked.select("rank", "title", format_pair(F.col("rank"), F.col("title")).alias("value"))
    write_text_lines(lines, output_path, sort_by=[F.col("rank").desc(), F.col("title")])
    rows.unpersist()
    articles.unpersist()
    return ranked


def article_search_job(spark: SparkSession, input_path: str, output_path: str, phrases: tuple[str, ...] = DEFAULT_PHRASES,
                       k: int = 10, fmt: str = "text") -> DataFrame:
    """Write a word index of the articles to a new folder, and answer ``phrases`` from it with the ``k`` best
    articles each. ``search_articles`` answers further phrases from the same folder."""
    lines = read_dump_lines(spark, input_path, fmt=fmt, file_col="shard")
    search.write_word_index(lk.parse_articles(lines, keep=()), output_path)
    return search.search_articles(spark, output_path, phrases, k)


def article_traffic_job(spark: SparkSession, pagecounts_path: str, articles_path: str, output_path: str, project: str = "en",
                        fmt: str = "text") -> DataFrame:
    """Add up a project's page views per article, with all spellings and redirects of its name, and write
    ``key, title, views`` as Parquet to a new folder. Viewed pages without an article have no title."""
    rows = rd.named_rows(read_dump_lines(spark, articles_path, fmt=fmt, file_col="shard"))
    articles, redirects = (part.persist() for part in rd.articles_and_redirects(rows))
    views = traffic.page_key_views(read_dump_lines(spark, pagecounts_path, fmt=fmt), project)
    totals = traffic.article_views(views, articles, rd.follow_redirects(redirects, articles))
    totals.write.mode("errorifexists").parquet(output_path)
    articles.unpersist()
    redirects.unpersist()
    return spark.read.parquet(output_path)
