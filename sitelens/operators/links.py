"""Article dumps to a link graph: parsing, title ids, edges and unresolved targets.

A dump line is ``title<TAB>body[<TAB>...]``. Links are ``[[...]]`` spans, taken whole:
labels after ``|``, ``#section`` suffixes and underscores are not resolved, so a link
matches an article only when the normalised texts hash alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.fields import split_drop_trailing, strip_control
from sitelens.functions.titles import title_id, title_key

# Shortest non-overlapping [[...]] spans with at least one character other than a line break.
LINK_PATTERN = r"\[\[.+?\]\]"


def parse_articles(lines: DataFrame, keep: tuple[str, ...] = ("shard", "line_no")) -> DataFrame:
    """Split lines on tabs (trailing empty fields dropped); keep lines with a body whose raw
    text has no ``REDIRECT`` (case-sensitive); trim title and body of characters at or below
    U+0020. Empty titles stay."""
    fields = split_drop_trailing(F.col("line"), "\t")
    parsed = lines.select(*keep, fields.alias("f"))
    kept = parsed.where((F.size("f") >= 2) & ~F.get("f", 1).contains("REDIRECT"))
    return kept.select(*keep, strip_control(F.get("f", 0)).alias("title"), strip_control(F.get("f", 1)).alias("body"))


def with_title_ids(articles: DataFrame) -> DataFrame:
    """Articles with a non-empty title and its vertex ``id``."""
    return articles.where(F.col("title") != "").withColumn("id", title_id(F.col("title")))


def article_vertices(articles: DataFrame) -> DataFrame:
    """One row per title id: the smallest title by code point, and the number of articles.

    Distinct titles that hash alike merge into one vertex here."""
    return (with_title_ids(articles).groupBy("id")
            .agg(F.min("title").alias("title"), F.count(F.lit(1)).alias("articles")))


def title_hash_collisions(articles: DataFrame) -> DataFrame:
    """Ids shared by two or more distinct normalised titles, with the sorted keys."""
    keys = (articles.where(F.col("title") != "")
            .select(title_key(F.col("title")).alias("key")).distinct()
            .withColumn("id", title_id(F.col("key"))))
    # title_id normalises again; normalising a normalised key is a no-op.
    grouped = keys.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.collect_list("key").alias("keys"))
    return grouped.where(F.col("n") >= 2).select("id", F.array_sort("keys").alias("keys"))


def raw_links(articles: DataFrame) -> DataFrame:
    """One row per link occurrence: source article ``src`` id (the hash of its title, which
    may be empty), the link ``target`` text and its ``dst`` id.

    Titles are hashed before their links are listed, so once per article. Ids are never null
    here; saying so keeps later joins from testing that with another hash."""
    sources = articles.select(F.coalesce(title_id(F.col("title")), F.lit(0)).alias("src"), "body")
    matches = sources.select("src", F.explode(F.regexp_extract_all(F.col("body"), F.lit(LINK_PATTERN), 0)).alias("m"))
    target = F.replace(F.replace(F.col("m"), F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))
    return matches.select("src", target.alias("target")).withColumn(
        "dst", F.coalesce(title_id(F.col("target")), F.lit(0)))


def link_edges(articles: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links between existing articles: ``src, dst, weight`` (1.0), repeats and loops kept."""
    ids = vertices.select("id")
    links = raw_links(articles)
    kept = (links.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept.select("src", "dst", F.lit(1.0).alias("weight"))


def missing_targets(articles: DataFrame, vertices: DataFrame) -> DataFrame:
    """Link targets matching no article: smallest target text per id, links and distinct
    linking articles. Counting distinct sources goes through a (target, source) aggregate
    first, so a hugely linked missing page is not one in-memory set."""
    links = raw_links(articles).join(vertices.select(F.col("id").alias("dst")), "dst", "left_anti")
    per_source = links.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"), F.min("target").alias("target"))
    return (per_source.groupBy("dst")
            .agg(F.min("target").alias("target"), F.sum("n").alias("num_links"), F.count(F.lit(1)).alias("num_sources"))
            .select(F.col("dst").alias("id"), "target", "num_links", "num_sources"))
