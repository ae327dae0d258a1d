"""Article names, redirects and links told apart by normalised name.

A name's key is the name in lower case without underscores and spaces, so that all spellings of a link
meet. Unlike the hashed ids of the plain link graph, different keys never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.fields import split_drop_trailing, strip_control
from sitelens.operators.iterative import RoundStore
from sitelens.operators.links import LINK_PATTERN


def name_key(name: Column) -> Column:
    """The key of a name; NULL if nothing is left of it."""
    key = F.replace(F.replace(F.lower(name), F.lit("_"), F.lit("")), F.lit(" "), F.lit(""))
    return F.when(key != "", key)


def link_key(link: Column) -> Column:
    """The key that a ``[[...]]`` match points to, without its label and section."""
    text = F.replace(F.replace(link, F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))
    return name_key(F.regexp_extract(text, r"\A[^|#]*", 0))


def named_rows(lines: DataFrame) -> DataFrame:
    """``(key, name, body, redirect)`` of every dump line with a name and a body; ``redirect`` is true for
    bodies that begin with ``#redirect`` in any case."""
    fields = split_drop_trailing(F.col("line"), "\t")
    named = (lines.select(fields.alias("f")).where(F.size("f") >= 2)
             .select(strip_control(F.get("f", 0)).alias("name"), strip_control(F.get("f", 1)).alias("body")))
    return (named.select(name_key(F.col("name")).alias("key"), "name", "body",
                         (F.lower(F.substring("body", 1, 9)) == "#redirect").alias("redirect"))
            .where(F.col("key").isNotNull()))


def articles_and_redirects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(key, title)`` of every key with an article, by its smallest name, and ``(key, target)`` of every key
    that only redirects, by the smallest key that it points to. A redirect without a link has no target."""
    target = F.when(F.col("redirect"), link_key(F.regexp_extract("body", LINK_PATTERN, 0)))
    keys = rows.select("key", "name", "redirect", target.alias("target")).groupBy("key").agg(
        F.min(F.when(~F.col("redirect"), F.col("name"))).alias("title"), F.min("target").alias("target"))
    return keys.where(F.col("title").isNotNull()).select("key", "title"), keys.where(F.col("title").isNull()).select("key", "target")


def follow_redirects(redirects: DataFrame, articles: DataFrame) -> DataFrame:
    """``(key, article)`` for every redirect that ends at an article, however many steps away.

    Each round doubles the steps: a redirect takes over what its present target points to. Those that point
    to nothing drop out. Once a round brings no redirect to its end, the rest only point to each other:
    they run in circles and are left out too.
    """
    store = RoundStore(redirects.sparkSession, "redirects")
    ends = articles.select(F.col("key").alias("target"), F.lit(True).alias("found"))
    state = store.save(redirects.where(F.col("target").isNotNull()).join(ends, "target", "left")
                       .select("key", "target", F.coalesce("found", F.lit(False)).alias("found")))
    arrived, before = state.where("found").count(), -1
    while arrived > before:
        onward = state.select(F.col("key").alias("target"), F.col("target").alias("next"), "found")
        moved = (state.where(~F.col("found")).select("key", "target").join(onward, "target")
                 .select("key", F.col("next").alias("target"), "found"))
        state = store.save(state.where("found").unionByName(moved))
        arrived, before = state.where("found").count(), arrived
    return state.where("found").select("key", F.col("target").alias("article"))


def resolved_links(rows: DataFrame, articles: DataFrame, resolved: DataFrame) -> DataFrame:
    """``(src, dst)`` for every link from an article that reaches an article, repeats and self-links kept."""
    links = (rows.where(~F.col("redirect"))
             .select(F.col("key").alias("src"), F.explode(F.regexp_extract_all("body", F.lit(LINK_PATTERN), 0)).alias("link"))
             .select("src", link_key(F.col("link")).alias("key")).where(F.col("key").isNotNull()))
    ends = articles.select("key", F.col("key").alias("article")).unionByName(resolved)
    return links.join(ends, "key").select("src", F.col("article").alias("dst"))
