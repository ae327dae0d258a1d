"""Hashtags in post text: occurrences, totals, sliding windows and rankings.

Words are the text split on every single space (U+0020); tabs, newlines and ideographic
spaces do not split, and empty words are kept so positions count them. A tag is a word whose
first character is ``#``, kept exactly as written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.fields import split_keep_empty

WINDOW_LENGTH = "2 minutes"
WINDOW_SLIDE = "30 seconds"


def tag_occurrences(posts: DataFrame, time_col: str = "created_at", keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per tag occurrence: ``keep`` columns, ``time_col``, 1-based ``position``, ``tag``.

    ``posexplode`` runs inside the scan's stage; NULL text explodes to nothing.
    """
    words = posts.select(*keep, time_col, F.posexplode(split_keep_empty(F.col("text"), " ")).alias("pos", "word"))
    return (words.where(F.col("word").startswith("#"))
            .select(*keep, time_col, (F.col("pos") + 1).cast("int").alias("position"), F.col("word").alias("tag")))


def tags_only(posts: DataFrame, time_col: str | None = None) -> DataFrame:
    """Tags (and optionally their time) without positions, for counting."""
    cols = [time_col] if time_col else []
    words = posts.select(*cols, F.explode(split_keep_empty(F.col("text"), " ")).alias("tag"))
    return words.where(F.col("tag").startswith("#"))


def tag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences and distinct posts per tag.

    Counting distinct posts is done as a two-level aggregate (tag, post) then tag, both
    partial on the map side, so a tag carried by a third of all posts does not build one
    giant distinct set in one task.
    """
    occ = tag_occurrences(posts, keep=("post_id",))
    per_post = occ.groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("tag").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("posts"))


def window_tag_counts(tags: DataFrame, time_col: str = "created_at",
                      length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Count tags per sliding window aligned to the Unix epoch, ``[start, end)``.

    Each occurrence falls in length/slide windows; the window expression expands rows
    before the partial aggregate, so the shuffle carries counts, not occurrences.
    """
    return (tags.groupBy(F.window(time_col, length, slide).alias("w"), "tag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count"))


def rank_in_windows(counts: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """Keep the top ``k`` tags of each window, ranked 1..k by count (descending unless
    ``ascending``), then tag by code point.

    ``row_number() <= k`` lets Spark cut each window to k rows before the shuffle
    (a window-group limit), so hot windows never ship all their tags.
    """
    count_order: Column = F.col("count").asc() if ascending else F.col("count").desc()
    order = Window.partitionBy("window_start").orderBy(count_order, F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", "tag", "count")


def heavy_hitters(tags: DataFrame, support: float = 0.001, error: float = 0.0005, groups: int = 16) -> DataFrame:
    """Tags making up at least ``support`` of all N occurrences, counts within ``error / 2``·N.

    Frequent-item sketches count the tags in bounded memory, merged on the map side. Each group of
    tags, by hash, has a sketch of its own, so that merging is shared out too. A sketch that tracks
    T tags never counts too few, and at most 3·N/T too many; so every tag at or above ``support`` is
    reported, and none below ``support - error / 2``.
    """
    tracked = math.ceil(6 / error)
    most = math.ceil(1 / (support - error / 2))
    group = F.pmod(F.xxhash64("tag"), F.lit(groups)).alias("group")
    sketches = tags.select("tag", group).groupBy("group").agg(
        F.expr(f"approx_top_k(tag, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))  # over one row per group
    return (sketches.select(total.alias("total"), "top").select("total", F.inline("top"))
            .where(F.col("count") >= support * F.col("total"))
            .select(F.col("item").alias("tag"), F.col("count").alias("est_count")))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, posts)``: how many posts carry both tags in one text, ``tag_a`` being the smaller.

    A post that is stored again counts once, also if its copies differ; tags of different copies are
    not combined.
    """
    tags = F.array_sort(F.array_distinct(F.filter(split_keep_empty(F.col("text"), " "), lambda w: w.startswith("#"))))
    carried = posts.select("post_id", tags.alias("tags")).where(F.size("tags") > 1)
    first = carried.select("post_id", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("post_id", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.distinct().groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts"))
