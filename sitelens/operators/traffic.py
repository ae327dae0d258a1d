"""Page views per article: every spelling of a name, and every redirect to it, counts for the article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators import redirects as rd
from sitelens.operators.pagecounts import parse_fields

ENCODED = "(?:%[0-9A-Fa-f]{2})+"


def percent_decoded(name: Column) -> Column:
    """A name with its percent-encoded bytes as text. Runs of bytes that are not UTF-8 stay as they are."""
    def decode(piece: Column) -> Column:
        raw = F.unhex(F.replace(piece, F.lit("%"), F.lit(""))).cast("string")
        return F.coalesce(F.when(piece.rlike(rf"\A{ENCODED}\z"), F.try_validate_utf8(raw)), piece)

    pieces = F.regexp_extract_all(name, F.lit(f"{ENCODED}|[^%]+|%"), F.lit(0))
    return F.when(name.contains("%"), F.array_join(F.transform(pieces, decode), "")).otherwise(name)


def page_key_views(lines: DataFrame, project: str = "en") -> DataFrame:
    """``(key, views)`` of one project's pages by normalised name. A numbered line that is stored twice counts
    once; lines without a page or a count are left out."""
    _, code, page, views, _ = parse_fields(F.col("line"))
    number = F.coalesce("line_no", -1 - F.monotonically_increasing_id())
    used = (lines.select("file_name", number.alias("line_no"), code, page, views).where(F.col("project_code") == project)
            .dropna(subset=["page_name", "page_views"]).dropDuplicates(["file_name", "line_no"]))
    return (used.groupBy("page_name").agg(F.sum(F.col("page_views").cast("long")).alias("views"))
            .select(rd.name_key(percent_decoded(F.col("page_name"))).alias("key"), "views").where(F.col("key").isNotNull())
            .groupBy("key").agg(F.sum("views").alias("views")))


def article_views(views: DataFrame, articles: DataFrame, resolved: DataFrame) -> DataFrame:
    """``(key, title, views)`` for every article, viewed or not, and for every viewed page that leads to none
    (without a title). ``resolved`` holds the article that each redirect ends at."""
    found = views.join(resolved, "key", "left").select(F.coalesce("article", "key").alias("key"), "views")
    totals = found.groupBy("key").agg(F.sum("views").alias("views"))
    return articles.join(totals, "key", "full").select("key", "title", F.coalesce("views", F.lit(0).cast("long")).alias("views"))
