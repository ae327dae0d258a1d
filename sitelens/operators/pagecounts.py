"""Page-count dump lines: parsing, validation and per-page totals.

A dump line is ``dt project_code page_name page_views bytes`` separated by single spaces.
Parsing is permissive by default: a missing, empty or ``\\N`` field is NULL and a count that
is not a 32-bit integer is NULL, so a bad line never fails a job. ``strict=True`` fails on
the first line that breaks the format instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.fields import DUMP_NULL, int32_field, nth_field, split_keep_empty
from sitelens.operators.ordering import with_position

PARSED_COLUMNS = ("dt", "project_code", "page_name", "page_views", "bytes")

_INT32_MAX_DIGITS = r"\A[0-9]+\z"
_DT_PATTERN = r"\A[0-9]{8}-[0-9]{6}\z"


def parse_fields(line: Column) -> list[Column]:
    """The five typed fields of a dump line, as columns named like ``PARSED_COLUMNS``."""
    fields = split_keep_empty(line, " ")
    return [
        nth_field(fields, 0).alias("dt"),
        nth_field(fields, 1).alias("project_code"),
        nth_field(fields, 2).alias("page_name"),
        int32_field(nth_field(fields, 3)).alias("page_views"),
        int32_field(nth_field(fields, 4)).alias("bytes"),
    ]


def malformed_reason(line: Column) -> Column:
    """Why a line breaks the dump format, or NULL when it is well formed.

    Checks run in order: five fields, none empty, the hour stamp, no ``\\N`` name or project,
    and unsigned 32-bit counts. A late line (an hour before its file's) is well formed.
    """
    fields = split_keep_empty(line, " ")
    f = [F.get(fields, i) for i in range(5)]
    return (
        F.when(F.size(fields) != 5, F.lit("field count is not 5"))
        .when(F.exists(fields, lambda x: x == ""), F.lit("empty field"))
        .when(~f[0].rlike(_DT_PATTERN), F.lit("bad hour stamp"))
        .when((f[1] == DUMP_NULL) | (f[2] == DUMP_NULL), F.lit("null project or page"))
        .when(~f[3].rlike(_INT32_MAX_DIGITS) | f[3].try_cast("int").isNull(), F.lit("bad page_views"))
        .when(~f[4].rlike(_INT32_MAX_DIGITS) | f[4].try_cast("int").isNull(), F.lit("bad bytes"))
    )


def parse_pagecounts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows for every non-empty line, repeats kept; columns
    ``file_name, line_no, dt, project_code, page_name, page_views, bytes``.

    With ``strict`` the job raises on the first malformed line (the check is a built-in
    ``raise_error`` evaluated on the executors, not a driver loop).
    """
    kept = lines.where(F.col("line") != "")
    fields = parse_fields(F.col("line"))
    if strict:
        reason = malformed_reason(F.col("line"))
        guard = F.when(reason.isNotNull(),
                       F.raise_error(F.concat(F.lit("malformed page-count line ("), reason,
                                              F.lit("): "), F.col("line"))))
        fields[0] = F.coalesce(guard.cast("string"), fields[0]).alias("dt")
    return kept.select("file_name", "line_no", *fields)


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into well-formed typed rows and quarantined rows with a reason.

    Both sides come from one scan when the input is persisted by the caller.
    """
    tagged = lines.select("file_name", "line_no", "line", malformed_reason(F.col("line")).alias("reason"))
    good = tagged.where(F.col("reason").isNull()).select("file_name", "line_no", *parse_fields(F.col("line")))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rows that break the dump format: ``file_name, line_no, line, reason``."""
    return quarantine_split(lines)[1]


def page_totals(lines: DataFrame, project: str = "en") -> DataFrame:
    """Total views per page of one project: ``page_name, views``.

    The project filter compares exactly (``EN`` and ``en.b`` are other projects). The sum is
    64-bit; a page whose counts are all NULL gets NULL; a NULL name is one group. The
    aggregate is partial on the map side, so a hot page costs one row per task in the
    shuffle.
    """
    parsed = lines.select(*parse_fields(F.col("line")))
    return (parsed.where(F.col("project_code") == project)
            .groupBy("page_name")
            .agg(F.sum(F.col("page_views").cast("bigint")).alias("views")))


def project_page_totals(lines: DataFrame) -> DataFrame:
    """Views, bytes and line counts per (project_code, page_name) over non-empty lines."""
    parsed = lines.where(F.col("line") != "").select(*parse_fields(F.col("line")))
    return (parsed.groupBy("project_code", "page_name")
            .agg(F.sum(F.col("page_views").cast("bigint")).alias("views"),
                 F.sum(F.col("bytes").cast("bigint")).alias("bytes"),
                 F.count(F.lit(1)).alias("lines")))


def daily_views(lines: DataFrame, project: str = "en") -> DataFrame:
    """Total views per day of one project, the day being the line's own stamp up to its
    first ``-`` (a late line counts for the day written in it)."""
    parsed = lines.select(*parse_fields(F.col("line")))
    return (parsed.where(F.col("project_code") == project)
            .groupBy(F.substring_index("dt", "-", 1).alias("day"))
            .agg(F.sum(F.col("page_views").cast("bigint")).alias("views")))


def project_daily_views(lines: DataFrame) -> DataFrame:
    """Total views per project and day, for every project; see ``daily_views`` for the day."""
    parsed = lines.where(F.col("line") != "").select(*parse_fields(F.col("line")))
    return (parsed.groupBy("project_code", F.substring_index("dt", "-", 1).alias("day"))
            .agg(F.sum(F.col("page_views").cast("bigint")).alias("views")))


def approx_distinct_pages(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct page names per project, HyperLogLog++ with the given relative
    standard deviation (0.01 keeps three deviations within 5%). Memory per group is fixed
    by the precision, not by the data."""
    parsed = lines.where(F.col("line") != "").select(*parse_fields(F.col("line")))
    return (parsed.where(F.col("project_code").isNotNull())
            .groupBy("project_code")
            .agg(F.approx_count_distinct("page_name", rsd=relative_sd).cast("bigint").alias("pages")))


def approx_view_quantiles(lines: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per-project quantiles of per-line page views from a mergeable quantile sketch.

    The rank error is at most 1/``accuracy`` and each result is an observed value.
    """
    parsed = lines.select(*parse_fields(F.col("line")))
    qs = F.percentile_approx("page_views", list(quantiles), accuracy)
    agg = (parsed.where(F.col("project_code").isNotNull() & F.col("page_views").isNotNull())
           .groupBy("project_code").agg(qs.alias("q")))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("project_code", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def ranked_page_totals(totals: DataFrame) -> DataFrame:
    """Add ``position``: views descending (NULL last), then page name ascending (NULL last).

    Positions come from a distributed range sort, not a single-partition window."""
    order = [F.col("views").desc_nulls_last(), F.col("page_name").asc_nulls_last()]
    return with_position(totals, order, "position").select("position", "page_name", "views")


def trending_pages(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(project_code, day, rank, page_name, views, previous_views, gain)``: per project and day the ``k`` pages
    whose views grew most since the calendar day before, by gain, then by name.

    A numbered line that is stored twice counts once. Lines without a project, page, count or date are
    left out. A page's views also go to the next day as its previous ones, so one grouping compares both days.
    Days that follow a day without any line of the project are left out.
    """
    dt, project, page, views, _ = parse_fields(F.col("line"))
    day = F.when(dt.rlike(r"\A[0-9]{8}-"), F.try_to_timestamp(F.substring(dt, 1, 8), F.lit("yyyyMMdd"))).cast("date")
    number = F.coalesce("line_no", -1 - F.monotonically_increasing_id())
    used = (lines.select("file_name", number.alias("line_no"), project, page, views, day.alias("day")).dropna()
            .dropDuplicates(["file_name", "line_no"]))
    totals = used.groupBy("project_code", "page_name", "day").agg(F.sum(F.col("page_views").cast("long")).alias("total"))
    days = F.array(F.struct("day", F.col("total").alias("views"), F.lit(0).cast("long").alias("previous")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast("long").alias("views"), F.col("total").alias("previous")))
    compared = (totals.select("project_code", "page_name", F.inline(days)).groupBy("project_code", "day", "page_name")
                .agg(F.sum("views").alias("views"), F.sum("previous").alias("previous_views"))
                .withColumn("gain", F.col("views") - F.col("previous_views")).where(F.col("gain") > 0))
    followed = totals.select("project_code", F.date_add("day", 1).alias("day")).distinct()
    order = Window.partitionBy("project_code", "day").orderBy(F.desc("gain"), "page_name")
    best = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (best.join(followed, ["project_code", "day"], "left_semi")
            .select("project_code", "day", "rank", "page_name", "views", "previous_views", "gain"))
