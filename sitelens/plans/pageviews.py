"""Page-view jobs over hourly page-count dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.operators import pagecounts as pc
from sitelens.session import local_path, scratch_path
from sitelens.sources.dumps import preview_file, read_dump_lines
from sitelens.sources.sinks import format_pair, write_text_lines
from sitelens.sources.tables import read_table, table_path

# Schema of the space-delimited page-count table, by position.
PAGECOUNT_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("project_code", T.StringType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("page_views", T.IntegerType()),
    T.StructField("bytes", T.IntegerType()),
])

# One SQL query: filter one project, total views per page, order by views.
PAGE_RANKING_QUERY = """
SELECT page_name, sum(CAST(page_views AS BIGINT)) AS views
FROM {table}
WHERE project_code = :project
GROUP BY page_name
ORDER BY views DESC NULLS LAST, page_name ASC NULLS LAST
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pagecounts")


# ---------------------------------------------------------------- table-level reports

def parsed_pagecounts(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    return pc.parse_pagecounts(_lines(spark, base_dir), strict=strict)


def pagecounts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the page-count table into the scratch folder; the lines that were set aside."""
    return load_pagecounts_job(spark, table_path(base_dir, "pagecounts"), scratch_path(spark, "pagecounts-loaded"),
                               fmt="parquet")


def project_page_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.project_page_totals(_lines(spark, base_dir))


def daily_english_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.daily_views(_lines(spark, base_dir), project="en")


def project_daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.project_daily_views(_lines(spark, base_dir))


def english_page_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.page_totals(_lines(spark, base_dir), project="en")


def ranked_english_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """English pages with their total views and 1-based position by views."""
    return pc.ranked_page_totals(english_page_totals(spark, base_dir))


def trending_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending-pages job over the page-count table, with its output in the scratch folder."""
    return trending_pages_job(spark, table_path(base_dir, "pagecounts"), scratch_path(spark, "trending-pages"), fmt="parquet")


def approx_distinct_pages_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.approx_distinct_pages(_lines(spark, base_dir))


def approx_page_view_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.approx_view_quantiles(_lines(spark, base_dir))


def preview_dump_file(spark: SparkSession, base_dir: str, file_name: str = "pagecounts-20240512-000000-c000",
                      n: int = 2) -> DataFrame:
    """The first lines of one stored dump file of the page-count table."""
    return shard_preview_job(spark, table_path(base_dir, "pagecounts"), file_name, n=n, fmt="parquet")


# ---------------------------------------------------------------- jobs

def load_pagecounts_job(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                        report=print) -> DataFrame:
    """Load well-formed page-count lines as typed rows and set the others aside with a reason.

    Writes the tables ``loaded`` and ``quarantined`` to a new folder, reports the number of rows
    in each, which Parquet keeps in its footers, and returns the quarantined rows.
    """
    tables = {}
    for name, rows in zip(("loaded", "quarantined"), pc.quarantine_split(read_dump_lines(spark, input_path, fmt=fmt))):
        path = f"{output_path.rstrip('/')}/{name}"
        rows.write.mode("errorifexists").parquet(path)
        tables[name] = spark.read.schema(rows.schema).parquet(path)
        report(f"{name}: {tables[name].count()} lines")
    return tables["quarantined"]


def site_counts_job(spark: SparkSession, input_path: str, output_path: str, project: str = "en",
                    num_files: int = 4, fmt: str = "text") -> DataFrame:
    """Total views per page of one project, written as ``(page_name,views)`` lines.

    The output folder must not exist. Lines are split into ``num_files`` files by hash of
    page name, so every page lands in exactly one file. Bad fields become NULL and never
    fail the job. Returns the totals (persisted, as they are both written and returned).
    """
    lines = read_dump_lines(spark, input_path, fmt=fmt)
    totals = pc.page_totals(lines, project=project).persist()
    rendered = totals.select("page_name", format_pair(F.col("page_name"), F.col("views")).alias("value"))
    write_text_lines(rendered, output_path, num_files=num_files, key="page_name")
    return totals


def _plain(location: str) -> str:
    """A folder's path in one form: local ones without a scheme, none with a slash at the end."""
    return local_path(location).replace("//", "/").rstrip("/")


def register_pagecount_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a folder of space-delimited dump files as an external table.

    A name that stands for the same folder is refreshed, so that new files are seen; one that
    stands for another folder is registered anew, which leaves the files of both alone.

    Quoting is off (a leading ``"`` belongs to the name), ``\\N`` and empty fields are NULL,
    and counts that are not 32-bit integers are NULL. The path is passed as a value, never
    spliced into SQL text.
    """
    if spark.catalog.tableExists(name):
        detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if detail.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} is a table with data of its own")
        if _plain(detail["Location"]) == _plain(location):
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, path=location, source="csv", schema=PAGECOUNT_SCHEMA,
        sep=" ", quote="", escape="", nullValue="\\N", mode="PERMISSIVE", header="false",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )


def ranked_pages_sql(spark: SparkSession, table: str, project: str = "en") -> DataFrame:
    """Run the ranking query on a registered table, the project bound as a parameter."""
    return spark.sql(PAGE_RANKING_QUERY.format(table=table), args={"project": project})


def sql_page_ranking_job(spark: SparkSession, input_path: str, output_path: str, project: str = "en",
                         table: str = "pagecounts_external") -> DataFrame:
    """Register ``input_path`` as an external table and rank one project's pages by views.

    Writes ``[page_name,views]`` lines in rank order to a new folder and returns
    ``position, page_name, views``.
    """
    register_pagecount_table(spark, table, input_path)
    ranked = ranked_pages_sql(spark, table, project)
    positioned = pc.ranked_page_totals(ranked)
    rendered = positioned.select("position", format_pair(F.col("page_name"), F.col("views"), "[]").alias("value"))
    write_text_lines(rendered, output_path, sort_by=["position"])
    return positioned


def shard_preview_job(spark: SparkSession, input_path: str, file_name: str, n: int = 2,
                      fmt: str = "text") -> DataFrame:
    """First ``n`` lines of one stored dump file.

    For a text folder only that file is listed and read; for a table the file filter reaches
    the Parquet scan."""
    if fmt == "text":
        lines = read_dump_lines(spark, input_path, fmt="text", glob=file_name)
        ordered = lines.select(F.monotonically_increasing_id().alias("line_no"), "line")
        first = ordered.orderBy("line_no").limit(n)
        return first.select(F.row_number().over(Window.orderBy("line_no")).cast("bigint").alias("line_no"), "line")
    lines = read_dump_lines(spark, input_path, fmt="parquet", glob=file_name)
    return preview_file(lines, file_name, n=n)


def trending_pages_job(spark: SparkSession, input_path: str, output_path: str, k: int = 10, fmt: str = "text") -> DataFrame:
    """For each project and day the ``k`` pages whose views grew most since the day before, written as Parquet
    to a new folder."""
    lines = read_dump_lines(spark, input_path, fmt=fmt)
    pc.trending_pages(lines, k).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
