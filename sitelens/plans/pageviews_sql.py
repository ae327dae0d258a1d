"""Reference SQL (DuckDB dialect) for the page-count reports, over a view ``pagecounts``.

Each statement states independently what its report returns; tests compare the Spark
results with them.
"""

# Dump lines split on single spaces into typed fields; shared by the statements below.
_PARSED = r"""
WITH s AS (SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM pagecounts),
p AS (
  SELECT file_name, line_no, line,
         nullif(nullif(f[1], ''), '\N') AS dt,
         nullif(nullif(f[2], ''), '\N') AS project_code,
         nullif(nullif(f[3], ''), '\N') AS page_name,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS page_views,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS bytes
  FROM s)
"""

PARSED_PAGECOUNTS_SQL = _PARSED + """
SELECT file_name, line_no, dt, project_code, page_name, page_views, bytes FROM p WHERE line <> ''
"""

QUARANTINED_LINES_SQL = r"""
WITH s AS (SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM pagecounts)
SELECT file_name, line_no, line,
  CASE WHEN len(f) <> 5 THEN 'field count is not 5'
       WHEN list_contains(f, '') THEN 'empty field'
       WHEN NOT regexp_full_match(f[1], '[0-9]{8}-[0-9]{6}') THEN 'bad hour stamp'
       WHEN f[2] = '\N' OR f[3] = '\N' THEN 'null project or page'
       WHEN NOT regexp_full_match(f[4], '[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'bad page_views'
       WHEN NOT regexp_full_match(f[5], '[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'bad bytes'
  END AS reason
FROM s
WHERE len(f) <> 5 OR list_contains(f, '') OR NOT regexp_full_match(f[1], '[0-9]{8}-[0-9]{6}')
   OR f[2] = '\N' OR f[3] = '\N'
   OR NOT regexp_full_match(f[4], '[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL
   OR NOT regexp_full_match(f[5], '[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL
"""

PROJECT_PAGE_TOTALS_SQL = _PARSED + """
SELECT project_code, page_name, CAST(sum(page_views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) AS lines
FROM p WHERE line <> '' GROUP BY project_code, page_name
"""

ENGLISH_PAGE_TOTALS_SQL = _PARSED + """
SELECT page_name, CAST(sum(page_views) AS BIGINT) AS views FROM p WHERE project_code = 'en' GROUP BY page_name
"""

RANKED_ENGLISH_PAGES_SQL = _PARSED + """
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, page_name ASC NULLS LAST) AS position, page_name, views
FROM (SELECT page_name, CAST(sum(page_views) AS BIGINT) AS views FROM p WHERE project_code = 'en' GROUP BY page_name)
"""

DAILY_ENGLISH_VIEWS_SQL = _PARSED + """
SELECT split_part(dt, '-', 1) AS day, CAST(sum(page_views) AS BIGINT) AS views
FROM p WHERE project_code = 'en' GROUP BY 1
"""

PROJECT_DAILY_VIEWS_SQL = _PARSED + """
SELECT project_code, split_part(dt, '-', 1) AS day, CAST(sum(page_views) AS BIGINT) AS views
FROM p WHERE line <> '' GROUP BY 1, 2
"""

MERGED_PAGE_TOTALS_SQL = _PARSED + """
SELECT page_name, CAST(sum(page_views) AS BIGINT) AS views, count(*) AS lines
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM p) WHERE project_code = 'en' GROUP BY page_name
"""

FILE_PREVIEW_SQL = """
SELECT line_no, min(line) AS line FROM pagecounts
WHERE file_name = 'pagecounts-20240512-000000-c000'
GROUP BY line_no ORDER BY line_no LIMIT 2
"""

TRENDING_PAGES_SQL = r"""
WITH s AS (SELECT DISTINCT file_name, line_no, string_split(line, ' ') AS f FROM pagecounts),
u AS (SELECT f[2] AS project_code, f[3] AS page_name, TRY_CAST(f[4] AS INTEGER) AS n,
             CAST(try_strptime(left(f[1], 8), '%Y%m%d') AS DATE) AS day
      FROM s WHERE regexp_matches(f[1], '^[0-9]{8}-') AND regexp_full_match(f[4], '-?[0-9]+')
        AND f[2] NOT IN ('', '\N') AND f[3] NOT IN ('', '\N')),
t AS (SELECT project_code, day, page_name, sum(n) AS views FROM u WHERE n IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT project_code, day + 1 AS day FROM t),
g AS (SELECT t.project_code, t.day, t.page_name, t.views, coalesce(p.views, 0) AS previous_views
      FROM t SEMI JOIN d USING (project_code, day)
      LEFT JOIN t p ON p.project_code = t.project_code AND p.page_name = t.page_name AND p.day = t.day - 1),
r AS (SELECT *, views - previous_views AS gain,
             row_number() OVER (PARTITION BY project_code, day ORDER BY views - previous_views DESC, page_name) AS rank FROM g)
SELECT project_code, day, CAST(rank AS INTEGER) AS rank, page_name, CAST(views AS BIGINT) AS views,
       CAST(previous_views AS BIGINT) AS previous_views, CAST(gain AS BIGINT) AS gain
FROM r WHERE rank <= 10 AND gain > 0
"""
