"""Reference SQL (DuckDB dialect) for the hashtag reports, over a view ``posts``."""

# Tag occurrences: words split on single spaces, kept when they start with '#'.
_TAGS = """
WITH w AS (SELECT post_id, created_at, received_at, string_split(text, ' ') AS f FROM posts WHERE text IS NOT NULL),
o AS (SELECT post_id, timezone('UTC', created_at) AS created_at, timezone('UTC', received_at) AS received_at,
             CAST(t.i AS INTEGER) AS position, f[t.i] AS tag
      FROM w, generate_series(1, len(w.f)) t(i) WHERE starts_with(f[t.i], '#'))
"""

# Each occurrence in the four 120 s windows, starting at multiples of 30 s, holding its time.
_WINDOWED = """
, win AS (
  SELECT make_timestamp(CAST((floor(epoch_us({t}) / 30000000) - j) * 30000000 AS BIGINT)) AS window_start, tag
  FROM o, range(0, 4) r(j))
, counts AS (
  SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, tag, count(*) AS count
  FROM win GROUP BY window_start, tag)
"""

HASHTAG_OCCURRENCES_SQL = _TAGS + "SELECT post_id, created_at, position, tag FROM o"

HASHTAG_TOTALS_SQL = _TAGS + "SELECT tag, count(*) AS count, count(DISTINCT post_id) AS posts FROM o GROUP BY tag"

HASHTAG_WINDOW_COUNTS_SQL = _TAGS + _WINDOWED.format(t="created_at") + "SELECT * FROM counts"

HASHTAG_ARRIVAL_WINDOWS_SQL = _TAGS + _WINDOWED.format(t="received_at") + "SELECT * FROM counts"

_TOP10 = """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, tag) AS rank FROM counts)
WHERE rank <= 10
"""

HASHTAG_WINDOW_TOP10_SQL = _TAGS + _WINDOWED.format(t="created_at") + _TOP10

HASHTAG_WINDOW_TOP10_ARRIVAL_SQL = _TAGS + _WINDOWED.format(t="received_at") + _TOP10

HASHTAG_WINDOW_RAREST10_SQL = _TAGS + _WINDOWED.format(t="created_at") + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count ASC, tag) AS rank FROM counts)
WHERE rank <= 10
"""

FIRST_ARRIVALS_SQL = """
SELECT post_id, timezone('UTC', created_at) AS created_at, timezone('UTC', received_at) AS received_at,
       author_id, lang, text
FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""

HASHTAG_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT post_id, list_distinct(list_filter(string_split(text, ' '), lambda w: starts_with(w, '#'))) AS tags
           FROM posts WHERE text IS NOT NULL),
a AS (SELECT post_id, tags, unnest(tags) AS tag_a FROM t),
b AS (SELECT post_id, tag_a, unnest(tags) AS tag_b FROM a)
SELECT tag_a, tag_b, count(DISTINCT post_id) AS posts FROM b WHERE tag_a < tag_b GROUP BY tag_a, tag_b
"""

HASHTAG_BURSTS_SQL = """
WITH u AS (SELECT CAST(floor(epoch(created_at) / 120) AS BIGINT) AS slot, author_id, unnest(string_split(text, ' ')) AS tag FROM posts),
a AS (SELECT tag, slot, count(DISTINCT author_id) AS authors FROM u WHERE starts_with(tag, '#') GROUP BY tag, slot),
e AS (SELECT *, coalesce(sum(authors) OVER (PARTITION BY tag ORDER BY slot RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS earlier FROM a),
r AS (SELECT *, slot - row_number() OVER (PARTITION BY tag ORDER BY slot) AS run FROM e
      WHERE authors >= 5 AND authors > 3 * earlier / 30 AND slot >= (SELECT min(floor(epoch(created_at) / 120)) + 30 FROM posts))
SELECT tag, make_timestamp(min(slot) * 120000000) AS burst_start, make_timestamp((max(slot) + 1) * 120000000) AS burst_end,
       max(authors) AS peak_authors
FROM r GROUP BY tag, run
"""
