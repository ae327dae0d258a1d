"""Reference SQL (DuckDB dialect) for the link-graph reports, over a view ``articles``."""

# Characters U+0001..U+0020, trimmed from both ends of titles and bodies.
_CONTROL = "||".join(f"chr({i})" for i in range(1, 33))

# Java String.hashCode over UTF-16 units: a code point above U+FFFF is two units (a
# surrogate pair), folded as h * 961 + high * 31 + low.
_HASH = """(CASE WHEN {k} = '' THEN 0 ELSE (
  list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(string_split({k}, ''), lambda c: CAST(unicode(c) AS BIGINT))),
    lambda h, u: CASE WHEN u < 65536 THEN (h * 31 + u) % 4294967296
                 ELSE (h * 961 + (55296 + ((u - 65536) >> 10)) * 31 + (56320 + ((u - 65536) & 1023))) % 4294967296 END)
  + 2147483648) % 4294967296 - 2147483648 END)"""


def _hash(expr: str) -> str:
    return _HASH.format(k=f"replace(lower({expr}), ' ', '')")


_ARTICLES = f"""
s AS (SELECT shard, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM articles),
a AS (SELECT shard, line_no, trim(f[1], {_CONTROL}) AS title, trim(f[2], {_CONTROL}) AS body
      FROM s WHERE len(f) >= 2 AND NOT contains(f[2], 'REDIRECT')),
v AS (SELECT {_hash('title')} AS id, min(title) AS title, count(*) AS articles FROM a WHERE title <> '' GROUP BY 1),
links AS (SELECT {_hash('title')} AS src, target, {_hash('target')} AS dst FROM (
  SELECT title, replace(replace(unnest(regexp_extract_all(body, '\\[\\[.+?\\]\\]')), '[[', ''), ']]', '') AS target
  FROM a)),
edges AS (SELECT src, dst, 1.0 AS weight FROM links WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
"""

ARTICLE_SHARD_SCAN_SQL = "SELECT shard, line_no, line FROM articles WHERE shard LIKE 'part%1'"

PARSED_ARTICLES_SQL = "WITH " + _ARTICLES + "SELECT shard, line_no, title, body FROM a"

ARTICLE_VERTICES_SQL = "WITH " + _ARTICLES + "SELECT id, title, articles FROM v"

TITLE_HASH_COLLISIONS_SQL = f"""
WITH s AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM articles),
a AS (SELECT trim(f[1], {_CONTROL}) AS title FROM s WHERE len(f) >= 2 AND NOT contains(f[2], 'REDIRECT')),
k AS (SELECT DISTINCT replace(lower(title), ' ', '') AS key FROM a WHERE title <> '')
SELECT {_HASH.format(k='key')} AS id, list_sort(list(key)) AS keys FROM k GROUP BY 1 HAVING count(*) >= 2
"""

LINK_EDGES_SQL = "WITH " + _ARTICLES + "SELECT src, dst, weight FROM edges"

MISSING_LINK_TARGETS_SQL = "WITH " + _ARTICLES + """
SELECT dst AS id, min(target) AS target, count(*) AS num_links, count(DISTINCT src) AS num_sources
FROM links WHERE dst NOT IN (SELECT id FROM v) GROUP BY dst
"""


def _pagerank(vertex_filter: str, rounds: int = 5) -> str:
    steps = []
    for i in range(1, rounds + 1):
        steps.append(f"""r{i} AS (SELECT gv.id, 0.15 + 0.85 * coalesce(sum(r{i - 1}.rank * sh.share), 0) AS rank
          FROM gv LEFT JOIN sh ON sh.dst = gv.id LEFT JOIN r{i - 1} ON r{i - 1}.id = sh.src GROUP BY gv.id)""")
    return "WITH " + _ARTICLES + f""",
gv AS (SELECT id, title FROM v WHERE {vertex_filter}),
ge AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM gv) AND dst IN (SELECT id FROM gv)),
m AS (SELECT src, dst, count(*) AS m FROM ge GROUP BY src, dst),
od AS (SELECT src, count(*) AS outdeg FROM ge GROUP BY src),
sh AS (SELECT m.src, m.dst, m.m / od.outdeg AS share FROM m JOIN od USING (src)),
r0 AS (SELECT id, 0.15 AS rank FROM gv),
""" + ",\n".join(steps) + f"""
SELECT gv.id, gv.title, r{rounds}.rank FROM gv JOIN r{rounds} USING (id)
"""


LINK_PAGERANK_SQL = _pagerank("true")

TOPIC_PAGERANK_SQL = _pagerank("contains(lower(title), 'berkeley')")

LINK_COMPONENTS_SQL = "WITH RECURSIVE " + _ARTICLES + """,
adj AS (SELECT src AS x, dst AS y FROM edges UNION SELECT dst, src FROM edges),
reach(x, y) AS (SELECT id, id FROM v UNION SELECT reach.x, adj.y FROM reach JOIN adj ON reach.y = adj.x)
SELECT x AS id, min(y) AS component FROM reach GROUP BY x
"""

LINK_DISTANCES_SQL = "WITH RECURSIVE " + _ARTICLES + f""",
e AS (SELECT DISTINCT src, dst FROM edges),
walk AS (SELECT id, 0 AS clicks FROM v WHERE id = {_hash("'Berkeley'")}
         UNION SELECT e.dst, walk.clicks + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.clicks < 25)
SELECT v.id, v.title, min(clicks) AS clicks FROM walk JOIN v USING (id) GROUP BY ALL
"""

_KEY = "replace(replace(lower({name}), '_', ''), ' ', '')"
_LINK_KEY = _KEY.format(name="regexp_extract(replace(replace({link}, '[[', ''), ']]', ''), '^[^|#]*')")

# Redirects are followed for at most 50 steps.
_RESOLVED = f"""
WITH RECURSIVE s AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM articles),
named AS (SELECT trim(f[1], {_CONTROL}) AS name, trim(f[2], {_CONTROL}) AS body FROM s WHERE len(f) >= 2),
r AS (SELECT {_KEY.format(name='name')} AS key, name, body, lower(left(body, 9)) = '#redirect' AS redirect FROM named),
keys AS (
  SELECT key, min(name) FILTER (WHERE NOT redirect) AS title,
         min(nullif({_LINK_KEY.format(link="regexp_extract(body, '\\[\\[.+?\\]\\]')")}, '')) FILTER (WHERE redirect) AS target
  FROM r WHERE key <> '' GROUP BY key),
chain AS (SELECT key, target, 1 AS steps FROM keys WHERE title IS NULL
          UNION SELECT chain.key, keys.target, steps + 1 FROM chain JOIN keys ON keys.key = chain.target
          WHERE keys.title IS NULL AND steps < 50),
ends AS (SELECT key, key AS article FROM keys WHERE title IS NOT NULL
         UNION SELECT chain.key, chain.target FROM chain JOIN keys ON keys.key = chain.target WHERE keys.title IS NOT NULL)
"""

RESOLVED_ARTICLE_RANKING_SQL = _RESOLVED + f""",
links AS (SELECT key AS src, unnest(regexp_extract_all(body, '\\[\\[.+?\\]\\]')) AS link FROM r WHERE key <> '' AND NOT redirect),
e AS (SELECT src, article AS dst FROM links JOIN ends ON ends.key = {_LINK_KEY.format(link='link')}),
m AS (SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM e GROUP BY src, dst),
r0 AS (SELECT key, title, 0.15 AS rank FROM keys WHERE title IS NOT NULL),
""" + ",\n".join(f"""r{i} AS (SELECT g.key, g.title, 0.15 + 0.85 * coalesce(sum(p.rank * m.share), 0) AS rank
  FROM r0 g LEFT JOIN m ON m.dst = g.key LEFT JOIN r{i - 1} p ON p.key = m.src GROUP BY g.key, g.title)""" for i in range(1, 6)) + """
SELECT key, title, rank FROM r5
"""

ARTICLE_TRAFFIC_SQL = _RESOLVED + f""",
l AS (SELECT DISTINCT file_name, line_no, string_split(line, ' ') AS p FROM pagecounts),
w AS (SELECT {_KEY.format(name='url_decode(p[3])')} AS key, TRY_CAST(p[4] AS INTEGER) AS views FROM l
      WHERE p[2] = 'en' AND p[3] NOT IN ('', '\\N') AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL),
t AS (SELECT coalesce(article, w.key) AS key, sum(views) AS views FROM w LEFT JOIN ends USING (key) WHERE w.key <> '' GROUP BY 1)
SELECT key, title, CAST(coalesce(views, 0) AS BIGINT) AS views
FROM (SELECT key, title FROM keys WHERE title IS NOT NULL) FULL JOIN t USING (key)
"""

ARTICLE_SEARCH_SQL = f"""
WITH s AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM articles),
a AS (SELECT trim(f[1], {_CONTROL}) AS title, trim(f[2], {_CONTROL}) AS body FROM s WHERE len(f) >= 2 AND NOT contains(f[2], 'REDIRECT')),
k AS (SELECT replace(lower(title), ' ', '') AS key, title, body FROM a WHERE title <> ''),
names AS (SELECT key, min(title) AS title FROM k GROUP BY key),
texts AS (SELECT DISTINCT key, body AS text FROM k UNION ALL SELECT key, title FROM names),
words AS (SELECT key, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))) AS word FROM texts),
hits AS (SELECT key, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY key) AS length FROM words GROUP BY key, word),
total AS (SELECT (SELECT count(*) FROM names) AS n_articles, (SELECT count(*) FROM words) / (SELECT count(*) FROM names) AS mean),
holding AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
asked AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (VALUES ('berkeley'), ('berkeley hills')) p(phrase)),
scores AS (SELECT phrase, title, round(sum(ln(1 + (n_articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
           FROM asked JOIN holding USING (word) JOIN hits USING (word) JOIN names USING (key), total GROUP BY phrase, title)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, title) AS INTEGER) AS rank, title, score
FROM scores QUALIFY rank <= 10
"""
