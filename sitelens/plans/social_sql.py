"""Reference SQL (DuckDB dialect) for the social-graph reports, over views ``people`` and
``likes``."""

_VERTICES = """
vertices AS (
  SELECT id, name, age, true AS known FROM people
  UNION ALL
  SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM likes UNION SELECT dst FROM likes)
  WHERE id NOT IN (SELECT id FROM people))
"""

_DEGREES = "WITH " + _VERTICES + """,
degrees AS (
  SELECT v.id, v.name, v.age,
         (SELECT count(*) FROM likes l WHERE l.dst = v.id) AS in_degree,
         (SELECT count(*) FROM likes l WHERE l.src = v.id) AS out_degree
  FROM vertices v)
"""

LIKE_GRAPH_VERTICES_SQL = "WITH " + _VERTICES + "SELECT * FROM vertices"

PEOPLE_OVER_30_SQL = "SELECT id, name, age FROM people WHERE age > 30"

LIKE_TRIPLETS_SQL = """
SELECT l.src, s.name AS src_name, s.age AS src_age, l.dst, d.name AS dst_name, d.age AS dst_age, l.weight
FROM likes l LEFT JOIN people s ON s.id = l.src LEFT JOIN people d ON d.id = l.dst
"""

LIKE_LISTING_SQL = """
SELECT l.src, l.dst, s.name AS src_name, d.name AS dst_name, l.weight, l.weight > 5 AS strong
FROM likes l LEFT JOIN people s ON s.id = l.src LEFT JOIN people d ON d.id = l.dst WHERE l.weight > 0
"""

PEOPLE_DEGREES_SQL = _DEGREES + "SELECT * FROM degrees"

BALANCED_PEOPLE_SQL = _DEGREES + "SELECT id, name, in_degree AS degree FROM degrees WHERE in_degree = out_degree"

MOST_FOLLOWED_PEOPLE_SQL = """
WITH c AS (SELECT dst AS id, count(*) AS in_degree FROM likes GROUP BY dst),
r AS (SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, * FROM c)
SELECT rank, r.id, p.name, in_degree FROM r LEFT JOIN people p USING (id) WHERE rank <= 100
"""

_FOLLOWERS = """
f AS (SELECT l.dst AS id, p.id AS follower_id, p.name AS follower_name, p.age AS follower_age
      FROM likes l JOIN people p ON p.id = l.src WHERE p.age IS NOT NULL),
best AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY follower_age DESC, follower_id) = 1)
"""

OLDEST_FOLLOWER_SQL = "WITH " + _FOLLOWERS + """
SELECT b.id, p.name, b.follower_id, b.follower_name, b.follower_age FROM best b LEFT JOIN people p USING (id)
"""

OLDEST_FOLLOWER_ALL_SQL = "WITH " + _VERTICES + ", " + _FOLLOWERS + """
SELECT v.id, v.name, b.follower_id, b.follower_name, b.follower_age FROM vertices v LEFT JOIN best b USING (id)
"""

MEAN_FOLLOWER_AGE_SQL = "WITH " + _VERTICES + ", " + _FOLLOWERS + """,
m AS (SELECT id, count(*) AS followers, avg(follower_age) AS mean_follower_age FROM f GROUP BY id)
SELECT v.id, v.name, coalesce(m.followers, 0) AS followers, m.mean_follower_age
FROM vertices v LEFT JOIN m USING (id)
"""

_ADULTS = """
kept AS (SELECT id FROM people WHERE age >= 30),
kept_edges AS (SELECT src, dst, weight FROM likes WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept))
"""

ADULT_SUBGRAPH_EDGES_SQL = "WITH " + _ADULTS + "SELECT * FROM kept_edges"

_ADULT_COMPONENTS = "WITH RECURSIVE " + _ADULTS + """,
adj AS (SELECT src AS a, dst AS b FROM kept_edges UNION SELECT dst, src FROM kept_edges),
reach(a, b) AS (SELECT id, id FROM kept UNION SELECT reach.a, adj.b FROM reach JOIN adj ON reach.b = adj.a),
comp AS (SELECT a AS id, min(b) AS component FROM reach GROUP BY a)
"""

ADULT_COMPONENTS_SQL = _ADULT_COMPONENTS + "SELECT * FROM comp"

COMPONENT_SIZES_SQL = _ADULT_COMPONENTS + """,
nv AS (SELECT component, count(*) AS num_vertices FROM comp GROUP BY component),
ne AS (SELECT c.component, count(*) AS num_edges FROM kept_edges e JOIN comp c ON c.id = e.src GROUP BY c.component)
SELECT nv.component, num_vertices, coalesce(num_edges, 0) AS num_edges FROM nv LEFT JOIN ne USING (component)
"""

_TIES = """
WITH t AS (SELECT DISTINCT src AS a, dst AS b FROM likes WHERE src <> dst UNION SELECT dst, src FROM likes WHERE src <> dst)
"""

TRIANGLE_COUNTS_SQL = _TIES + """,
n AS (SELECT a AS id, count(*) AS neighbours FROM t GROUP BY a),
c AS (SELECT x.a AS id, count(*) AS triangles FROM t x JOIN t y ON y.a = x.b JOIN t z ON z.a = x.a AND z.b = y.b
      WHERE x.b < y.b GROUP BY x.a),
v AS (SELECT id, name FROM people UNION ALL
      SELECT id, NULL FROM (SELECT src AS id FROM likes UNION SELECT dst FROM likes) WHERE id NOT IN (SELECT id FROM people))
SELECT id, name, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles
FROM v LEFT JOIN n USING (id) LEFT JOIN c USING (id)
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM likes),
c AS (SELECT x.src AS id, y.dst AS suggested_id, count(DISTINCT x.dst) AS common FROM e x JOIN e y ON y.src = x.dst
      WHERE y.dst <> x.src AND (x.src, y.dst) NOT IN (SELECT (src, dst) FROM e) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested_id) AS INTEGER) AS rank FROM c)
SELECT r.id, rank, suggested_id, p.name AS suggested_name, common FROM r LEFT JOIN people p ON p.id = suggested_id WHERE rank <= 10
"""
