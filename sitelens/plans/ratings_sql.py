"""Reference SQL (DuckDB dialect) for the rating reports, over views ``ratings``, ``movies``
and ``elicited_ratings``."""

RATING_STATS_SQL = """
SELECT count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, count(DISTINCT item_id) AS num_items
FROM ratings
"""

RATINGS_PER_ITEM_SQL = "SELECT item_id, count(*) AS num_ratings FROM ratings GROUP BY item_id"

MOST_RATED_ITEMS_SQL = """
WITH c AS (SELECT item_id, count(*) AS num_ratings FROM ratings GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, item_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, r.item_id, num_ratings, m.title FROM r LEFT JOIN movies m USING (item_id) WHERE rank <= 50
"""

TOP_ITEMS_BY_RATING_SUM_SQL = """
WITH c AS (SELECT item_id, sum(rating) AS rating_sum FROM ratings GROUP BY item_id HAVING sum(rating) IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY rating_sum DESC, item_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, r.item_id, rating_sum, m.title FROM r LEFT JOIN movies m USING (item_id) WHERE rank <= 50
"""

# The ranks are the places where draws of java.util.Random(0).nextDouble() fall below 0.2.
RATING_CANDIDATES_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id FROM c)
SELECT rank, r.item_id, m.title FROM r LEFT JOIN movies m USING (item_id)
WHERE rank IN (12, 13, 14, 17, 29, 30, 34, 36, 37, 44, 47)
"""

_PERSONAL = """
personal AS (
  SELECT CAST(0 AS BIGINT) AS user_id, item_id, arg_max(rating, answered_at) AS rating
  FROM elicited_ratings GROUP BY item_id HAVING arg_max(rating, answered_at) <> 0)
"""

PERSONAL_RATINGS_SQL = "WITH " + _PERSONAL + "SELECT * FROM personal"

_SPLITS = "WITH " + _PERSONAL + """,
splits AS (
  SELECT user_id, item_id, rating, ts,
         CASE WHEN ts % 10 <= 5 THEN 'training' WHEN ts % 10 <= 7 THEN 'test' ELSE 'validation' END AS split
  FROM ratings WHERE rating IS NOT NULL
  UNION ALL
  SELECT user_id, item_id, rating, CAST(NULL AS BIGINT), 'training' FROM personal)
"""

RATING_SPLITS_SQL = _SPLITS + "SELECT * FROM splits"

SPLIT_COUNTS_SQL = _SPLITS + "SELECT split, count(*) AS num_rows FROM splits GROUP BY split"

_ITEM_MEAN = _SPLITS + """,
means AS (SELECT item_id, avg(rating) AS m FROM splits WHERE split = 'training' GROUP BY item_id),
overall AS (SELECT avg(rating) AS g FROM splits WHERE split = 'training'),
pred AS (SELECT s.split, s.rating, coalesce(means.m, overall.g) AS prediction
         FROM splits s LEFT JOIN means USING (item_id) CROSS JOIN overall WHERE s.split <> 'training')
"""

ITEM_MEAN_BASELINE_RMSE_SQL = _ITEM_MEAN + """
SELECT split, count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM pred GROUP BY split
"""

RMSE_SET_DIFFERENCE_SQL = _ITEM_MEAN + """
SELECT count(*) AS n_remaining, sqrt(avg(rating ^ 2)) AS value
FROM pred v WHERE v.split = 'validation'
  AND v.rating NOT IN (SELECT prediction FROM pred WHERE split = 'validation')
"""

TOP_MOVIES_PER_GENRE_SQL = """
WITH m AS (SELECT item_id, count(*) AS num_ratings, avg(rating) AS mean_rating FROM ratings
           WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY item_id HAVING count(*) >= 50),
g AS (SELECT item_id, title, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies),
r AS (SELECT genre, item_id, title, num_ratings, mean_rating, CAST(row_number() OVER (
        PARTITION BY genre ORDER BY mean_rating DESC, num_ratings DESC, item_id) AS INTEGER) AS rank
      FROM g JOIN m USING (item_id) WHERE genre NOT IN ('', '(no genres listed)'))
SELECT genre, rank, item_id, title, num_ratings, mean_rating FROM r WHERE rank <= 10
"""

SIMILAR_MOVIES_SQL = """
WITH l AS (SELECT user_id, item_id FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
           GROUP BY user_id, item_id HAVING arg_max(rating, (ts, rating)) >= 4),
n AS (SELECT item_id, count(*) AS fans FROM l GROUP BY item_id),
c AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT c.*, common / (n.fans + o.fans - common) AS similarity
      FROM c JOIN n USING (item_id) JOIN n o ON o.item_id = similar_item_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common DESC, similar_item_id) AS INTEGER) AS rank FROM s)
SELECT r.item_id, rank, similar_item_id, title, common, similarity
FROM r LEFT JOIN movies m ON m.item_id = similar_item_id WHERE rank <= 10
"""
