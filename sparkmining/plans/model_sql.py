"""DuckDB SQL stating what the deterministic model-preparation and matrix jobs return."""

from sparkmining.plans.recommend_sql import PARSED_RATINGS_SQL, RATINGS_SQL


def _int_id(col: str) -> str:
    stripped = f"ltrim({col}, '0')"
    value = f"CASE WHEN {stripped} = '' THEN 0 ELSE try_cast({stripped} AS BIGINT) END"
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+') AND length({stripped}) <= 10 "
        f"AND {value} < 2147483648 THEN CAST({value} AS INTEGER) END"
    )


ALS_RATINGS_SQL = f"""
SELECT user_id, item_id, max(rating) AS rating FROM (
  SELECT {_int_id('user_id')} AS user_id, {_int_id('item_id')} AS item_id, rating FROM ({RATINGS_SQL}) r
) WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
"""

RATING_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ({ALS_RATINGS_SQL}) a
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating,
       CASE WHEN ('0x' || substr(md5('111:' || user_id::VARCHAR || ':' || item_id::VARCHAR), 1, 8))::BIGINT
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM ({ALS_RATINGS_SQL}) a
"""

CENTERED_RATINGS_SQL = f"SELECT user_id, item_id, rating - 2.5 AS rating FROM ({ALS_RATINGS_SQL}) a"

BINARIZED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, CASE WHEN rating > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM ({CENTERED_RATINGS_SQL}) c
"""

USER_DENSE_INDEX_SQL = f"""
SELECT user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM ({RATINGS_SQL}) r)
"""

PROFILE_ENTRIES_SQL = f"""
WITH items AS (SELECT DISTINCT item_id FROM ({ALS_RATINGS_SQL}) a),
cols AS (SELECT range AS col_id FROM range(5)),
counts AS (
  SELECT item_id, CAST(ceil(rating) AS BIGINT) - 1 AS col_id, count(*) AS n
  FROM ({ALS_RATINGS_SQL}) a WHERE rating > 0 AND rating <= 5 GROUP BY ALL
)
SELECT CAST(i.item_id AS BIGINT) AS row_id, c.col_id, CAST(coalesce(n, 0) AS DOUBLE) AS value
FROM items i CROSS JOIN cols c LEFT JOIN counts k ON k.item_id = i.item_id AND k.col_id = c.col_id
"""

PROFILE_ROWS_SQL = f"""
SELECT row_id AS id, list(value ORDER BY col_id) AS values FROM ({PROFILE_ENTRIES_SQL}) e GROUP BY row_id
"""

PROFILE_TRANSPOSE_SQL = f"""
SELECT col_id AS id, list(value ORDER BY row_id) AS values FROM ({PROFILE_ENTRIES_SQL}) e GROUP BY col_id
"""

# Valid ratings with a whole-number epoch fourth field, arriving within 7 days.
ITEM_DAILY_COUNTS_SQL = f"""
WITH p AS (
  SELECT item_id, rating, received_at,
         to_timestamp(CAST(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[4] AS BIGINT)) AS rated_at
  FROM ({PARSED_RATINGS_SQL}) x
  WHERE reason IS NULL
    AND regexp_full_match(coalesce(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[4], ''), '[+-]?0*[0-9]{{1,12}}')
)
SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating
FROM p WHERE received_at <= rated_at + INTERVAL 7 DAY
GROUP BY ALL
"""

# Exact cosine of item rating vectors for pairs sharing a non-zero rater.
# Floating-point sums differ in the last bits between engines, so compare
# within a tolerance.
COSINE_PAIRS_SQL = f"""
WITH a AS ({ALS_RATINGS_SQL}),
norms AS (SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM a GROUP BY item_id),
nz AS (SELECT * FROM a WHERE rating <> 0),
dots AS (
  SELECT x.item_id AS id_a, y.item_id AS id_b, sum(x.rating * y.rating) AS dot
  FROM nz x JOIN nz y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL
)
SELECT id_a, id_b, dot / (na.norm * nb.norm) AS similarity
FROM dots JOIN norms na ON na.item_id = id_a JOIN norms nb ON nb.item_id = id_b
"""
