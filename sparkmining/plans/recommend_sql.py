"""DuckDB SQL stating what the rating and item-based recommendation jobs return.

Each constant is a complete query over the ``rating_lines`` view.
"""

# One trailing CR removed, then the line split on every comma.
_FIELDS = (
    "string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')"
)
_SCORE_TEXT = "trim(f[3], " + " || ".join(f"chr({i})" for i in range(33)) + ")"
_SCORE = (
    f"CASE WHEN regexp_full_match({_SCORE_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND isfinite(try_cast({_SCORE_TEXT} AS DOUBLE)) THEN try_cast({_SCORE_TEXT} AS DOUBLE) END"
)

PARSED_RATINGS_SQL = f"""
WITH split AS (SELECT file_name, line_no, line, received_at, {_FIELDS} AS f FROM rating_lines),
scored AS (
  SELECT *, CASE WHEN len(f) >= 3 THEN {_SCORE} END AS rating FROM split
)
SELECT file_name, line_no, line, received_at, f[1] AS user_id, f[2] AS item_id, rating,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
            WHEN rating IS NULL THEN 'bad_score' END AS reason
FROM scored
"""

RATINGS_SQL = f"""
SELECT file_name, line_no, user_id, item_id, rating FROM ({PARSED_RATINGS_SQL}) p WHERE reason IS NULL
"""

RATING_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({PARSED_RATINGS_SQL}) p WHERE reason IS NOT NULL
"""

USER_ITEM_RATINGS_SQL = f"""
SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_lines FROM ({RATINGS_SQL}) r GROUP BY ALL
"""

USER_VECTORS_SQL = f"""
SELECT user_id, list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id, rating) AS prefs
FROM ({RATINGS_SQL}) r GROUP BY user_id
"""

ITEM_PAIRS_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b FROM r a JOIN r b USING (user_id)
"""

COOCCURRENCE_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM r a JOIN r b USING (user_id) GROUP BY ALL
"""

PARTIAL_SCORES_SQL = f"""
WITH best AS (SELECT user_id, item_id, max(rating) AS rating FROM ({RATINGS_SQL}) r GROUP BY ALL),
cooc AS ({COOCCURRENCE_SQL})
SELECT b.user_id, b.item_id AS via_item, c.item_b AS item_id, c.n * b.rating AS partial
FROM best b JOIN cooc c ON c.item_a = b.item_id
"""

ITEM_SCORES_SQL = f"""
SELECT user_id, item_id, sum(partial) AS score FROM ({PARTIAL_SCORES_SQL}) p GROUP BY ALL
"""

UNSEEN_SCORES_SQL = f"""
SELECT s.* FROM ({ITEM_SCORES_SQL}) s
WHERE s.score <> 0
  AND NOT EXISTS (SELECT 1 FROM ({RATINGS_SQL}) r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
"""

TOP_K_PER_USER_SQL = f"""
SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
  FROM ({UNSEEN_SCORES_SQL}) u
) WHERE rank <= 10
"""

TARGET_USERS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSED_RATINGS_SQL}) p WHERE reason IS NULL)
SELECT DISTINCT user_id FROM v WHERE received_at >= (SELECT max(received_at) FROM v) - INTERVAL 7 DAY
"""

TARGETED_RECOMMENDATIONS_SQL = f"""
SELECT * FROM ({TOP_K_PER_USER_SQL}) t WHERE user_id IN ({TARGET_USERS_SQL})
"""

SIMILAR_ITEMS_BY_COOCCURRENCE_SQL = f"""
SELECT item_id, neighbor_id, CAST(n AS DOUBLE) AS similarity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT item_a AS item_id, item_b AS neighbor_id, n,
         row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS rank
  FROM ({COOCCURRENCE_SQL}) c WHERE item_a <> item_b
) WHERE rank <= 5
"""

RECOMMENDATION_LINES_SQL = f"""
SELECT user_id, rank, user_id || chr(9) || item_id || ',' || score::VARCHAR AS line FROM ({TOP_K_PER_USER_SQL}) t
"""

STAGE_VALUES_SQL = f"""
SELECT 'cooccurrence' AS layout, item_a AS key_a, item_b AS key_b, CAST(n AS DOUBLE) AS value FROM ({COOCCURRENCE_SQL}) c
UNION ALL
SELECT 'scores', user_id, item_id, score FROM ({ITEM_SCORES_SQL}) s
"""
