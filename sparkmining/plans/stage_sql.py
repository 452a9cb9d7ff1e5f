"""DuckDB SQL stating the lines the stage writer saves for every layout."""

from sparkmining.plans.recommend_sql import COOCCURRENCE_SQL, ITEM_SCORES_SQL, USER_VECTORS_SQL
from sparkmining.plans.triangle_sql import ADJACENCY_LISTS_SQL, TRIANGLE_COUNT_SQL

STAGE_LINES_SQL = f"""
SELECT 'user_vectors' AS layout,
       user_id || chr(9) || list_aggr(list_transform(prefs, lambda p: p.item_id || ':' || p.rating::VARCHAR), 'string_agg', ',') AS line
FROM ({USER_VECTORS_SQL}) v
UNION ALL
SELECT 'cooccurrence', item_a || ':' || item_b || chr(9) || n::VARCHAR FROM ({COOCCURRENCE_SQL}) c
UNION ALL
SELECT 'scores', user_id || ',' || item_id || chr(9) || score::VARCHAR FROM ({ITEM_SCORES_SQL}) s
UNION ALL
SELECT 'adjacency', node || chr(9) || list_aggr(list_transform(neighbors, lambda n: n || ' '), 'string_agg', '')
FROM ({ADJACENCY_LISTS_SQL}) a
UNION ALL
SELECT 'count', 'count' || chr(9) || triangles::VARCHAR FROM ({TRIANGLE_COUNT_SQL}) t
"""
