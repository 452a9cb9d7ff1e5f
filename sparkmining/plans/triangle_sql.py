"""DuckDB SQL stating what the graph and triangle jobs return, over ``edge_lines``."""

from sparkmining.plans.recommend_sql import PARSED_RATINGS_SQL

# One trailing CR removed; split on single spaces with trailing empty fields dropped.
_BODY = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

PARSED_EDGES_SQL = f"""
WITH b AS (SELECT file_name, line_no, line, {_BODY} AS body FROM edge_lines),
s AS (
  SELECT *, starts_with(body, '#') AS is_comment,
         CASE WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END AS f
  FROM b
)
SELECT file_name, line_no, line, is_comment, f[1] AS src, f[2] AS dst,
       CASE WHEN is_comment THEN NULL
            WHEN len(f) < 2 THEN 'too_few_fields'
            WHEN f[1] = '' OR f[2] = '' THEN 'empty_id' END AS reason
FROM s
"""

EDGES_SQL = f"""
SELECT file_name, line_no, src, dst FROM ({PARSED_EDGES_SQL}) p WHERE NOT is_comment AND reason IS NULL
"""

EDGE_REJECTS_SQL = f"SELECT file_name, line_no, line, reason FROM ({PARSED_EDGES_SQL}) p WHERE reason IS NOT NULL"

NUMERIC_EDGES_SQL = f"""
SELECT file_name, line_no, CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst FROM ({EDGES_SQL}) e
WHERE regexp_full_match(src, '[0-9]{{1,18}}') AND regexp_full_match(dst, '[0-9]{{1,18}}')
"""

EDGES_WITHOUT_LOOPS_SQL = f"SELECT * FROM ({EDGES_SQL}) e WHERE src <> dst"

CANONICAL_EDGES_SQL = f"""
SELECT file_name, line_no, least(src, dst) AS src, greatest(src, dst) AS dst, src > dst AS reversed
FROM ({EDGES_WITHOUT_LOOPS_SQL}) e
"""

UNDIRECTED_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({CANONICAL_EDGES_SQL}) c"

MUTUAL_EDGES_SQL = f"""
SELECT src, dst FROM ({CANONICAL_EDGES_SQL}) c GROUP BY src, dst HAVING bool_or(reversed) AND bool_or(NOT reversed)
"""

ADJACENCY_LISTS_SQL = f"SELECT src AS node, list(dst ORDER BY dst) AS neighbors FROM ({UNDIRECTED_EDGES_SQL}) u GROUP BY src"

WEDGES_SQL = f"""
WITH u AS ({UNDIRECTED_EDGES_SQL})
SELECT a.src AS apex, a.dst AS v, b.dst AS w FROM u a JOIN u b ON a.src = b.src AND a.dst < b.dst
"""


def _triangles(edges_sql: str) -> str:
    return f"""
WITH u AS ({edges_sql})
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c
FROM u ab JOIN u bc ON bc.src = ab.dst JOIN u ac ON ac.src = ab.src AND ac.dst = bc.dst
"""


TRIANGLES_SQL = _triangles(UNDIRECTED_EDGES_SQL)

CLOSED_WEDGES_SQL = f"SELECT b AS v, c AS w, count(*) AS n FROM ({TRIANGLES_SQL}) t GROUP BY b, c"

TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({TRIANGLES_SQL}) t"

MUTUAL_TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({_triangles(MUTUAL_EDGES_SQL)}) t"

OUT_DEGREES_SQL = f"SELECT src AS node, count(*) AS degree FROM ({EDGES_SQL}) e GROUP BY src"

_DEGREES = f"""
SELECT node, count(*) AS degree FROM (
  SELECT src AS node FROM ({UNDIRECTED_EDGES_SQL}) u UNION ALL SELECT dst FROM ({UNDIRECTED_EDGES_SQL}) u2
) GROUP BY node
"""

LOCAL_CLUSTERING_SQL = f"""
WITH t AS ({TRIANGLES_SQL}),
per AS (SELECT node, count(*) AS triangles FROM (SELECT a AS node FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY node),
d AS ({_DEGREES})
SELECT d.node, d.degree, coalesce(per.triangles, 0) AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0::DOUBLE * coalesce(per.triangles, 0) / (d.degree * (d.degree - 1)) END AS coefficient
FROM d LEFT JOIN per USING (node)
"""

EDGE_SUPPORT_SQL = f"""
WITH t AS ({TRIANGLES_SQL}),
s AS (
  SELECT src, dst, count(*) AS support FROM (
    SELECT a AS src, b AS dst FROM t UNION ALL SELECT a, c FROM t UNION ALL SELECT b, c FROM t
  ) GROUP BY src, dst
)
SELECT u.src, u.dst, coalesce(s.support, 0) AS support FROM ({UNDIRECTED_EDGES_SQL}) u LEFT JOIN s USING (src, dst)
"""

_NUMERIC_SIMPLE = f"""
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM ({NUMERIC_EDGES_SQL}) n WHERE src <> dst
"""
_WIDTH = f"(SELECT greatest(max(src), max(dst)) // 4 + 1 FROM ({NUMERIC_EDGES_SQL}) n)"
_TRIPLES = "SELECT * FROM (VALUES (0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3)) t(p1, p2, p3)"

PARTITION_SUBGRAPHS_SQL = f"""
WITH e AS (SELECT src, dst, src // {_WIDTH} AS bs, dst // {_WIDTH} AS bd FROM ({_NUMERIC_SIMPLE}) s)
SELECT CAST(p1 AS INTEGER) AS p1, CAST(p2 AS INTEGER) AS p2, CAST(p3 AS INTEGER) AS p3, src, dst
FROM e JOIN ({_TRIPLES}) t ON bs IN (p1, p2, p3) AND bd IN (p1, p2, p3)
"""

PARTITIONED_TRIANGLE_COUNT_SQL = f"""
WITH t AS ({_triangles(_NUMERIC_SIMPLE)}),
b AS (SELECT a // {_WIDTH} AS x, b // {_WIDTH} AS y, c // {_WIDTH} AS z FROM t),
s AS (SELECT list_sort(list_distinct([x, y, z])) AS bs FROM b),
owned AS (
  SELECT bs, CASE WHEN len(bs) = 3 THEN bs
                  ELSE list_sort(list_concat(bs, list_slice(list_filter([0, 1, 2, 3], lambda v: NOT list_contains(bs, v)), 1, 3 - len(bs)))) END AS owner
  FROM s
)
SELECT CAST(p1 AS INTEGER) AS p1, CAST(p2 AS INTEGER) AS p2, CAST(p3 AS INTEGER) AS p3,
       count(o.bs) FILTER (WHERE list_has_all([p1, p2, p3], o.bs)) AS n_local,
       count(o.bs) FILTER (WHERE o.owner = [p1, p2, p3]) AS n_owned
FROM ({_TRIPLES}) t LEFT JOIN owned o ON true
GROUP BY p1, p2, p3
"""

_FOLLOWS = f"SELECT DISTINCT src, dst FROM ({EDGES_WITHOUT_LOOPS_SQL}) e"

FOLLOW_SUGGESTIONS_SQL = f"""
WITH f AS ({_FOLLOWS}),
c AS (
  SELECT a.src AS account, b.dst AS suggestion, count(*) AS n_via
  FROM f a JOIN f b ON a.dst = b.src AND a.src <> b.dst
  WHERE NOT EXISTS (SELECT 1 FROM f k WHERE k.src = a.src AND k.dst = b.dst)
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY account ORDER BY n_via DESC, suggestion) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

INPUT_LINE_REPORT_SQL = f"""
SELECT source, file_name, status, count(*) AS n_lines FROM (
  SELECT 'ratings' AS source, file_name, coalesce(reason, 'valid') AS status FROM ({PARSED_RATINGS_SQL}) r
  UNION ALL
  SELECT 'edges', file_name, CASE WHEN is_comment THEN 'comment' ELSE coalesce(reason, 'valid') END FROM ({PARSED_EDGES_SQL}) p
) GROUP BY ALL
"""
