"""DuckDB SQL stating what the indexing jobs return, over the raw tables as views.

Each constant is a complete query over ``corpus_lines``, ``stopword_cells`` and
``termstat_cells``; tests run it in DuckDB and compare with the Spark job.
"""

# Document name: the file name less one literal segmented suffix at its end.
DOC_EXPR = (
    "CASE WHEN suffix(file_name, '.txt.segmented') OR suffix(file_name, '.TXT.segmented') "
    "THEN left(file_name, length(file_name) - 14) ELSE file_name END"
)

CORPUS_DOCUMENTS_SQL = f"SELECT {DOC_EXPR} AS doc, file_name, line_no, text FROM corpus_lines"

DOCUMENT_NAMES_SQL = f"""
SELECT {DOC_EXPR} AS doc, count(DISTINCT file_name) AS n_files, count(*) AS n_lines
FROM corpus_lines GROUP BY 1
"""

# Tokens split on runs of space, tab, LF, CR and form feed; 1-based positions.
CORPUS_TOKENS_SQL = f"""
WITH lines AS (
  SELECT {DOC_EXPR} AS doc, file_name, line_no,
         string_split_regex(regexp_replace(text, '^[ \\t\\n\\r\\f]+', ''), '[ \\t\\n\\r\\f]+') AS toks
  FROM corpus_lines WHERE text IS NOT NULL
), exploded AS (
  SELECT doc, file_name, line_no, unnest(toks) AS term, generate_subscripts(toks, 1) AS pos FROM lines
)
SELECT doc, file_name, line_no, CAST(pos AS INTEGER) AS pos, term FROM exploded WHERE term <> ''
"""

STOPWORDS_SQL = "SELECT DISTINCT row_key AS term FROM stopword_cells"

TOKENS_WITHOUT_STOPWORDS_SQL = f"""
SELECT * FROM ({CORPUS_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM stopword_cells s WHERE s.row_key = t.term)
"""

TERM_FREQUENCIES_SQL = f"SELECT term, doc, count(*) AS tf FROM ({CORPUS_TOKENS_SQL}) t GROUP BY term, doc"

FILTERED_TERM_FREQUENCIES_SQL = (
    f"SELECT term, doc, count(*) AS tf FROM ({TOKENS_WITHOUT_STOPWORDS_SQL}) t GROUP BY term, doc"
)


def _index(tf_sql: str) -> str:
    return f"""
SELECT term,
       list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings,
       sum(tf)::BIGINT AS total_tf, count(*) AS doc_freq,
       sum(tf)::DOUBLE / count(*) AS avg_tf
FROM ({tf_sql}) f GROUP BY term
"""


INVERTED_INDEX_SQL = _index(TERM_FREQUENCIES_SQL)
FILTERED_INDEX_SQL = _index(FILTERED_TERM_FREQUENCIES_SQL)

POSTING_LISTS_SQL = f"""
SELECT term, list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings
FROM ({TERM_FREQUENCIES_SQL}) f GROUP BY term
"""

TERM_STATS_SQL = f"""
SELECT term, sum(tf)::BIGINT AS total_tf, count(*) AS doc_freq, sum(tf)::DOUBLE / count(*) AS avg_tf
FROM ({TERM_FREQUENCIES_SQL}) f GROUP BY term
"""

# Half-up thousandths of total_tf / doc_freq, from integers only.
INDEX_TEXT_SQL = f"""
WITH idx AS ({INVERTED_INDEX_SQL}),
th AS (SELECT term, postings, (2000 * total_tf + doc_freq) // (2 * doc_freq) AS k FROM idx)
SELECT term,
       list_aggr(list_transform(postings, lambda p: p.doc || ':' || p.tf::VARCHAR || ' '), 'string_agg', '') AS postings_text,
       (k // 1000)::VARCHAR || '.' || lpad((k % 1000)::VARCHAR, 3, '0') AS mean_text
FROM th
"""

POSTING_LINES_SQL = f"""
SELECT term,
       term || chr(9) || list_aggr(list_transform(postings, lambda p: p.doc || ':' || p.tf::VARCHAR || ' '), 'string_agg', '') AS line
FROM ({FILTERED_INDEX_SQL}) idx
"""

CURRENT_CELLS_SQL = """
WITH newest AS (
  SELECT row_key, family, qualifier, max(version) AS version FROM termstat_cells GROUP BY ALL
)
SELECT c.row_key, c.family, c.qualifier, max(c.value) AS value, n.version
FROM termstat_cells c JOIN newest n USING (row_key, family, qualifier, version)
GROUP BY c.row_key, c.family, c.qualifier, n.version
"""

CELL_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS line_no, row_key || chr(9) || value AS line
FROM ({CURRENT_CELLS_SQL}) c
"""

# Trim code points up to U+0020, then parse a finite decimal.
_TRIMMED = "trim(value, " + " || ".join(f"chr({i})" for i in range(33)) + ")"

TERM_MEANS_CURRENT_SQL = f"""
SELECT row_key, value,
       CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast({_TRIMMED} AS DOUBLE))
            THEN try_cast({_TRIMMED} AS DOUBLE) END AS avg_tf
FROM ({CURRENT_CELLS_SQL}) c
WHERE family = 'content' AND qualifier = 'count'
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH f AS ({FILTERED_TERM_FREQUENCIES_SQL}),
s AS (
  SELECT doc, term, tf,
         round(tf * ln((SELECT count(DISTINCT doc) FROM f)::DOUBLE / count(*) OVER (PARTITION BY term)), 6) AS score
  FROM f
)
SELECT *, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, term) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
"""
