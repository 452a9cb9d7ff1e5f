"""Every exact job equals its DuckDB statement, on clean and on odd tables."""

import pytest

from sparkmining.plans import (
    model_jobs,
    model_sql,
    recommend_jobs,
    recommend_sql,
    stage_jobs,
    stage_sql,
    text_jobs,
    text_sql,
    triangle_jobs,
    triangle_sql,
)
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (text_jobs.corpus_documents, text_sql.CORPUS_DOCUMENTS_SQL),
    (text_jobs.corpus_document_names, text_sql.DOCUMENT_NAMES_SQL),
    (text_jobs.corpus_tokens, text_sql.CORPUS_TOKENS_SQL),
    (text_jobs.stopwords, text_sql.STOPWORDS_SQL),
    (text_jobs.tokens_without_stopwords, text_sql.TOKENS_WITHOUT_STOPWORDS_SQL),
    (text_jobs.corpus_term_frequencies, text_sql.TERM_FREQUENCIES_SQL),
    (text_jobs.corpus_posting_lists, text_sql.POSTING_LISTS_SQL),
    (text_jobs.corpus_term_stats, text_sql.TERM_STATS_SQL),
    (text_jobs.build_inverted_index, text_sql.INVERTED_INDEX_SQL),
    (text_jobs.index_text_files, text_sql.INDEX_TEXT_SQL),
    (text_jobs.build_filtered_index, text_sql.FILTERED_INDEX_SQL),
    (text_jobs.filtered_posting_lines, text_sql.POSTING_LINES_SQL),
    (text_jobs.document_keywords, text_sql.DOCUMENT_KEYWORDS_SQL),
    (text_jobs.scan_term_cells, text_sql.CURRENT_CELLS_SQL),
    (text_jobs.export_term_cells, text_sql.CELL_EXPORT_SQL),
    (text_jobs.term_means_current, text_sql.TERM_MEANS_CURRENT_SQL),
    (text_jobs.incremental_index_merge, text_sql.INVERTED_INDEX_SQL),
    (recommend_jobs.ratings, recommend_sql.RATINGS_SQL),
    (recommend_jobs.rating_rejects, recommend_sql.RATING_REJECTS_SQL),
    (recommend_jobs.user_item_ratings, recommend_sql.USER_ITEM_RATINGS_SQL),
    (recommend_jobs.user_vectors, recommend_sql.USER_VECTORS_SQL),
    (recommend_jobs.item_pairs, recommend_sql.ITEM_PAIRS_SQL),
    (recommend_jobs.cooccurrence, recommend_sql.COOCCURRENCE_SQL),
    (recommend_jobs.partial_scores, recommend_sql.PARTIAL_SCORES_SQL),
    (recommend_jobs.item_scores, recommend_sql.ITEM_SCORES_SQL),
    (recommend_jobs.unseen_scores, recommend_sql.UNSEEN_SCORES_SQL),
    (recommend_jobs.top_k_per_user, recommend_sql.TOP_K_PER_USER_SQL),
    (recommend_jobs.itemcf_recommend, recommend_sql.TOP_K_PER_USER_SQL),
    (recommend_jobs.itemcf_recommend_targeted, recommend_sql.TARGETED_RECOMMENDATIONS_SQL),
    (recommend_jobs.itemcf_similar_items, recommend_sql.SIMILAR_ITEMS_BY_COOCCURRENCE_SQL),
    (recommend_jobs.recommendation_lines, recommend_sql.RECOMMENDATION_LINES_SQL),
    (stage_jobs.write_all_stages, stage_sql.STAGE_LINES_SQL),
    (triangle_jobs.edges, triangle_sql.EDGES_SQL),
    (triangle_jobs.follow_suggestions, triangle_sql.FOLLOW_SUGGESTIONS_SQL),
    (triangle_jobs.input_line_report, triangle_sql.INPUT_LINE_REPORT_SQL),
    (triangle_jobs.edge_rejects, triangle_sql.EDGE_REJECTS_SQL),
    (triangle_jobs.numeric_edges, triangle_sql.NUMERIC_EDGES_SQL),
    (triangle_jobs.edges_without_loops, triangle_sql.EDGES_WITHOUT_LOOPS_SQL),
    (triangle_jobs.canonical_edges, triangle_sql.CANONICAL_EDGES_SQL),
    (triangle_jobs.undirected_edges, triangle_sql.UNDIRECTED_EDGES_SQL),
    (triangle_jobs.mutual_edges, triangle_sql.MUTUAL_EDGES_SQL),
    (triangle_jobs.adjacency_lists, triangle_sql.ADJACENCY_LISTS_SQL),
    (triangle_jobs.wedges, triangle_sql.WEDGES_SQL),
    (triangle_jobs.closed_wedges, triangle_sql.CLOSED_WEDGES_SQL),
    (triangle_jobs.triangle_count, triangle_sql.TRIANGLE_COUNT_SQL),
    (triangle_jobs.mutual_triangle_count, triangle_sql.MUTUAL_TRIANGLE_COUNT_SQL),
    (triangle_jobs.degree_ordered_triangle_count, triangle_sql.TRIANGLE_COUNT_SQL),
    (triangle_jobs.out_degrees, triangle_sql.OUT_DEGREES_SQL),
    (triangle_jobs.local_clustering_coefficient, triangle_sql.LOCAL_CLUSTERING_SQL),
    (triangle_jobs.edge_triangle_support, triangle_sql.EDGE_SUPPORT_SQL),
    (triangle_jobs.partition_subgraphs, triangle_sql.PARTITION_SUBGRAPHS_SQL),
    (triangle_jobs.partitioned_triangle_count, triangle_sql.PARTITIONED_TRIANGLE_COUNT_SQL),
    (model_jobs.rating_summary, model_sql.RATING_SUMMARY_SQL),
    (model_jobs.split_ratings, model_sql.SPLIT_RATINGS_SQL),
    (model_jobs.center_ratings, model_sql.CENTERED_RATINGS_SQL),
    (model_jobs.binarize_ratings, model_sql.BINARIZED_RATINGS_SQL),
    (model_jobs.user_dense_index, model_sql.USER_DENSE_INDEX_SQL),
    (model_jobs.matrix_entries, model_sql.PROFILE_ENTRIES_SQL),
    (model_jobs.matrix_rows, model_sql.PROFILE_ROWS_SQL),
    (model_jobs.transpose, model_sql.PROFILE_TRANSPOSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables).collect(), run_sql(sql, tables))
