"""Indexing jobs over the segmented corpus and the keyed statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.operators import document_similarity, text
from sparkmining.session import new_run_dir, save_table
from sparkmining.sources.versioned import VersionedTable
from sparkmining.sources import cells as cellstore
from sparkmining.sources import corpus, text_sinks
from sparkmining.sources.tables import read_table

# Lines loaded before this instant form the existing index of the merge job.
MERGE_CUTOFF = "2026-03-01 00:00:00"


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.read_corpus(spark, tables_dir)


def corpus_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.document_names(read_table(spark, tables_dir, "corpus_lines"))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(corpus.read_corpus(spark, tables_dir))


def stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopword set: distinct row keys of the keyed stopword table."""
    return cellstore.row_keys(read_table(spark, tables_dir, "stopword_cells"))


def tokens_without_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = text.tokenize(corpus.read_corpus(spark, tables_dir))
    return text.remove_stopwords(tokens, stopwords(spark, tables_dir))


def corpus_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_frequencies(corpus_tokens(spark, tables_dir))


def corpus_posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.posting_lists(corpus_term_frequencies(spark, tables_dir))


def corpus_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_stats(corpus_term_frequencies(spark, tables_dir))


def build_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every term of the corpus, store it, and write the two-line text index."""
    out = new_run_dir(spark, "inverted_index")
    index = save_table(text.inverted_index(corpus.read_corpus(spark, tables_dir)), f"{out}/index")
    text_sinks.write_index(index, f"{out}/text")
    return index


def index_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder of segmented text files, each document named by its file.

    Stores the index and writes it as text. Files whose names differ only in the
    segmented suffix form one document. The folder is only read.
    """
    out = new_run_dir(spark, "folder_index")
    index = save_table(text.inverted_index(corpus.read_corpus_files(spark, folder)), f"{out}/index")
    text_sinks.write_index(index, f"{out}/text")
    return index


def index_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index as gzip-compressed text; returns the formatted rows."""
    out = new_run_dir(spark, "index_text")
    index = save_table(text.inverted_index(corpus.read_corpus(spark, tables_dir)), f"{out}/index")
    return text_sinks.write_index(index, f"{out}/text", compression="gzip")


def _filtered_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.inverted_index(corpus.read_corpus(spark, tables_dir), stopwords(spark, tables_dir))


def build_filtered_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index without stopwords: store it, write posting lines, and put term means.

    The keyed statistics table is copied into the run folder once and the new
    puts are appended to that copy, so the input table is never modified.
    """
    out = new_run_dir(spark, "filtered_index")
    index = save_table(_filtered_index(spark, tables_dir), f"{out}/index")
    text_sinks.write_postings(index, f"{out}/postings")
    table = f"{out}/termstat_cells"
    cellstore.append_puts(read_table(spark, tables_dir, "termstat_cells"), table)
    upsert_term_means(spark, index, table)
    return index


def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The terms that best tell each document from the others, without stopwords."""
    index = save_table(_filtered_index(spark, tables_dir), f"{new_run_dir(spark, 'keywords')}/index")
    return text.document_keywords(index, k)


def upsert_term_means(spark: SparkSession, index: DataFrame, table: str) -> None:
    """Append one ``content:count`` put per term at a version above all stored ones."""
    version = cellstore.next_version(cellstore.read_cell_log(spark, table))
    cellstore.append_puts(cellstore.count_puts(index, version), table)


def filtered_posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "postings")
    index = save_table(_filtered_index(spark, tables_dir), f"{out}/index")
    return text_sinks.write_postings(index, f"{out}/postings")


def scan_term_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellstore.current_cells(read_table(spark, tables_dir, "termstat_cells"))


def upsert_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the filtered index's term means into a copy of the statistics table.

    Returns the table's state after the merge. Running the merge twice changes
    no value: the second put of a term carries the same text.
    """
    out = new_run_dir(spark, "termstat_upsert")
    table = f"{out}/termstat_cells"
    cellstore.append_puts(read_table(spark, tables_dir, "termstat_cells"), table)
    index = save_table(_filtered_index(spark, tables_dir), f"{out}/index")
    upsert_term_means(spark, index, table)
    return cellstore.current_cells(cellstore.read_cell_log(spark, table))


def export_term_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "cell_export")
    cells = cellstore.current_cells(read_table(spark, tables_dir, "termstat_cells"))
    return text_sinks.export_cells(cells, f"{out}/cells")


def term_means_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ``content:count`` of every term, with its text parsed to a double."""
    from sparkmining.functions.parsing import finite_decimal, java_trim

    cells = cellstore.current_cells(read_table(spark, tables_dir, "termstat_cells"))
    counts = cells.filter((F.col("family") == "content") & (F.col("qualifier") == "count"))
    return counts.select("row_key", "value", finite_decimal(java_trim("value")).alias("avg_tf"))


def incremental_index_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index of early files, then merge in the files loaded later.

    The existing index is a committed version of an index store; the merge
    reads it, adds the new files' counts and commits the result as the next
    version.
    """
    store = VersionedTable(spark, f"{new_run_dir(spark, 'index_merge')}/index")
    lines = read_table(spark, tables_dir, "corpus_lines")
    cutoff = F.to_timestamp(F.lit(MERGE_CUTOFF))
    early = corpus.corpus_lines(lines.filter(F.col("loaded_at") < cutoff))
    late = corpus.corpus_lines(lines.filter(~(F.col("loaded_at") < cutoff)))
    store.commit(text.inverted_index(early))
    return merge_into_index(store, late)


def merge_into_index(store: VersionedTable, new_lines: DataFrame) -> DataFrame:
    """Add the term frequencies of ``new_lines`` to the store's current index."""
    existing = text.frequencies_from_index(store.current())
    batch = text.term_frequencies(text.tokenize(new_lines))
    store.commit(text.index_from_frequencies(text.merge_frequencies(existing, batch)))
    return store.current()


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Estimated 100 most frequent terms, in one pass of bounded memory."""
    tokens = text.tokenize(corpus.read_corpus(spark, tables_dir))
    return text.frequent_terms(tokens, k).withColumnRenamed("estimate", "est_total")


def similar_documents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each document's k nearest documents by the words that remain without stopwords."""
    frequencies = text.term_frequencies(tokens_without_stopwords(spark, tables_dir))
    tf = save_table(frequencies, f"{new_run_dir(spark, 'similar_documents')}/frequencies")
    return document_similarity.similar_documents(tf, k)
