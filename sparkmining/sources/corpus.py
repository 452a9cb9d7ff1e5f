"""The segmented-text corpus: one row per line, tagged with its document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.functions.parsing import doc_name
from sparkmining.sources.tables import read_table


def corpus_lines(lines: DataFrame) -> DataFrame:
    """Tag each stored line with its document: the file name less its suffix.

    Text is kept exactly as stored (nulls, blanks and repeats included).
    Columns: doc, file_name, line_no, text.
    """
    return lines.select(
        doc_name("file_name").alias("doc"), "file_name", "line_no", "text"
    )


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan ``corpus_lines`` of ``tables_dir`` into document-tagged lines."""
    return corpus_lines(read_table(spark, tables_dir, "corpus_lines"))


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of segmented text files into document-tagged lines.

    Each line is tagged with its file's base name, URL-decoded from the
    scan metadata. Columns: doc, file_name, line_no, text; line_no is null, since a
    large file is scanned in parts.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    named = raw.select(
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("text"),
    )
    return named.select(
        doc_name("file_name").alias("doc"),
        "file_name",
        F.lit(None).cast("long").alias("line_no"),
        "text",
    )


def document_names(lines: DataFrame) -> DataFrame:
    """Every document with its number of files and lines. Columns: doc, n_files, n_lines."""
    return corpus_lines(lines).groupBy("doc").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
    )
