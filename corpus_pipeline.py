"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; ``run``
writes that as Parquet and hands the reread table to the next stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmining.llm import contamination, jobs, language_id, near_duplicates, packing, quality
from sparkmining.llm.tables import ROW, beside, read, stored
from sparkmining.llm.tokens import tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.judge(beside(docs, "text")).filter("kept").select(f"{ROW}.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    judged = language_id.identify(beside(docs, "text"), language_id.LanguageModel(docs))
    return judged.filter(f"lang_pred <> '{language_id.UNKNOWN}' AND NOT ambiguous").select(f"{ROW}.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop contaminated documents and cut short benchmark passages out of the others."""
    return contamination.remove_benchmark(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all token ids in training sequences; one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_path(jobs.PACKING_TOKENIZER), jobs.PACKING_END)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
