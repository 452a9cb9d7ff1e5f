"""Explicit schemas of the raw input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EDGE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

KEYED_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "rating_lines": RATING_LINES,
    "edge_lines": EDGE_LINES,
    "stopword_cells": KEYED_CELLS,
    "termstat_cells": KEYED_CELLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables of raw lines, which grow with the data; the cell tables are small logs.
LINE_TABLES = ("corpus_lines", "rating_lines", "edge_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``tables_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in LINE_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over the cluster's cores.

    A table stored as a few large row groups scans as a few tasks, which would
    leave the parsing and tokenizing stage serial. When the scan has under half
    the default parallelism, the lines are redistributed round robin; a large
    table already splits into many tasks and is left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df
