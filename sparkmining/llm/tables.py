"""Reading the text tables and keeping one run's intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.session import new_run_dir, save_table

# Rows labelled for training have this remainder or another; these are held out.
FOLDS = 4
HELD_OUT_FOLD = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, in any store that Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Holds a table's own columns while an operator adds others, which may have their names.
ROW = "_row"


def beside(df: DataFrame, *needed: str) -> DataFrame:
    """``df`` with all its columns in the struct ``ROW``, and ``needed`` ones beside it."""
    return df.select(F.struct(*df.columns).alias(ROW), *needed)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, as a Parquet table in a fresh shared folder."""
    return save_table(df, new_run_dir(df.sparkSession, job))


def held_out(doc_id: Column) -> Column:
    """True for documents kept out of training, by a hash of their id."""
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD


def training_sample(df: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Rows with a label, about ``rows_per_label`` of each label and never over 1.2 times that.

    One count per label sets the share of rows to take; a hash of ``doc_id``
    chooses them, so the same table always gives the same sample.
    """
    labelled = df.filter(F.col(label).isNotNull())
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    draw = F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1_000_000)) / 1_000_000
    taken = F.lit(False)
    for row in sizes:
        taken = taken | ((F.col(label) == F.lit(row[label])) & (draw < rows_per_label / row["n"]))
    return labelled.filter(taken).limit(int(1.2 * rows_per_label * max(1, len(sizes))))
