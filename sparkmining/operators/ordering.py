"""Global positions in a sort order, computed without a single-task window.

Rows are range-partitioned and sorted, each row gets its position inside its
partition, and partition offsets come from a table with one row per partition.
The sorted rows are checkpointed first so recomputation cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmining.session import cut_lineage

_LOW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (must be total)."""
    sorted_df = df.repartitionByRange(partitions, *order) if partitions else df.orderBy(*order)
    sorted_df = sorted_df.sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    fixed = cut_lineage(sorted_df)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small enough for a single-partition running sum.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        fixed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_mid", "_part", "_offset")
    )
