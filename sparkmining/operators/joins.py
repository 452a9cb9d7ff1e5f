"""Joins in which one key may hold a large share of the rows.

A user with many ratings, a blockbuster item or a hub account would put all pairs
of a key into one task. Such hot keys are cut into slices on both sides: a row goes
into one slice of its own side and is copied to every slice of the other, so each
task pairs two slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.session import new_run_dir, save_table

# Rows of one key and side in one slice: a task makes at most about its square of pairs.
SLICE_ROWS = 4_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Keys of both sides with over ``slice_rows`` rows on one, and the slices of either side."""
    sides = left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionAll(
        right.select(key, F.lit(0), F.lit(1))
    )
    slices = [F.ceil(F.sum(c) / slice_rows).alias(n) for c, n in (("_l", "_left_slices"), ("_r", "_right_slices"))]
    return sides.groupBy(key).agg(*slices).filter("_left_slices * _right_slices > 1")


def split_join(left: DataFrame, right: DataFrame, key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Inner equi-join on ``key`` with the rows of hot keys cut into slices.

    The list of hot keys is stored, so Spark knows its size and broadcasts it only
    if that is small. Rows go to slices by a hash of their columns; callers whose
    rows repeat number the copies, so those spread too.

    The result has ``key`` once, then the other columns of ``left`` and
    ``right`` (which must not share names besides ``key``).
    """
    spark = left.sparkSession
    hot = save_table(hot_keys(left, right, key, slice_rows), new_run_dir(spark, "hot_keys"))
    # An explicit count: few rows make many pairs, so their partitions must not be merged.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sliced(side: DataFrame, own: str, other: str) -> DataFrame:
        columns = [c for c in side.columns if c != key]
        own_slices, other_slices = (F.coalesce(F.col(f"_{s}_slices"), F.lit(1)) for s in (own, other))
        slices = side.join(hot, key, "left").select(
            key, *columns,
            F.pmod(F.xxhash64(*columns), own_slices).alias(f"_{own}"),
            F.explode(F.sequence(F.lit(0).cast("long"), other_slices - 1)).alias(f"_{other}"),
        )
        return slices.repartition(parts, key, "_left", "_right")

    joined = sliced(left, "left", "right").join(sliced(right, "right", "left"), [key, "_left", "_right"])
    return joined.drop("_left", "_right")


def split_self_join(
    df: DataFrame,
    key: str,
    left: Sequence[str],
    right: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Pair every row of a key with every row of the same key, hot keys split.

    ``left`` and ``right`` are ``selectExpr`` strings naming each side's columns
    (for example ``item_id AS item_a``).
    """
    return split_join(df.selectExpr(key, *left), df.selectExpr(key, *right), key, slice_rows)
