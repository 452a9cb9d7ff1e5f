"""Exact nearest vectors by cosine, without comparing every block with every other.

Vectors are grouped around pivots. A vector is first compared with its own group;
its k-th best cosine there is a bar. It then visits only groups whose members could
reach that bar, judged by its angle to the pivot and the group's widest angle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.operators.ranking import top_k
from sparkmining.session import new_run_dir, save_table

RESULT = "item_id long, neighbor_id long, similarity double, rank int"
FOUND = "point long, neighbor_id long, similarity double"
# Rounding in an angle near zero moves a cosine by less than this.
MARGIN = 1e-7
PART_ROWS = 1024


def top_k_cosine(vectors: DataFrame, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The k nearest other vectors of each: item_id, neighbor_id, similarity, rank.

    ``vectors`` has ``id`` and ``features``. Equal cosines go to the smaller neighbour id,
    at the cut too. Zero vectors are left out. Equal vectors are searched for once, and
    only their k + 1 smallest ids can be anyone's neighbours, so copies cost little.

    One pivot per ``block_rows`` vectors passes through the driver: 12,000 pivots, or a few
    megabytes, for a hundred million vectors.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "nearest_vectors")
    v = F.transform("features", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = vectors.select(F.col("id").cast("long").alias("id"), v.alias("v")).withColumn("norm", norm)
    # Adding zero turns -0.0 into 0.0, so equal vectors are equal keys.
    unit = F.transform("v", lambda x: x / F.col("norm") + F.lit(0.0))
    units = save_table(units.filter("norm > 0").select("id", unit.alias("unit")), f"{run}/units")
    ids = top_k(units, "unit", [F.col("id")], k + 1).groupBy("unit").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = save_table(ids.select(F.element_at("ids", 1).alias("point"), "unit", "ids"), f"{run}/points")

    n = points.count()
    if n == 0:
        return spark.createDataFrame([], RESULT)
    chosen = points.orderBy(F.xxhash64("point"), "point").limit(math.ceil(n / block_rows)).select("unit")
    pivots = np.array([r["unit"] for r in chosen.collect()])
    near = points.mapInPandas(_nearest_pivot(pivots), "point long, unit array<double>, ids array<long>, pivot int, angle double")
    near = save_table(near, f"{run}/grouped")
    # A crowded pivot's group is cut into several blocks.
    groups = near.groupBy("pivot").agg(F.max("angle").alias("reach"), F.ceil(F.count("*") / block_rows).alias("cuts"))
    groups = groups.orderBy("pivot").toPandas()
    groups["first"] = groups["cuts"].cumsum() - groups["cuts"]
    cuts = F.broadcast(spark.createDataFrame(groups[["pivot", "cuts", "first"]]))
    block = (F.col("first") + F.pmod(F.xxhash64("point"), F.col("cuts"))).cast("int")
    blocks = save_table(near.join(cuts, "pivot").select("point", "unit", "ids", block.alias("block")), f"{run}/blocks")

    found = save_table(_compare(blocks.select("point", "unit", "block"), blocks, k + 1, block_rows), f"{run}/own")
    if groups["cuts"].sum() > 1:
        bars = found.groupBy("point").agg(F.when(F.count("*") > k, F.min("similarity")).otherwise(-2.0).alias("bar"))
        visits = blocks.select("point", "unit", "block").join(bars, "point").mapInPandas(
            _blocks_within_reach(pivots[groups["pivot"]], groups), "point long, unit array<double>, block int"
        )
        visits = save_table(visits, f"{run}/visits")
        found = found.unionByName(_compare(visits, blocks, k + 1, block_rows))
    best = top_k(found, "point", [F.desc("similarity"), F.col("neighbor_id")], k + 1).drop("rank")
    listed = units.join(points.select("point", "unit"), "unit").select(F.col("id").alias("item_id"), "point")
    others = listed.join(best, "point").filter("item_id <> neighbor_id")
    ranked = top_k(others, "item_id", [F.desc("similarity"), F.col("neighbor_id")], k)
    return ranked.select("item_id", "neighbor_id", "similarity", F.col("rank").cast("int"))


def _compare(visits: DataFrame, blocks: DataFrame, keep: int, block_rows: int) -> DataFrame:
    """The ``keep`` best ids of a block for every vector that visits it.

    A block with many visitors is copied, so each task meets about ``block_rows`` of them.
    """
    copies = visits.groupBy("block").agg(F.ceil(F.count("*") / block_rows).alias("copies"))
    spread = visits.join(copies, "block").withColumn("copy", F.pmod(F.xxhash64("point"), "copies")).drop("copies")
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    # Both sides come from one table, so the members' columns get names of their own.
    members = blocks.join(copies, "block").select(
        F.col("block").alias("home"), number.alias("home_copy"), F.col("unit").alias("member"), F.col("ids").alias("member_ids")
    )

    def best(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"point": [], "neighbor_id": [], "similarity": []})]
        if len(visitors) and len(block):
            owner = np.repeat(np.arange(len(block)), block["member_ids"].str.len())
            ids, members = np.concatenate(block["member_ids"].to_list()), np.stack(block["member"].to_list())
            for at in range(0, len(visitors), PART_ROWS):
                part = visitors.iloc[at : at + PART_ROWS]
                cosines = np.clip(np.stack(part["unit"].to_list()) @ members.T, -1.0, 1.0)[:, owner]
                cut = max(0, len(ids) - keep)
                rows, columns = np.nonzero(cosines >= np.partition(cosines, cut, axis=1)[:, [cut]])
                found = pd.DataFrame(
                    {"point": part["point"].to_numpy()[rows], "neighbor_id": ids[columns], "similarity": cosines[rows, columns]}
                )
                found = found.sort_values(["point", "similarity", "neighbor_id"], ascending=[True, False, True])
                parts.append(found.groupby("point").head(keep))
        return pd.concat(parts[1:] or parts).astype({"point": "int64", "neighbor_id": "int64", "similarity": "float64"})

    return spread.groupBy("block", "copy").cogroup(members.groupBy("home", "home_copy")).applyInPandas(best, FOUND)


def _angles(units: pd.Series, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(np.stack(units.to_list()) @ pivots.T, -1.0, 1.0))


def _parts(frames):
    for frame in frames:
        for at in range(0, len(frame), PART_ROWS):
            yield frame.iloc[at : at + PART_ROWS]


def _nearest_pivot(pivots: np.ndarray):
    def assign(frames):
        for frame in _parts(frames):
            angles = _angles(frame["unit"], pivots)
            yield frame.assign(pivot=angles.argmin(axis=1).astype("int32"), angle=angles.min(axis=1))

    return assign


def _blocks_within_reach(pivots: np.ndarray, groups: pd.DataFrame):
    """One row per vector and other block that may hold a cosine of at least its bar."""
    cuts = groups["cuts"].to_numpy()
    of_block, reach = np.repeat(np.arange(len(groups)), cuts), groups["reach"].to_numpy()

    def visit(frames):
        for frame in _parts(frames):
            closest = np.cos(np.maximum(0.0, _angles(frame["unit"], pivots) - reach))
            open_blocks = (closest >= frame["bar"].to_numpy()[:, None] - MARGIN)[:, of_block]
            open_blocks[np.arange(len(frame)), frame["block"]] = False
            rows, block = np.nonzero(open_blocks)
            yield frame.iloc[rows][["point", "unit"]].assign(block=block.astype("int32"))

    return visit
