"""Save every stage layout of the recommendation and triangle jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.operators import graph, itemcf
from sparkmining.session import new_run_dir, save_table
from sparkmining.sources import edges as esrc
from sparkmining.sources import ratings as rsrc
from sparkmining.sources import stages

SAVED_LAYOUTS = ("user_vectors", "cooccurrence", "scores", "adjacency", "count")


def write_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each layout to its own folder; returns the written layout and line rows.

    Stages that build on others start from the saved ones.
    """
    root = new_run_dir(spark, "stages")

    def saved(table: DataFrame, layout: str) -> DataFrame:
        stages.write_stage(table, f"{root}/{layout}", layout)
        return stages.read_stage(spark, f"{root}/{layout}", layout)

    r = rsrc.read_ratings(spark, tables_dir)
    saved(itemcf.user_vectors(r), "user_vectors")
    saved(itemcf.item_scores(saved(itemcf.cooccurrence(r), "cooccurrence"), r), "scores")
    simple = save_table(graph.undirected_edges(esrc.read_edges(spark, tables_dir)), f"{root}/edges")
    saved(graph.adjacency_lists(simple), "adjacency")
    saved(graph.triangle_count(simple), "count")
    return written_lines(spark, root)


def written_lines(spark: SparkSession, root: str) -> DataFrame:
    """The saved lines of every layout under ``root``, read back from the files."""
    parts = [
        spark.read.text(f"{root}/{layout}", lineSep="\n").select(F.lit(layout).alias("layout"), F.col("value").alias("line"))
        for layout in SAVED_LAYOUTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
