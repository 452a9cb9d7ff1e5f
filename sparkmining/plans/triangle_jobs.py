"""Triangle-count jobs and graph views over the raw follow-edge lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.operators import graph
from sparkmining.session import new_run_dir, save_table
from sparkmining.sources import edges as esrc
from sparkmining.sources import stages
from sparkmining.sources.ratings import parse_rating_lines
from sparkmining.sources.tables import read_table

BUCKETS = 4


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return esrc.read_edges(spark, tables_dir)


def edge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return esrc.edge_rejects(spark, tables_dir)


def numeric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return esrc.read_numeric_edges(spark, tables_dir)


def checked_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges; the refused lines and the line counts are stored in the run's folder."""
    return validated_edges(spark, tables_dir, new_run_dir(spark, "edges"))


def checked_numeric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with integer ids; lines refused for any reason are stored in the run's folder."""
    out = new_run_dir(spark, "numeric_edges")
    esrc.numeric_edge_rejects(spark, tables_dir).write.mode("error").parquet(f"{out}/quarantine")
    return esrc.read_numeric_edges(spark, tables_dir)


def validated_edges(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse edge lines once, store the quarantine and line counts, return valid edges."""
    parsed = save_table(esrc.parse_edge_lines(read_table(spark, tables_dir, "edge_lines")), f"{out}/parsed")
    esrc.rejected_edges(parsed).write.mode("error").parquet(f"{out}/quarantine")
    esrc.edge_line_counts(parsed).write.mode("error").json(f"{out}/line_counts")
    return esrc.valid_edges(parsed).select(*esrc.EDGE_COLUMNS)


def account_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(graph.distinct_follows(edges(spark, tables_dir)))


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return graph.follow_suggestions(graph.distinct_follows(edges(spark, tables_dir)), k)


def input_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per input file that were valid, comments, or refused for each reason."""
    rated = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    followed = esrc.parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    status = F.coalesce("reason", F.lit("valid")).alias("status")
    lines = rated.select(F.lit("ratings").alias("source"), "file_name", status).unionAll(
        followed.select(F.lit("edges"), "file_name", F.when(F.col("is_comment"), "comment").otherwise(status))
    )
    return lines.groupBy("source", "file_name", "status").agg(F.count(F.lit(1)).alias("n_lines"))


def edges_without_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.drop_self_loops(edges(spark, tables_dir))


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.canonical_edges(edges(spark, tables_dir))


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.undirected_edges(edges(spark, tables_dir))


def mutual_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.mutual_edges(edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency_lists(undirected_edges(spark, tables_dir))


def wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.wedges(undirected_edges(spark, tables_dir))


def closed_wedges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.closed_wedges(undirected_edges(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate edges, save the adjacency and closed-wedge stages, write the count."""
    out = new_run_dir(spark, "triangle_count")
    simple = save_table(graph.undirected_edges(validated_edges(spark, tables_dir, out)), f"{out}/simple")
    stages.write_stage(graph.adjacency_lists(simple), f"{out}/stages/adjacency", "adjacency")
    closed = save_table(graph.closed_wedges(simple), f"{out}/closed")
    stages.write_stage(closed, f"{out}/stages/closed_wedges", "closed_wedges")
    return _write_count(closed.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("triangles")), out)


def _write_count(count: DataFrame, out: str) -> DataFrame:
    stored = save_table(count, f"{out}/count_table")
    stages.write_stage(stored, f"{out}/count", "count")
    return stored


def mutual_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of the reciprocated-follow graph; writes the count line."""
    out = new_run_dir(spark, "mutual_triangle_count")
    mutual = graph.mutual_edges(validated_edges(spark, tables_dir, out))
    return _write_count(graph.triangle_count(mutual), out)


def degree_ordered_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triangle_count(undirected_edges(spark, tables_dir))


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.approx_triangle_count(undirected_edges(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.out_degrees(edges(spark, tables_dir))


def local_clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.local_clustering(undirected_edges(spark, tables_dir))


def edge_triangle_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.edge_support(undirected_edges(spark, tables_dir))


def k_truss_edges(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return graph.k_truss(undirected_edges(spark, tables_dir), k)


def _numeric_simple(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    numeric = numeric_edges(spark, tables_dir).select("src", "dst")
    width = graph.default_width(numeric, BUCKETS)
    return graph.undirected_edges(numeric), width


def partition_subgraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    simple, width = _numeric_simple(spark, tables_dir)
    return graph.partition_subgraphs(simple, BUCKETS, width)


def partitioned_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    simple, width = _numeric_simple(spark, tables_dir)
    return graph.partitioned_triangle_count(simple, BUCKETS, width)


def resume_triangle_count(spark: SparkSession, tables_dir: str, stage_dir: str, out: str) -> DataFrame:
    """Finish the triangle count from a completed adjacency stage under ``stage_dir``.

    Without a completed stage the simple graph is rebuilt from the edge lines
    and its adjacency stage saved in a fresh folder. Writes the count line.
    """
    found = stages.find_stage(spark, stage_dir, "adjacency")
    if found:
        adj = stages.read_stage(spark, found, "adjacency")
        simple = adj.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))
    else:
        simple = graph.undirected_edges(validated_edges(spark, tables_dir, out))
        target = stages.new_stage_path(spark, stage_dir, "adjacency")
        stages.write_stage(graph.adjacency_lists(simple), target, "adjacency")
    return _write_count(graph.triangle_count(simple), out)
