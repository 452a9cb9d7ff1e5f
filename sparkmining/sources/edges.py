"""Follow-edge lines: parsing, validation and quarantine.

A line is ``follower followee`` split on single spaces, optionally followed by
the epoch seconds of the follow. Lines starting with ``#`` are comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.functions.parsing import strip_one_cr
from sparkmining.sources.tables import read_table

EDGE_COLUMNS = ["file_name", "line_no", "src", "dst"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]

# Numeric ids: 1 to 18 ASCII digits, so every id fits a signed 64-bit integer.
_NUMERIC_ID = r"^[0-9]{1,18}\z"


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse every line once: src, dst, followed_at, a comment flag and a reject reason."""
    body = strip_one_cr("line")
    # Splitting on every space with trailing empty fields dropped is a split of
    # the right-trimmed text; an all-space line has no fields at all.
    trimmed = F.rtrim(body)
    fields = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
    src = F.get(fields, 0)
    dst = F.get(fields, 1)
    epoch = F.get(fields, 2)
    comment = body.startswith("#")
    reason = (
        F.when(comment, F.lit(None))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
        .when((src == "") | (dst == ""), F.lit("empty_id"))
    )
    followed_at = F.when(epoch.rlike(r"^[0-9]{1,12}\z"), F.timestamp_seconds(epoch.cast("long")))
    return lines.select(
        "*",
        src.alias("src"),
        dst.alias("dst"),
        followed_at.alias("followed_at"),
        comment.alias("is_comment"),
        reason.alias("reason"),
    )


def valid_edges(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_comment") & F.col("reason").isNull())


def rejected_edges(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges of ``edge_lines`` with string ids: file_name, line_no, src, dst."""
    parsed = parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    return valid_edges(parsed).select(*EDGE_COLUMNS)


def edge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every refused non-comment edge line with its reason."""
    parsed = parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    return rejected_edges(parsed)


def edge_line_counts(parsed: DataFrame) -> DataFrame:
    """One row of counts: valid, comment and rejected lines."""
    return parsed.agg(
        F.count_if(~F.col("is_comment") & F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("is_comment")).alias("comments"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def numeric_edges(parsed: DataFrame) -> DataFrame:
    """Edges of valid lines whose ids are 1 to 18 digits, as 64-bit integers.

    Adds a ``reason`` of ``non_numeric_id`` to valid lines with other ids, so the
    caller can quarantine them. Columns: file_name, line_no, src, dst, reason.
    """
    ok = F.col("src").rlike(_NUMERIC_ID) & F.col("dst").rlike(_NUMERIC_ID)
    return valid_edges(parsed).select(
        "file_name",
        "line_no",
        "line",
        F.when(ok, F.col("src").cast("long")).alias("src"),
        F.when(ok, F.col("dst").cast("long")).alias("dst"),
        F.when(~ok, F.lit("non_numeric_id")).alias("reason"),
    )


def read_numeric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges with integer ids: file_name, line_no, src bigint, dst bigint."""
    parsed = parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    return numeric_edges(parsed).filter(F.col("reason").isNull()).select(*EDGE_COLUMNS)


def numeric_edge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines refused by the numeric reader: the edge quarantine plus non-numeric ids."""
    parsed = parse_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    extra = numeric_edges(parsed).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return rejected_edges(parsed).unionByName(extra)
