"""Rating lines: parsing, validation and the quarantine of unreadable lines.

A line is ``user,item,score`` with optional further fields. Valid and rejected
lines come from one shared parse, so together they cover every input row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.functions.parsing import finite_decimal, java_trim, strip_one_cr
from sparkmining.sources.tables import read_table

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]

# Values 2^31 and above do not fit the integer ids matrix factorisation needs.
_INT_LIMIT = 2**31


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every line once: fields, score, and the first reason it fails, if any.

    Keeps all input columns and adds user_id, item_id, rating, rated_at and reason.
    """
    body = strip_one_cr("line")
    fields = F.split(body, ",", -1)
    user = F.get(fields, 0)
    item = F.get(fields, 1)
    score_text = java_trim(F.get(fields, 2))
    rating = finite_decimal(score_text)
    epoch = F.get(fields, 3)
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when((user == "") | (item == ""), F.lit("empty_id"))
        .when(rating.isNull(), F.lit("bad_score"))
    )
    rated_at = F.when(
        epoch.rlike(r"^[+-]?0*[0-9]{1,12}\z"), F.timestamp_seconds(epoch.cast("long"))
    )
    return lines.select(
        "*",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        rated_at.alias("rated_at"),
        reason.alias("reason"),
    )


def valid_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def rejected_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings of ``rating_lines``: file_name, line_no, user_id, item_id, rating."""
    parsed = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    return valid_ratings(parsed).select(*RATING_COLUMNS)


def rating_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every refused rating line with its place and reason."""
    parsed = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    return rejected_ratings(parsed)


def rating_line_counts(parsed: DataFrame) -> DataFrame:
    """One row of counts: valid and rejected lines, and rejects per reason."""
    return parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        F.count_if(F.col("reason") == "empty_id").alias("empty_id"),
        F.count_if(F.col("reason") == "bad_score").alias("bad_score"),
    )


def _int_id(c: Column) -> Column:
    """An ASCII-digit id below 2^31 as an int (leading zeros ignored), else null."""
    stripped = F.regexp_replace(c, "^0+", "")
    fits = c.rlike(r"^[0-9]+\z") & (F.length(stripped) <= 10)
    value = F.when(stripped == "", F.lit(0)).otherwise(stripped.try_cast("long"))
    return F.when(fits & (value < _INT_LIMIT), value.cast("int"))


def int_id_ratings(ratings: DataFrame) -> DataFrame:
    """``ratings`` with integer ids; rows whose ids are not plain decimal integers below 2^31 are left out."""
    typed = ratings.withColumns({c: _int_id(F.col(c)) for c in ("user_id", "item_id")})
    return typed.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def als_ratings(ratings: DataFrame) -> DataFrame:
    """Integer-id ratings for matrix factorisation, one per (user, item).

    Each (user_id, item_id) keeps its greatest rating. Columns: user_id int, item_id
    int, rating double.
    """
    return int_id_ratings(ratings).groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
