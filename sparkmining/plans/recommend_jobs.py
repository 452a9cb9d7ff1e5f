"""Item-based recommendation jobs over the raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.operators import itemcf
from sparkmining.session import new_run_dir, save_table
from sparkmining.sources import ratings as rsrc
from sparkmining.sources import stages, text_sinks
from sparkmining.sources.tables import read_table

# Users active within this window before the newest line are targeted.
RECENT_DAYS = 7


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsrc.read_ratings(spark, tables_dir)


def checked_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings; the refused lines and the line counts are stored in the run's folder."""
    valid = validated_ratings(spark, tables_dir, new_run_dir(spark, "ratings"))
    return valid.select(*rsrc.RATING_COLUMNS)


def rating_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsrc.rating_rejects(spark, tables_dir)


def validated_ratings(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse rating lines once, store valid rows and the quarantine, record counts."""
    parsed = rsrc.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    stored = save_table(parsed, f"{out}/parsed")
    rsrc.rejected_ratings(stored).write.mode("error").parquet(f"{out}/quarantine")
    rsrc.rating_line_counts(stored).write.mode("error").json(f"{out}/line_counts")
    return rsrc.valid_ratings(stored).select(*rsrc.RATING_COLUMNS, "received_at")


def user_item_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itemcf.user_item_ratings(ratings(spark, tables_dir))


def user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itemcf.user_vectors(ratings(spark, tables_dir))


def item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itemcf.item_pairs(ratings(spark, tables_dir))


def cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itemcf.cooccurrence(ratings(spark, tables_dir))


def partial_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = ratings(spark, tables_dir)
    # The product join looks for hot items first, so its costly side is stored.
    counts = save_table(itemcf.cooccurrence(r), f"{new_run_dir(spark, 'partial_scores')}/cooccurrence")
    return itemcf.partial_scores(counts, r)


def item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = ratings(spark, tables_dir)
    return itemcf.item_scores(itemcf.cooccurrence(r), r)


def unseen_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itemcf.exclude_seen(item_scores(spark, tables_dir), ratings(spark, tables_dir))


def top_k_per_user(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    r = ratings(spark, tables_dir)
    return itemcf.best_unseen(itemcf.cooccurrence(r), r, k)


def itemcf_recommend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Validate rating lines with quarantine, recommend, and write the lines."""
    out = new_run_dir(spark, "itemcf")
    valid = validated_ratings(spark, tables_dir, out)
    recs = save_table(itemcf.recommend(valid, k), f"{out}/recommendations")
    text_sinks.write_recommendations(recs, f"{out}/text")
    return recs


def recent_users(valid: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Users with a valid rating received within ``days`` before the newest line.

    The newest arrival time is one aggregate value; the window start becomes a
    literal filter that Spark can push toward the scan.
    """
    newest = valid.agg(F.max("received_at")).first()[0]
    if newest is None:
        return valid.select("user_id").limit(0)
    window_start = F.lit(newest) - F.make_dt_interval(F.lit(days))
    return valid.filter(F.col("received_at") >= window_start).select("user_id").distinct()


def itemcf_recommend_targeted(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Recommendations for recently active users; counts still use every rating."""
    out = new_run_dir(spark, "itemcf_targeted")
    valid = validated_ratings(spark, tables_dir, out)
    recs = save_table(itemcf.recommend(valid, k, users=recent_users(valid)), f"{out}/recommendations")
    text_sinks.write_recommendations(recs, f"{out}/text")
    return recs


def itemcf_similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return itemcf.similar_items(cooccurrence(spark, tables_dir), k)


def recommendation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "recommendation_lines")
    recs = save_table(itemcf.recommend(ratings(spark, tables_dir), 10), f"{out}/recommendations")
    return text_sinks.write_recommendations(recs, f"{out}/text")


def resume_recommend(spark: SparkSession, valid: DataFrame, stage_dir: str, k: int = 10) -> DataFrame:
    """Finish the recommendation job from the completed stages under ``stage_dir``.

    A stage folder counts only with its completion marker; missing stages are
    recomputed from ``valid`` and saved in a fresh folder, so a second run
    reuses them and a half-written folder is never read or overwritten.
    """
    uv_path = stages.find_stage(spark, stage_dir, "user_vectors")
    if uv_path:
        vectors = stages.read_stage(spark, uv_path, "user_vectors")
        rated = vectors.select("user_id", F.explode("prefs").alias("p")).select(
            "user_id", F.col("p.item_id").alias("item_id"), F.col("p.rating").alias("rating")
        )
    else:
        rated = valid.select("user_id", "item_id", "rating")
        target = stages.new_stage_path(spark, stage_dir, "user_vectors")
        stages.write_stage(itemcf.user_vectors(rated), target, "user_vectors")
    cooc_path = stages.find_stage(spark, stage_dir, "cooccurrence")
    if cooc_path:
        cooc = stages.read_stage(spark, cooc_path, "cooccurrence")
    else:
        cooc = itemcf.cooccurrence(rated)
        target = stages.new_stage_path(spark, stage_dir, "cooccurrence")
        stages.write_stage(cooc, target, "cooccurrence")
    return itemcf.best_unseen(cooc, rated, k)
