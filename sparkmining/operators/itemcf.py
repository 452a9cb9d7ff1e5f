"""Item-based collaborative filtering by co-occurrence counts.

score(u, j) = sum over items i rated by u of n(i, j) * r(u, i), where n(i, j)
counts the users' rating rows pairing i with j (repeats multiply) and r(u, i)
is u's greatest rating of i.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.operators.joins import split_join, split_self_join
from sparkmining.operators.products import summed_products
from sparkmining.operators.ranking import top_k
from sparkmining.session import new_run_dir, save_table


def user_item_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest rating and number of valid lines."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n_lines")
    )


def user_vectors(ratings: DataFrame) -> DataFrame:
    """user_id and all its (item_id, rating) pairs, repeats kept, sorted."""
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("prefs")
    )


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Every ordered pair of one user's rating rows, a row with itself included.

    A multiset: a user with k rating rows yields k*k rows. Users with many rows
    are split across tasks.
    """
    counts = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    rows = counts.select("user_id", "item_id", F.explode(F.sequence(F.lit(1).cast("long"), "c")).alias("copy"))
    pairs = split_self_join(
        rows, "user_id", ["item_id AS item_a", "copy AS copy_a"], ["item_id AS item_b", "copy AS copy_b"]
    )
    return pairs.select("user_id", "item_a", "item_b")


def cooccurrence(ratings: DataFrame) -> DataFrame:
    """n(a, b) over all users, diagonal included: item_a, item_b, n.

    Rating rows are first counted per (user, item), so n(a, b) = sum_u c(u, a) * c(u, b).
    The pairs of single users are summed where they are made and are never rows.
    """
    c = F.count(F.lit(1)).cast("double").alias("value")
    counts = ratings.groupBy("user_id", "item_id").agg(c)
    counts = save_table(counts, new_run_dir(ratings.sparkSession, "rating_counts"))
    sums = summed_products(
        counts.select(F.col("item_id").alias("row"), F.col("user_id").alias("key"), "value"),
        counts.select(F.col("user_id").alias("key"), F.col("item_id").alias("col"), "value"),
    )
    return sums.select(F.col("row").alias("item_a"), F.col("col").alias("item_b"), F.col("value").cast("long").alias("n"))


def joined_cooccurrence(ratings: DataFrame) -> DataFrame:
    """``cooccurrence`` as one join, which begins sooner: for the few ratings of a batch."""
    counts = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    pairs = split_self_join(
        counts, "user_id", ["item_id AS item_a", "c AS c_a"], ["item_id AS item_b", "c AS c_b"]
    )
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("c_a") * F.col("c_b")).cast("long").alias("n")
    )


def best_ratings(ratings: DataFrame) -> DataFrame:
    """r(u, i): user_id, item_id and the greatest rating of the pair."""
    return ratings.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def partial_scores(cooc: DataFrame, ratings: DataFrame) -> DataFrame:
    """user_id, via_item, item_id, partial = n(via_item, item_id) * r(user, via_item)."""
    r = best_ratings(ratings).select("user_id", F.col("item_id").alias("via_item"), "rating")
    c = cooc.select(F.col("item_a").alias("via_item"), F.col("item_b").alias("item_id"), "n")
    # A blockbuster item pairs its many raters with its long co-occurrence row;
    # its raters are split across tasks.
    return split_join(r, c, "via_item").select(
        "user_id", "via_item", "item_id", (F.col("n") * F.col("rating")).alias("partial")
    )


def item_scores(cooc: DataFrame, ratings: DataFrame, best: int | None = None) -> DataFrame:
    """Sum of the partial scores per (user_id, item_id); seen items and zeros kept.

    The sums are those of ``partial_scores``, whose rows are too many to store or group.
    With ``best``, scores that cannot be among a user's ``best`` unseen ones are left out.
    """
    r = best_ratings(ratings).select(F.col("user_id").alias("row"), F.col("item_id").alias("key"), F.col("rating").alias("value"))
    c = cooc.select(F.col("item_a").alias("key"), F.col("item_b").alias("col"), F.col("n").alias("value"))
    return summed_products(r, c, best).toDF("user_id", "item_id", "score")


def exclude_seen(scores: DataFrame, ratings: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Drop items the user rated (and, by default, scores of exactly zero).

    The rated pairs are few beside the scores and stored, so Spark knows their size and
    need not move the scores to them.
    """
    seen = ratings.select("user_id", "item_id").distinct()
    seen = save_table(seen, new_run_dir(ratings.sparkSession, "seen_items"))
    kept = scores.join(seen, ["user_id", "item_id"], "left_anti")
    if drop_zero:
        kept = kept.filter(F.col("score") != 0)
    return kept


def top_k_per_user(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best: score descending, then item_id ascending (binary)."""
    ranked = top_k(candidates, "user_id", [F.desc("score"), F.col("item_id")], k)
    return ranked.select("user_id", "item_id", "score", F.col("rank").cast("int"))


def recommend(ratings: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """The whole pipeline: co-occurrence, scores, unseen filter and top k.

    ``users`` (column user_id) restricts who is scored, while co-occurrence still uses
    every rating.
    """
    base = ratings.select("user_id", "item_id", "rating")
    scored = base if users is None else base.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return best_unseen(cooccurrence(base), scored, k)


def best_unseen(cooc: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best items that they have not rated, from the co-occurrence counts."""
    return top_k_per_user(exclude_seen(item_scores(cooc, ratings, best=k), ratings), k)


def similar_items(cooc: DataFrame, k: int = 5) -> DataFrame:
    """Each item's k most co-rated other items: n descending, then neighbour id."""
    off_diag = cooc.filter(F.col("item_a") != F.col("item_b")).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "n"
    )
    ranked = top_k(off_diag, "item_id", [F.desc("n"), F.col("neighbor_id")], k)
    return ranked.select(
        "item_id", "neighbor_id", F.col("n").cast("double").alias("similarity"), F.col("rank").cast("int")
    )
