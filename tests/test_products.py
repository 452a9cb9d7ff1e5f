"""Sums of products by blocks equal a plain join and grouping."""

from pyspark.sql import functions as F

from sparkmining.operators import itemcf


def ratings_table(spark):
    """Made-up ratings of 40 users: one item that all rate, rare ones, and ratings of zero and below."""
    rows = [(f"u{u}", f"i{i}", float((u * i) % 5 - 1)) for u in range(40) for i in range(30) if i == 0 or (u * 7 + i * i) % 11 == 0]
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double")


def test_item_scores_are_the_sums_of_all_partial_scores(spark):
    ratings = ratings_table(spark)
    cooc = itemcf.cooccurrence(ratings)
    partial = itemcf.partial_scores(cooc, ratings)
    expected = partial.groupBy("user_id", "item_id").agg(F.sum("partial").alias("score"))
    assert sorted(map(tuple, itemcf.item_scores(cooc, ratings).collect())) == sorted(map(tuple, expected.collect()))


def test_best_scores_hold_each_users_best_unseen_items(spark):
    ratings = ratings_table(spark)
    cooc = itemcf.cooccurrence(ratings)
    every = itemcf.top_k_per_user(itemcf.exclude_seen(itemcf.item_scores(cooc, ratings), ratings), 3)
    assert sorted(map(tuple, itemcf.best_unseen(cooc, ratings, 3).collect())) == sorted(map(tuple, every.collect()))
