"""How well lists of recommendations find the items that users turned out to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.operators.ordering import with_global_position
from sparkmining.operators.ranking import top_k


def popular_items(train: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users`` (user_id), the k most rated items that they did not rate: user_id, item_id.

    A user with m rated items finds k others among the k + m most rated ones.
    """
    counts = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_global_position(counts, [F.desc("n"), F.col("item_id")], "place")
    first = ranked.agg(F.min("place")).first()[0] or 0
    rated = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    places = users.join(rated, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(first).cast("long"), first + k - 1 + F.coalesce("m", F.lit(0)))).alias("place")
    )
    open_ = places.join(ranked, "place").join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return top_k(open_, "user_id", [F.col("place")], k).select("user_id", "item_id")


def precision_and_recall(lists: dict[str, DataFrame], relevant: DataFrame, k: int = 10) -> DataFrame:
    """One row: ``n_users``, then each list's ``_precision`` and ``_recall``, averaged over the users of ``relevant``.

    ``relevant`` and the lists (of up to k items a user) have user_id and item_id.
    Precision divides by k even where fewer items are listed.
    """
    sizes = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    result = sizes.agg(F.count(F.lit(1)).alias("n_users"))
    for name, listed in lists.items():
        hits = listed.join(relevant, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
        scored = sizes.join(hits, "user_id", "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
        means = scored.agg(
            F.avg(F.col("hits") / k).alias(f"{name}_precision"), F.avg(F.col("hits") / F.col("n_relevant")).alias(f"{name}_recall")
        )
        result = result.join(means)  # one row each
    return result
