"""Sequences of items that many users rate one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def first_ratings(ratings: DataFrame) -> DataFrame:
    """(user, item, at): the earliest time in milliseconds at which each user rated each item.

    Times of ten digits are seconds and of thirteen milliseconds; rows with another
    time or a null user, item or rating are left out.
    """
    time = F.col("timestamp")
    millis = F.when(time.rlike(r"^[0-9]{10}\z"), time.cast("long") * 1000).when(time.rlike(r"^[0-9]{13}\z"), time.cast("long"))
    rows = ratings.where("user IS NOT NULL AND item IS NOT NULL AND ratings IS NOT NULL").select("user", "item", millis.alias("at"))
    return rows.where("at IS NOT NULL").groupBy("user", "item").agg(F.min("at").alias("at"))


def frequent_sequences(rated: DataFrame, min_support: int = 10, min_share: float = 0.005) -> DataFrame:
    """(items, k, support, confidence) of all sequences that enough users follow.

    A user follows a sequence by rating its items at strictly increasing times. ``support`` users do, at least
    ``min_support`` and ``min_share`` of all; ``confidence`` is their share of those who follow the
    sequence without its last item.

    Items rated by too few users are dropped first. A sequence grows by the last items of frequent pairs
    only, and as a user has one time per item, its place in the user's history is the time of its last item.
    Each length is written out before the next one.
    """
    rated = materialize(rated, "first-ratings")
    least = max(min_support, min_share * rated.select("user").distinct().count())
    single = rated.groupBy("item").agg(F.count("*").alias("support")).where(F.col("support") >= least)
    base = materialize(rated.join(single.select("item"), "item", "left_semi"), "frequent-items")
    supports = materialize(single.select(F.array("item").alias("items"), "support"), "sequences-1")

    follow = base.select("user", F.array("item").alias("items"), F.col("item").alias("last"), "at")
    pairs, levels = None, []
    while True:
        later = base.select("user", F.col("item").alias("next"), F.col("at").alias("next_at"))
        if pairs is not None:
            follow = follow.join(pairs, "last")
            later = later.join(pairs.select("next").distinct(), "next", "left_semi")
        keys = ["user"] if pairs is None else ["user", "next"]
        grown = follow.join(later, keys).where("next_at > at")
        grown = grown.select("user", F.concat("items", F.array("next")).alias("items"), F.col("next").alias("last"), F.col("next_at").alias("at"))
        if pairs is not None:
            grown = materialize(grown, "grown")
        counted = grown.groupBy("items").agg(F.count("*").alias("support")).where(F.col("support") >= least)
        counted = materialize(counted, "sequences")
        if counted.isEmpty():
            break
        k = len(levels) + 2
        before = supports.select(F.col("items").alias("begin"), F.col("support").alias("before"))
        found = counted.join(before, F.slice("items", 1, k - 1) == F.col("begin"))
        levels.append(found.select("items", F.lit(k).alias("k"), "support", (F.col("support") / F.col("before")).alias("confidence")))
        if pairs is None:
            pairs = materialize(counted.select(F.col("items")[0].alias("last"), F.col("items")[1].alias("next")), "frequent-pairs")
        supports, follow = counted, grown.join(counted.select("items"), "items", "left_semi")
    empty = rated.sparkSession.createDataFrame([], "items array<string>, k int, support long, confidence double")
    return reduce(DataFrame.unionByName, levels, empty)
