"""Families of items that are tied to each other by their strongest implication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def partners(pairs: DataFrame, support: DataFrame, n_baskets: int) -> DataFrame:
    """(item, partner, interest): the item that each one implies most strongly, if any.

    ``pairs`` has (items, support) of two items each. The interest of an item in another is the share of
    its baskets that hold the other, less the other's share of all baskets. An item's candidates are compared on
    whole numbers, equal ones by name.
    """
    both = pairs.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("support").alias("common"))
    each = both.union(both.select("b", "a", "common"))
    rows = each.join(support.select(F.col("item").alias("a"), F.col("support").alias("own")), "a").join(
        support.select(F.col("item").alias("b"), F.col("support").alias("other")), "b"
    )
    # Interest times the item's support and the number of baskets.
    gain = F.col("common").cast("decimal(18,0)") * F.lit(n_baskets).cast("decimal(18,0)") - F.col("own").cast("decimal(18,0)") * F.col("other").cast("decimal(18,0)")
    rows = rows.select("a", "b", gain.alias("gain"), (F.col("common") / F.col("own") - F.col("other") / F.lit(n_baskets)).alias("interest")).where("gain > 0")
    best = rows.groupBy("a").agg(F.max("gain").alias("gain"))
    return rows.join(best, ["a", "gain"]).groupBy(F.col("a").alias("item")).agg(F.min("b").alias("partner"), F.min_by("interest", "b").alias("interest"))


def families(tied: DataFrame) -> DataFrame:
    """``tied`` with ``family``, the first item of those that partner links join, and ``n_items`` of them.

    Every item has one partner, which has one too, so following partners ends in a circle, one for each family.
    Each round doubles the steps: after enough of them every item has reached its circle, and
    the first item on the way from there on is that circle's.
    """
    steps = materialize(tied.select("item", F.col("partner").alias("ahead"), F.col("item").alias("first")), "steps")
    walked, n = 1, steps.count()
    while walked < n:
        there = steps.select(F.col("item").alias("ahead"), F.col("ahead").alias("farther"), F.col("first").alias("then"))
        steps = materialize(steps.join(there, "ahead").select("item", F.col("farther").alias("ahead"), F.least("first", "then").alias("first")), "steps")
        walked *= 2
    circles = steps.join(steps.select(F.col("item").alias("ahead"), F.col("first").alias("circle")), "ahead").select("item", "circle")
    named = circles.groupBy("circle").agg(F.min("item").alias("family"), F.count("*").alias("n_items"))
    return tied.join(circles, "item").join(named, "circle").select("item", "family", "partner", "interest", "n_items")
