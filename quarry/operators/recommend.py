"""Item-item collaborative filtering against one target item.

Ratings are centred on their item's mean. To keep the sign of a similarity
exact for whole-number ratings, centring is done on the scaled value
``n_i * r - S_i`` (n_i raters, S_i rating sum), which multiplies every
centred value of an item by the same positive n_i and so leaves the cosine
unchanged while avoiding rounding in the mean.

The whole computation is one plan for all users: per-item statistics, a join
of every rating to the target's rating by the same user, one aggregation by
item for dot products and norms, then a per-user top-k window and a weighted
mean. Nothing is collected except scalar counts.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Ratings have two decimals at most; sums of their products are exact in this type.
STARS = "decimal(8,2)"

# Binary places of a similarity's level. Two fractions whose denominators have up to 160 bits differ before the last one.
LEVEL_BITS = 320


@F.pandas_udf(BinaryType())
def _level(dot: pd.Series, size: pd.Series) -> pd.Series:
    """dot * |dot| / size cut to LEVEL_BITS binary places, as bytes that sort like the number; null for a dot of at most 0.

    Both are exact decimals of any size, which is more than Spark's own numbers can divide without rounding.
    """
    return pd.Series(
        [
            (int(Fraction(d) ** 2 / Fraction(s) * (1 << LEVEL_BITS))).to_bytes(LEVEL_BITS // 8 + 40, "big") if d and d > 0 else None
            for d, s in zip(dot, size)
        ],
        dtype=object,
    )


def item_stats(pruned: DataFrame) -> DataFrame:
    """(item, n_raters, total, mean) of a (user, item, rating) table."""
    return pruned.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.sum("rating").alias("total"),
    ).withColumn("mean", F.col("total") / F.col("n_raters"))


def item_vectors(pruned: DataFrame) -> DataFrame:
    """Each item's sparse vector user -> rating with its sum, rater count and mean."""
    return pruned.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("user", "rating"))).alias("ratings"),
        F.sum("rating").alias("total"),
        F.count(F.lit(1)).alias("n_raters"),
    ).select("item", "ratings", "total", "n_raters", (F.col("total") / F.col("n_raters")).alias("mean"))


def centered_ratings(pruned: DataFrame) -> DataFrame:
    """Each rating minus its item's mean, with the item's norm sqrt(sum of centred^2)."""
    n, total = F.col("n_raters"), F.col("total")
    squares = pruned.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.sum("rating").alias("total"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"),
    )
    norms = squares.select("item", n, total, (F.sqrt(n * F.col("squares") - total * total) / F.sqrt(n)).alias("norm"))
    return pruned.join(norms, "item").select(
        "user", "item", "rating", ((n * F.col("rating") - total) / n).alias("centered"), "norm"
    )


center_ratings = centered_ratings


def item_profile(pruned: DataFrame, target: str) -> DataFrame:
    """Raters of ``target`` with their rating and the target's mean rating."""
    t = pruned.where(F.col("item") == F.lit(target))
    mean = t.groupBy("item").agg(F.avg("rating").alias("mean"))
    return t.join(mean, "item").select("user", "rating", "mean")


def item_similarity(pruned: DataFrame, target: str) -> DataFrame:
    """Centred cosine similarity of every item to ``target``.

    The dot product runs over users who rated both, each norm over all raters
    of its item; the result is 0.0 when the dot product is exactly 0. No rows
    when the target has no ratings. ``level`` orders the positive similarities by their
    exact values: equal ones have equal levels, and different ones never do.
    """
    star = F.col("rating").cast(STARS)
    theirs = pruned.where(F.col("item") == F.lit(target)).select("user", star.alias("theirs"))
    t = theirs.agg(F.count("*").alias("n"), F.sum("theirs").alias("total"), F.sum(F.col("theirs") * F.col("theirs")).alias("squares")).first()
    if not t["n"]:
        return pruned.where(F.lit(False)).select("item", F.lit(0.0).alias("similarity"), F.lit(b"").alias("level"))
    both = F.col("theirs").isNotNull()
    sums = (
        pruned.select("user", "item", star.alias("own"))
        .join(theirs, "user", "left")
        .groupBy("item")
        .agg(
            F.count("*").alias("n"),
            F.sum("own").alias("total"),
            F.sum(F.col("own") * F.col("own")).alias("squares"),
            F.count("theirs").alias("common"),
            F.sum(F.when(both, F.col("own"))).alias("own_common"),
            F.sum("theirs").alias("their_common"),
            F.sum(F.col("own") * F.col("theirs")).alias("products"),
        )
    )

    def whole(count: Column | int) -> Column:
        return (count if isinstance(count, Column) else F.lit(count)).cast("decimal(18,0)")

    # Both vectors times their numbers of raters, so that every term is exact.
    n, total, t_n, t_total = whole(F.col("n")), F.col("total"), whole(t["n"]), F.lit(t["total"])
    dot = (
        n * t_n * F.col("products")
        - n * t_total * F.col("own_common")
        - t_n * total * F.col("their_common")
        + whole(F.col("common")) * total * t_total
    )
    size = n * (n * F.col("squares") - total * total)
    t_length = float(t["n"] * (t["n"] * t["squares"] - t["total"] * t["total"])) ** 0.5
    sim = F.when(F.coalesce(dot, F.lit(0)) == 0, F.lit(0.0)).otherwise(dot.cast("double") / F.sqrt(size.cast("double")) / F.lit(t_length))
    return sums.select("item", sim.alias("similarity"), _level(dot, size).alias("level"))


def raters(pruned: DataFrame, target: str) -> DataFrame:
    """Users with a rating of ``target``."""
    return pruned.where(F.col("item") == F.lit(target)).select("user")


def unrated_users(pruned: DataFrame, target: str) -> DataFrame:
    """Distinct users without a rating of ``target``; none when the target is absent."""
    users = pruned.select("user").distinct().join(raters(pruned, target), "user", "left_anti")
    if pruned.where(F.col("item") == F.lit(target)).isEmpty():
        return users.where(F.lit(False))
    return users


def _neighbour_order(order: str) -> list[Column]:
    if order == "most":
        return [F.col("level").desc(), F.col("item").asc()]
    if order == "least":
        return [F.col("level").asc(), F.col("item").asc()]
    raise ValueError(f"order must be 'most' or 'least', not {order!r}")


def user_neighbours(pruned: DataFrame, sims: DataFrame, unrated: DataFrame, k: int = 50,
                    order: str = "most") -> DataFrame:
    """For each unrated user, the first ``k`` items they rated with similarity > 0,
    ordered by similarity (``most`` first or ``least`` first), ties by item.
    ``sims`` comes from :func:`item_similarity`; a table of other similarities
    without ``level`` is ranked by their values.

    The per-user ``row_number() <= k`` is planned as a group limit that already
    trims each map-side partition, so a heavy user reaches the final task with
    at most ``k`` rows per input partition.
    """
    if "level" not in sims.columns:
        sims = sims.withColumn("level", F.col("similarity"))
    positive = sims.where(F.col("similarity") > 0)
    cand = pruned.join(unrated, "user", "left_semi").join(positive, "item")
    w = Window.partitionBy("user").orderBy(*_neighbour_order(order))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user", "item", F.col("rank").cast("int"), "similarity", "rating")
    )


def predict_ratings(neighbours: DataFrame, unrated: DataFrame) -> DataFrame:
    """sum(similarity * rating) / sum(similarity) per unrated user, 0.0 without neighbours."""
    pred = neighbours.groupBy("user").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias("prediction")
    )
    return unrated.join(pred, "user", "left").select(
        "user", F.coalesce("prediction", F.lit(0.0)).alias("prediction")
    )


def complete_ratings(pruned: DataFrame, target: str, k: int = 50, order: str = "most") -> DataFrame:
    """Every active user's rating of ``target``: observed (predicted = false) or
    predicted from their nearest positive neighbours (predicted = true)."""
    sims = item_similarity(pruned, target)
    unrated = unrated_users(pruned, target)
    preds = predict_ratings(user_neighbours(pruned, sims, unrated, k, order), unrated)
    observed = pruned.where(F.col("item") == F.lit(target)).select(
        "user", "item", "rating", F.lit(False).alias("predicted")
    )
    predicted = preds.select(
        "user", F.lit(target).alias("item"), F.col("prediction").alias("rating"), F.lit(True).alias("predicted")
    )
    return predicted.unionByName(observed)
