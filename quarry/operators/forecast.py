"""Rating forecasts from the habits of users and the standing of items.

A rating is predicted as the overall mean plus how far the item and the user lie from
it. Both are means over past ratings, drawn towards zero where there are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Ratings of average size that every item and user is taken to have besides its own.
PRIOR_RATINGS = 5
# Item and user offsets depend on each other; they settle after a few passes.
PASSES = 3


def unix_millis(text: Column) -> Column:
    """Milliseconds from ten digits of Unix seconds or thirteen of milliseconds, else null."""
    return F.when(text.rlike(r"^[0-9]{10}\z"), text.cast("long") * 1000).when(text.rlike(r"^[0-9]{13}\z"), text.cast("long"))


def latest_ratings(rows: DataFrame) -> DataFrame:
    """(user, item, rating, time): each pair's latest usable rating, of equally late ones the highest."""
    usable = rows.select("user", "item", F.col("ratings").alias("rating"), unix_millis(F.col("timestamp")).alias("time"))
    latest = usable.dropna().groupBy("user", "item").agg(F.max(F.struct("time", "rating")).alias("last"))
    return latest.select("user", "item", "last.rating", "last.time")


def _offsets(rest: DataFrame, key: str) -> DataFrame:
    mean = F.sum("rest") / (F.count("*") + PRIOR_RATINGS)
    return materialize(rest.groupBy(key).agg(mean.alias(f"{key}_offset")), f"{key}-offsets")


def forecast_ratings(past: DataFrame, future: DataFrame) -> DataFrame:
    """(user, item, actual, predicted) for every row of ``future``, learnt from ``past`` alone.

    Both have user, item and rating. Users and items without a past get an offset of
    zero; without any past at all, the prediction is 0.
    """
    mean = past.agg(F.avg("rating")).first()[0] or 0.0
    centred = past.select("user", "item", (F.col("rating") - mean).alias("centred"))
    users = centred.select("user", F.lit(0.0).alias("user_offset")).distinct()
    for _ in range(PASSES):
        items = _offsets(centred.join(users, "user").withColumn("rest", F.col("centred") - F.col("user_offset")), "item")
        users = _offsets(centred.join(items, "item").withColumn("rest", F.col("centred") - F.col("item_offset")), "user")
    offsets = F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("item_offset", F.lit(0.0))
    return (
        future.join(users, "user", "left")
        .join(items, "item", "left")
        .select("user", "item", F.col("rating").alias("actual"), (offsets + mean).alias("predicted"))
    )
