"""Interaction pruning: keep popular items, then the users active among them.

The input is a (user, item) table of purchases or ratings. Pruning is one pass
by default (items first, then users), so an item may fall below its threshold
once users are removed; ``prune_to_fixpoint`` iterates to the stable core.
All counts are partial aggregations, so a hot item or user is combined
map-side before the shuffle, and the semi-joins are left to adaptive
execution, which broadcasts a small side from measured sizes and splits
skewed partitions of a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import broadcast_checked, materialize


def distinct_pairs(df: DataFrame, user: str = "user", item: str = "item") -> DataFrame:
    """Distinct (user, item) pairs with a non-null item; null users stay (nulls compare equal)."""
    return df.select(user, item).where(F.col(item).isNotNull()).distinct()


def popular_items(pairs: DataFrame, min_count: int, count_name: str = "n_pairs") -> DataFrame:
    """Items with at least ``min_count`` rows in ``pairs`` (null-user rows count)."""
    return (
        pairs.groupBy("item")
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def filter_popular_items(df: DataFrame, min_count: int) -> DataFrame:
    """Rows of ``df`` whose item has at least ``min_count`` rows, as (user, item[, rating])."""
    cols = [c for c in ("user", "item", "rating", "ratings") if c in df.columns]
    return df.select(*cols).join(popular_items(df, min_count).select("item"), "item", "left_semi").select(*cols)


def active_users(pairs: DataFrame, popular: DataFrame, min_count: int, count_name: str = "n_items") -> DataFrame:
    """Non-null users with at least ``min_count`` rows of popular items."""
    return (
        pairs.where(F.col("user").isNotNull())
        .join(popular.select("item"), "item", "left_semi")
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def prune_interactions(pairs: DataFrame, min_item: int, min_user: int) -> DataFrame:
    """Rows of popular items held by active users, after one pass of each test."""
    # Items are few beside their pairs: as a broadcast they spare a shuffle of all pairs.
    popular = broadcast_checked(materialize(popular_items(pairs, min_item).select("item"), "popular"))
    # Written out, so that what was shuffled to count is deleted before the pairs are.
    users = broadcast_checked(materialize(active_users(pairs, popular, min_user).select("user"), "active"))
    return (
        pairs.where(F.col("user").isNotNull())
        .join(popular, "item", "left_semi")
        .join(users, "user", "left_semi")
    )


def prune_to_fixpoint(pairs: DataFrame, min_item: int, min_user: int) -> DataFrame:
    """The largest subset of ``pairs`` in which every item has ``min_item`` rows and
    every user ``min_user`` rows.

    Each round removes failing items and users and is checkpointed, so the plan
    stays short however many rounds are needed; the loop stops when a round
    removes nothing (only the row count reaches the driver).
    """
    current = materialize(pairs.where(F.col("user").isNotNull() & F.col("item").isNotNull()), "fixpoint")
    n, before = current.count(), None
    while n != before:
        items = current.groupBy("item").count().where(F.col("count") >= min_item).select("item")
        users = current.groupBy("user").count().where(F.col("count") >= min_user).select("user")
        current = materialize(current.join(items, "item", "left_semi").join(users, "user", "left_semi"), "fixpoint")
        n, before = current.count(), n
    return current.select("user", "item")


def clean_ratings(df: DataFrame) -> DataFrame:
    """Non-null (user, item, ratings) rows reduced to one row per pair with the highest rating."""
    return (
        df.where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("ratings").isNotNull())
        .groupBy("user", "item")
        .agg(F.max("ratings").alias("rating"))
    )
