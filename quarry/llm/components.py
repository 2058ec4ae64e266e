"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def _centres(stars: DataFrame) -> DataFrame:
    """``id``, ``component`` for both ends of every link, the smaller end standing for itself."""
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or none, and none if it is one itself."""
    ends = _centres(links).groupBy("id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.where("low < high").isEmpty()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included; written, so that a hub's links can be split in the join."""
    return materialize(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest")


def connected_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (smallest id that links lead to) for every id in ``links`` (``a``, ``b``).

    Alternates two steps: every node hands its larger neighbours, then its smaller
    ones, to the smallest of them. After about log(n) rounds the links are stars
    around the smallest id of each component; links that are stars need no round.
    Links to itself and links with a null end are ignored.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        larger = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(larger.distinct(), "links")
        low = _to_smallest(stars)
        smaller = stars.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(smaller.union(low.select("a", "low")).distinct(), "links")
    return _centres(stars)
