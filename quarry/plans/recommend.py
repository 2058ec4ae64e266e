"""Item-item recommendation jobs over the ``ratings`` table.

Cleaning drops rows with a null user, item or rating and keeps the highest
rating per (user, item). One pruning pass keeps items rated by at least 25
users, then users with at least 10 of those items. Every active user then gets
the target item's rating: observed where they rated it, otherwise a
similarity-weighted mean over their 50 most similar positively similar items
(the ``least`` variant takes the 51 least similar ones instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forecast as fc
from quarry.operators import interactions as ix
from quarry.operators import recommend as rc
from quarry.operators import sequences as sq
from quarry.session import materialize, new_output_dir
from quarry.sources.sinks import number_lines, write_numbered_report
from quarry.sources.tables import read_interactions

TARGET = "B00HOTA1X9"
MIN_ITEM_RATERS = 25
MIN_USER_ITEMS = 10
NEIGHBOURS = 50
LEAST_NEIGHBOURS = 51
# Forecasts learn from ratings before this time (2024-01-01 UTC, in milliseconds).
FORECAST_FROM = 1_704_067_200_000


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null ratings, one per (user, item), the highest."""
    return ix.clean_ratings(read_interactions(spark, data_dir, "ratings"))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items rated by at least 25 users."""
    return ix.popular_items(clean_ratings(spark, data_dir), MIN_ITEM_RATERS, "n_raters")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written once: pruning reads the cleaned ratings three times.
    return materialize(clean_ratings(spark, data_dir), "clean_ratings")


def active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 10 popular items."""
    clean = _clean(spark, data_dir)
    return ix.active_users(clean, ix.popular_items(clean, MIN_ITEM_RATERS), MIN_USER_ITEMS, "n_items")


def pruned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of popular items by active users after one pruning pass."""
    clean = _clean(spark, data_dir)
    return ix.prune_interactions(clean, MIN_ITEM_RATERS, MIN_USER_ITEMS).select("user", "item", "rating")


def _pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(pruned_ratings(spark, data_dir), "pruned_ratings")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pruned item's user -> rating map, sum, rater count and mean."""
    return rc.item_vectors(pruned_ratings(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """The target's raters, their ratings and the target's mean."""
    return rc.item_profile(pruned_ratings(spark, data_dir), target)


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned ratings centred on the item mean, with the item norm."""
    return rc.centered_ratings(pruned_ratings(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Centred cosine similarity of every pruned item to the target."""
    return rc.item_similarity(_pruned(spark, data_dir), target).select("item", "similarity")


def unrated_users(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Active users without a rating of the target."""
    return rc.unrated_users(pruned_ratings(spark, data_dir), target)


def _neighbours(spark: SparkSession, data_dir: str, target: str, k: int, order: str):
    pruned = _pruned(spark, data_dir)
    sims = materialize(rc.item_similarity(pruned, target), "similarity")
    unrated = rc.unrated_users(pruned, target)
    return rc.user_neighbours(pruned, sims, unrated, k, order), unrated


def user_neighbours(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Each unrated user's 50 most similar positively similar rated items, ranked."""
    return _neighbours(spark, data_dir, target, NEIGHBOURS, "most")[0]


def predict_ratings(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Predicted target rating of each unrated user from 50 nearest positive neighbours."""
    return rc.predict_ratings(*_neighbours(spark, data_dir, target, NEIGHBOURS, "most"))


def predict_ratings_least(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Predictions from the 51 least similar positive neighbours."""
    return rc.predict_ratings(*_neighbours(spark, data_dir, target, LEAST_NEIGHBOURS, "least"))


def rating_report_lines(ratings: DataFrame, target: str) -> DataFrame:
    """'Rating for Item:T by userID : U is -> R', predictions first, users ascending."""
    lines = ratings.select(
        F.concat(
            F.lit(f"Rating for Item:{target} by userID : "),
            F.col("user"),
            F.lit(" is -> "),
            F.col("rating").cast("string"),
        ).alias("line"),
        "predicted",
        "user",
    )
    return number_lines(lines, [F.col("predicted").desc(), F.col("user").asc()]).select("line_no", "line")


def write_rating_report(ratings: DataFrame, target: str, path: str) -> DataFrame:
    """Write the rating report as one text file; returns its (line_no, line) rows."""
    report = rating_report_lines(ratings, target)
    write_numbered_report(report, path)
    return report


def _job(spark: SparkSession, data_dir: str, target: str, k: int, order: str, out_dir: str | None):
    pruned = _pruned(spark, data_dir)
    ratings = materialize(rc.complete_ratings(pruned, target, k, order), "complete_ratings")
    out = out_dir or new_output_dir(spark, f"rating-report-{order}")
    return ratings, write_rating_report(ratings, target, out)


def complete_ratings(spark: SparkSession, data_dir: str, target: str = TARGET, out_dir: str | None = None) -> DataFrame:
    """Whole job: observed or predicted target rating of every active user; writes the report."""
    return _job(spark, data_dir, target, NEIGHBOURS, "most", out_dir)[0]


def complete_ratings_reference(spark: SparkSession, data_dir: str, target: str = TARGET,
                               out_dir: str | None = None) -> DataFrame:
    """The whole job with the 51 least similar positive neighbours."""
    return _job(spark, data_dir, target, LEAST_NEIGHBOURS, "least", out_dir)[0]


def rating_report(spark: SparkSession, data_dir: str, target: str = TARGET, out_dir: str | None = None) -> DataFrame:
    """The report lines (line_no, line) of the whole job, also written as one text file."""
    return _job(spark, data_dir, target, NEIGHBOURS, "most", out_dir)[1]


def rating_forecast(spark: SparkSession, data_dir: str, start: int = FORECAST_FROM) -> DataFrame:
    """Every rating from ``start`` on beside what the ratings before it predict."""
    ratings = materialize(fc.latest_ratings(read_interactions(spark, data_dir, "ratings")), "latest-ratings")
    return fc.forecast_ratings(ratings.where(F.col("time") < start), ratings.where(F.col("time") >= start))


def rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that at least 10 users and 0.5 % of all rate one after another."""
    return sq.frequent_sequences(sq.first_ratings(read_interactions(spark, data_dir, "ratings")))
