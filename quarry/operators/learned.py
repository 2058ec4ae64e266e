"""Sentiment scores for words outside the lexicons, learnt from the posts they stand in."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def learn_scores(words: DataFrame, listed: DataFrame, damping: float = 0.85, error: float = 1e-7) -> DataFrame:
    """(word, score, posts) of every word of ``words`` that ``listed`` lacks.

    ``words`` has the distinct (post_id, word) and ``listed`` fixed (word, score) between -1 and 1. A post's
    score is the mean of its words', and a word's is ``damping`` times the mean of its posts'. One set
    of scores fits, and it is found to within ``error``.

    Handing scores to posts and back shrinks every difference by ``damping`` at least. Chebyshev's weights
    need about a quarter of the rounds that repeating this step would. Each round is two aggregations over the words outside the lexicons.
    """
    known = F.col("score").isNotNull()
    rows = materialize(words.join(listed.select("word", "score"), "word", "left"), "scored-words")
    posts = rows.groupBy("post_id").agg(F.count("*").alias("n"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("fixed"))
    links = materialize(rows.where(~known).select("post_id", "word").join(posts, "post_id"), "open-words")
    counts = materialize(links.groupBy("word").agg(F.count("*").alias("posts")), "word-posts")

    # The step shrinks every direction to between 0 and damping: centre and half width of what is left of 1.
    centre, half = 1 - damping / 2, damping / 2
    ratio = half / centre
    scores = counts.select("word", F.lit(0.0).alias("score"), F.lit(0.0).alias("change"))
    weight, worst, turn = 1.0, math.inf, 0
    # Scores are off by less than the step still moves them, divided by 1 - damping.
    while worst > error * (1 - damping):
        given = links.join(scores, "word").groupBy("post_id").agg(((F.first("fixed") + F.sum("score")) / F.first("n")).alias("post_score"))
        taken = links.select("post_id", "word").join(given, "post_id").groupBy("word").agg((damping * F.avg("post_score")).alias("next"))
        if turn:
            weight = 1 / (1 - ratio * ratio / (2 if turn == 1 else 4) * weight)
        change = weight * (F.col("next") - F.col("score")) / centre + (weight - 1) * F.col("change")
        moved = scores.select("word", "score", "change").join(taken, "word").select("word", "score", "next", change.alias("change"))
        scores = materialize(
            moved.select("word", (F.col("score") + F.col("change")).alias("score"), "change", "next", F.abs(F.col("next") - F.col("score")).alias("gap")),
            "scores",
        )
        worst = scores.agg(F.max("gap")).first()[0] or 0.0
        turn += 1
    return counts.join(scores, "word").select("word", F.greatest(F.lit(-damping), F.least(F.lit(damping), "next")).alias("score"), "posts")
