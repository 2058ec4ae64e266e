"""Full-text search of lines: a word index and relevance ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import letter_digit_words
from quarry.operators.text import level
from quarry.session import broadcast_checked, materialize

# How fast repeated occurrences of a word saturate, and how much the length of a text counts.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def distinct_texts(lines: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """(line_id, text, length): each different text once, under its lowest id, with its number of words."""
    one = lines.groupBy(F.col(text_col).alias("text")).agg(F.min(id_col).alias("line_id"))
    return one.select("line_id", "text", F.size(letter_digit_words("text")).cast("long").alias("length"))


def word_index(texts: DataFrame) -> DataFrame:
    """(word, line_id, occurrences, length) for each word of each text."""
    words = texts.select("line_id", "length", F.explode(letter_digit_words("text")).alias("word"))
    return words.groupBy("line_id", "word").agg(F.count("*").alias("occurrences"), F.first("length").alias("length"))


def search(index: DataFrame, queries: DataFrame, n_texts: int, mean_length: float, top: int = 10) -> DataFrame:
    """(query, rank, line_id, score): the ``top`` texts with the highest score for each ``query``.

    Every distinct word of a query adds its rarity times its saturated frequency in the text, which counts
    for less in long texts. ``n_texts`` and ``mean_length`` describe all indexed texts. Equal scores are
    ranked by ``line_id``; a query whose words stand in no text has no rows.

    Only index rows of words that are asked for take part, and each text's share of a query is summed up
    before the ranking.
    """
    asked = materialize(queries.select("query", F.explode(F.array_distinct(letter_digit_words("query"))).alias("word")).distinct(), "query-words")
    words = broadcast_checked(asked.select("word").distinct())
    found = materialize(index.join(words, "word", "left_semi"), "postings")
    n = F.col("texts")
    rarity = found.groupBy("word").agg(F.count("*").alias("texts")).select("word", F.log(1 + (n_texts - n + 0.5) / (n + 0.5)).alias("rarity"))
    size = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length))
    weight = (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + size)
    scored = (
        found.select("word", "line_id", weight.alias("weight"))
        .join(asked.join(rarity, "word"), "word")
        .groupBy("query", "line_id")
        .agg(F.sum(F.col("weight") * F.col("rarity")).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(level(F.col("score")).desc(), "line_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "line_id", "score")
