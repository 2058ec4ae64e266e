"""Sentiment lexicons and stop words built from raw lexicon lines.

The input is a (lexicon, line_no, line) table holding every lexicon file's
lines. Each builder parses its own format with split/try_cast, drops
malformed lines and aggregates per term; the results are small tables that
the scoring jobs broadcast after checking their size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Emotions whose flags and scores count against a term.
NEGATIVE_EMOTIONS = ["anger", "disgust", "fear", "negative", "sadness"]

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

LEXICON_NAMES = ["emotion", "hashtag", "phrase", "affect"]


def _lines(lexicon_lines: DataFrame, name: str) -> DataFrame:
    return lexicon_lines.where(F.col("lexicon") == F.lit(name)).select("line_no", "line")


def _number(c) -> F.Column:
    return F.when(c.rlike(_DECIMAL), c.cast("double"))


def exact(score: F.Column) -> F.Column:
    """A score as a decimal number, for sums without rounding.

    Raises an error for a score that needs more than 15 decimals or 15 digits before them.
    """
    number = score.cast("string").cast("decimal(30,15)")
    return F.when(score.isNull() | (number.cast("double") == score), number).otherwise(
        F.raise_error(F.concat(F.lit("score has too many digits: "), score.cast("string"))).cast("decimal(30,15)")
    )


def emotion_polarity(df: DataFrame, negative: list[str] = NEGATIVE_EMOTIONS) -> DataFrame:
    """(term, score, label) from (term, emotion, score) rows: scores of ``negative``
    emotions count as -|score|, sums are per term, and a sum < 0 is labelled
    'negative', anything else 'positive'."""
    signed = F.when(F.col("emotion").isin(negative), -F.abs(F.col("score"))).otherwise(F.col("score"))
    return (
        df.groupBy("term")
        .agg(F.sum(exact(signed)).cast("double").alias("score"))
        .withColumn("label", F.when(F.col("score") < 0, "negative").otherwise("positive"))
    )


def emotion_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Lines 'term<TAB>emotion<TAB>flag' containing a '1' anywhere; the term's score is
    the sum of its flags, negated for negative emotions."""
    f = F.split(F.col("line"), "\t", -1)
    rows = (
        _lines(lexicon_lines, "emotion")
        .where(F.col("line").contains("1"))
        .select(f.alias("f"))
        .where(F.size("f") >= 3)
        .select(F.col("f")[0].alias("term"), F.col("f")[1].alias("emotion"), _number(F.col("f")[2]).alias("score"))
        .where(F.col("score").isNotNull())
    )
    return emotion_polarity(rows).select("term", "score")


def hashtag_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Lines 'emotion<TAB>term<TAB>score'; the term's score is the sum of its
    values, negated for negative emotions. A leading '#' stays in the term."""
    f = F.split(F.col("line"), "\t", -1)
    rows = (
        _lines(lexicon_lines, "hashtag")
        .select(f.alias("f"))
        .where(F.size("f") >= 3)
        .select(F.col("f")[0].alias("emotion"), F.col("f")[1].alias("term"), _number(F.col("f")[2]).alias("score"))
        .where(F.col("score").isNotNull())
    )
    return emotion_polarity(rows).select("term", "score")


def phrase_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Lines 'term<TAB>score<TAB>...' with every '#' removed from the term; the
    line with the highest line_no wins for a repeated term."""
    f = F.split(F.col("line"), "\t", -1)
    rows = (
        _lines(lexicon_lines, "phrase")
        .select("line_no", f.alias("f"))
        .where(F.size("f") >= 2)
        .select(
            "line_no",
            F.regexp_replace(F.col("f")[0], "#", "").alias("term"),
            _number(F.col("f")[1]).alias("score"),
        )
        .where(F.col("score").isNotNull())
    )
    return rows.groupBy("term").agg(F.max_by("score", "line_no").alias("score"))


def affect_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Comma-separated lines, term in field 1 and score in field 4; lines containing
    'weight' (the header and terms such as 'overweight') are dropped; the
    line with the highest line_no wins for a repeated term."""
    f = F.split(F.col("line"), ",", -1)
    rows = (
        _lines(lexicon_lines, "affect")
        .where(~F.col("line").contains("weight"))
        .select("line_no", f.alias("f"))
        .where(F.size("f") >= 4)
        .select("line_no", F.col("f")[0].alias("term"), _number(F.col("f")[3]).alias("score"))
        .where(F.col("score").isNotNull())
    )
    return rows.groupBy("term").agg(F.max_by("score", "line_no").alias("score"))


def lexicon_table(lexicon_lines: DataFrame) -> DataFrame:
    """All four lexicons as (lexicon, term, score)."""
    builders = {
        "emotion": emotion_lexicon,
        "hashtag": hashtag_lexicon,
        "phrase": phrase_lexicon,
        "affect": affect_lexicon,
    }
    parts = [b(lexicon_lines).select(F.lit(n).alias("lexicon"), "term", "score") for n, b in builders.items()]
    return reduce(DataFrame.unionByName, parts)


def term_polarity(lexicon_lines: DataFrame) -> DataFrame:
    """Emotion and hashtag terms labelled 'negative' when their summed score is < 0, else 'positive'."""
    parts = [
        emotion_lexicon(lexicon_lines).select(F.lit("emotion").alias("lexicon"), "term", "score"),
        hashtag_lexicon(lexicon_lines).select(F.lit("hashtag").alias("lexicon"), "term", "score"),
    ]
    both = parts[0].unionByName(parts[1])
    return both.withColumn("label", F.when(F.col("score") < 0, "negative").otherwise("positive"))


def stopword_set(lexicon_lines: DataFrame, lexicon: str = "stopwords") -> DataFrame:
    """Distinct comma-separated pieces of the stop-word lines, kept exactly as written."""
    return (
        _lines(lexicon_lines, lexicon)
        .select(F.explode(F.split(F.col("line"), ",", -1)).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )
