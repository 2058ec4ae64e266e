"""Text and formatting expressions built from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word-count style jobs: space, tab, LF, CR and FF.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between runs of space, tab, LF, CR and FF, empty pieces dropped."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: t != "")


def lower_tokens(text: Column | str) -> Column:
    """``split_tokens`` of the lower-cased text; punctuation stays inside tokens."""
    return split_tokens(F.lower(_col(text)))


def regex_captures(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Array of the captured group of every non-overlapping match, left to right."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), group)


def letter_digit_words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, each then lower-cased, as an array."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit("[\\p{L}\\p{N}]+"), 0), F.lower)


def double_text(value: Column | str) -> Column:
    """A double as text: the shortest decimal that reads back exactly, at least one
    fractional digit, E notation below 0.001 or from 10^7 in size ('4.0E-4')."""
    return _col(value).cast("double").cast("string")
