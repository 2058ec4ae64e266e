"""Column expressions shared by the operators (all JVM-side built-ins)."""

from quarry.functions.text import (
    WHITESPACE_RUN,
    double_text,
    letter_digit_words,
    lower_tokens,
    regex_captures,
)

__all__ = ["WHITESPACE_RUN", "double_text", "letter_digit_words", "lower_tokens", "regex_captures"]
