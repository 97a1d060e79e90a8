"""String expressions with the exact rules the pipelines need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: ASCII letter, ASCII digit or underscore.
WORD_CHAR = "[A-Za-z0-9_]"
NON_WORD_CHAR = "[^A-Za-z0-9_]"


def word_tokens(line: Column, word_char: str = WORD_CHAR, non_word_char: str = NON_WORD_CHAR) -> Column:
    """Split text on runs of non-word characters, as a Java ``split("\\\\W+")``.

    The tokens are the maximal runs of word characters. A line that starts with
    a non-word character and holds a word character also yields one leading
    empty token; an empty line yields one empty token; a non-empty line with no
    word character yields none.
    """
    runs = F.regexp_extract_all(line, F.lit(f"({word_char}+)"), 1)
    leading_empty = line.rlike(f"^{non_word_char}") & line.rlike(word_char)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(leading_empty, F.concat(F.array(F.lit("")), runs))
            .otherwise(runs))


def code_points(text: Column) -> Column:
    """The Unicode code points of a text as an array of one-character strings;
    a surrogate pair is one element and a combining mark its own element."""
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(text, F.lit("(?s)(.)"), 1))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: code points, plus one for each code point
    outside the Basic Multilingual Plane."""
    supplementary = F.length(F.regexp_replace(text, r"[^\x{10000}-\x{10FFFF}]", ""))
    return F.length(text) + supplementary
