"""Helpers shared by the checking SQL written for DuckDB.

DuckDB upper-cases one character to one character; Java's full Unicode rules
expand some characters. These are the expansions that occur in text data
(sharp s and the Latin ligatures), applied before DuckDB's ``upper``.
"""

from __future__ import annotations

# Characters whose upper case is longer than one character, with that upper case.
FULL_UPPER_EXPANSIONS = [
    ("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"),
    ("ﬆ", "ST"), ("ŉ", "ʼN"),
]


def upper_full(expr: str) -> str:
    """DuckDB expression for the full Unicode upper case of ``expr``."""
    for src, dst in FULL_UPPER_EXPANSIONS:
        expr = f"replace({expr}, '{src}', '{dst}')"
    return f"upper({expr})"
