"""Small made-up documents with odd rows: nulls, blanks, repeats, long texts."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def invented(seed: int, n: int) -> str:
    """Invented prose of n words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "ke", "lo", "mi", "tu", "ra"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests. The last column's name clashes with results."""
    base = invented(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, None, "", " \t\n ", "one", "one two", invented(2, 4000), invented(3, 60), "É漢 <|endoftext|> x" * 3, base]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", None, 0.5) for i, t in enumerate(texts)]
    return rows + [rows[9], (None, invented(5, 30), None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
