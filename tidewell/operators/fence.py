"""Keep an expensive per-row decode from being copied into later filters.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the predicate. For a decode step (JSON parsing, type checks)
that means the parse runs again inside the filter, once per use. Rows
produced by a generator are opaque to that rewrite: a predicate on generated
columns stays above the generator, so the decode runs exactly once per row
and every later filter reads its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
