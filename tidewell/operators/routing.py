"""Routing and encoding of keyed records.

``branch_first_match`` labels each row with the first branch whose condition
it meets (rows matching none are dropped, as there is no default branch);
writing the labelled frame with ``partitionBy`` gives one output per branch
from a single pass. ``encode_json`` turns chosen columns into a JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch_first_match(df: DataFrame, branches: list[tuple[str, Column]], label: str = "branch",
                       keep_unmatched: bool = False) -> DataFrame:
    """Add ``label`` with the name of the first branch whose condition holds."""
    if not branches:
        raise ValueError("at least one branch is needed")
    expr = None
    for name, cond in branches:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    out = df.withColumn(label, expr)
    return out if keep_unmatched else out.where(F.col(label).isNotNull())


def encode_json(df: DataFrame, fields: dict[str, Column | str], key: Column | str | None = None,
                keep: list[str] | None = None, write_nulls: bool = True) -> DataFrame:
    """Rows as keyed JSON records: ``key`` and ``value`` (an object with the
    given field names), plus any ``keep`` columns."""
    body = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in fields.items()])
    value = F.to_json(body, {"ignoreNullFields": "false" if write_nulls else "true"}).alias("value")
    cols = [F.col(c) for c in (keep or [])]
    if key is not None:
        cols.append((F.col(key) if isinstance(key, str) else key).alias("key"))
    return df.select(*cols, value)
