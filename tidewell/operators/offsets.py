"""Which log offsets were read before, kept as ranges.

A log is landed at least once, so a record may come again at any time. What was
read is remembered as ranges of offsets for each log partition, which merge as
gaps fill: a log without holes keeps one range however long it grows. All
steps are running values in buckets of offsets, so neither a busy partition nor
one with many holes ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .running import running

BUCKET = 1 << 16


def _bucketed(df: DataFrame, offset: str) -> DataFrame:
    return df.withColumn("__bucket", F.floor(F.col(offset) / F.lit(BUCKET)))


def unseen(rows: DataFrame, seen: DataFrame, scope: list[str], offset: str = "log_offset") -> DataFrame:
    """The rows whose offset is in none of the ``seen`` ranges (``scope``,
    ``first``, ``last``). Copies among the rows must be gone already."""
    starts = seen.select(*scope, F.col("first").alias(offset), F.col("last").alias("__last"), F.lit(False).alias("__row"))
    both = rows.withColumns({"__last": F.lit(None).cast("long"), "__row": F.lit(True)}).unionByName(starts, allowMissingColumns=True)
    ran = running(_bucketed(both, offset), scope, [offset, "__row"], "__bucket", {"__upto": ("max", F.col("__last"))})
    return ran.where(F.col("__row") & (F.col("__upto").isNull() | (F.col("__upto") < F.col(offset)))).select(*rows.columns)


def ranges_of(rows: DataFrame, scope: list[str], offset: str = "log_offset") -> DataFrame:
    """Runs of consecutive offsets, cut at the borders of buckets."""
    rank = F.row_number().over(Window.partitionBy(*scope, "__bucket").orderBy(offset))
    runs = _bucketed(rows.select(*scope, offset).distinct(), offset).withColumn("__run", F.col(offset) - rank)
    return runs.groupBy(*scope, "__bucket", "__run").agg(F.min(offset).alias("first"), F.max(offset).alias("last")).select(
        *scope, "first", "last")


def merged(ranges: DataFrame, scope: list[str]) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    ranges = ranges.distinct()
    before = running(_bucketed(ranges, "first"), scope, ["first", "last"], "__bucket", {"__upto": ("max", F.col("last"))}, inclusive=False)
    apart = F.when(F.col("__upto").isNull() | (F.col("first") > F.col("__upto") + 1), 1)
    numbered = running(before, scope, ["first", "last"], "__bucket", {"__run": ("count", apart)})
    return numbered.groupBy(*scope, "__run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run")
