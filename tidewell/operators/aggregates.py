"""Keyed aggregates whose result depends on order or on distinctness.

Both are computed in two levels so that no single sort holds a hot key's
rows: first per (key, order bucket) or per (key, value), then per key over
those partial results. The final row of a key is as large as the result it
must hold, and no larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_OFFSET_BUCKET = 1 << 16


def ordered_concat(df: DataFrame, key: str, order_col: str, value_col: str, sep: str = "-",
                   bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Per key: the values joined by ``sep`` in ``order_col`` order, and their
    number. Partial strings are built per (key, bucket of the order) and then
    joined in bucket order."""
    bucketed = df.withColumn("__b", F.floor(F.col(order_col) / F.lit(bucket_size)))
    parts = (bucketed.groupBy(key, "__b")
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                       F.col(value_col).alias("v")))).alias("__items"),
                  F.count(F.lit(1)).alias("__n"))
             .select(key, "__b", "__n",
                     F.array_join(F.transform("__items", lambda x: x["v"]), sep).alias("__part")))
    return (parts.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("__b", "__part"))).alias("__parts"),
                 F.sum("__n").alias("value_count"))
            .select(key, F.array_join(F.transform("__parts", lambda x: x["__part"]), sep).alias("joined"),
                    F.col("value_count").cast("long").alias("value_count")))


def distinct_set(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Per key: the sorted distinct values (UTF-8 byte order, which is code
    point order), their number, and the number of all rows."""
    per_value = df.groupBy(key, value_col).agg(F.count(F.lit(1)).alias("__n"))
    return (per_value.groupBy(key)
            .agg(F.sort_array(F.collect_list(value_col)).alias("values"),
                 F.sum("__n").cast("long").alias("row_count"))
            .withColumn("value_count", F.size("values")))
