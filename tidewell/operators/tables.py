"""Changelog tables: the latest value per key, where a delete removes the key.

A changelog row carries key columns, value columns, an order (a log offset or
a record time with tie-breakers) and a ``deleted`` flag. The table at the end
of the log keeps, per key, the latest row, and drops keys whose latest row is
a delete. A filter on the table applies after the latest row is chosen, so a
failing update removes the key instead of uncovering an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                  value_cols: list[str], deleted: Column | str = "deleted",
                  keep_deleted: bool = False) -> DataFrame:
    """One row per key with the values of its latest row in ``order_cols``.

    ``max_by`` over a struct is a plain aggregate, so Spark combines it on the
    map side and a hot key costs one partial row per input partition. The
    deleted flag travels inside the struct, so a delete is never skipped in
    favour of an older value.
    """
    deleted_col = F.col(deleted) if isinstance(deleted, str) else deleted
    version = F.struct(deleted_col.alias("__deleted"), *[F.col(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order_cols])
    latest = (df.groupBy(*key_cols)
              .agg(F.max_by(version, ordering).alias("__v"))
              .select(*key_cols, "__v.*"))
    if not keep_deleted:
        latest = latest.where(~F.col("__deleted"))
    return latest.withColumnRenamed("__deleted", "deleted") if keep_deleted else latest.drop("__deleted")

