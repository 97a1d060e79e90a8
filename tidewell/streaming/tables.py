"""Keyed tables that a streaming job keeps current and others read.

A table is a folder of Parquet files. Every micro-batch adds the rows it
changed under its batch id, with overwrite, so a batch repeated after a restart
replaces its first attempt. A reader takes the latest row of each key; a row
marked ``deleted`` removes it. From time to time the current rows are written
as a new start, ``from=N``, with later changes beside them. Earlier folders are
left as they are, so a reader that has begun is not disturbed; those before
the last start but one can be removed by whoever owns the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import latest_by_key
from ..sources.files import children, exists

#: Changes between two starts.
BATCHES = 20


class StoredTable:
    """``columns`` is the schema as text and holds the ``keys`` and the columns
    the files are divided by, which must follow from the keys."""

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: list[str], divided_by: list[str] | None = None):
        self.spark, self.path, self.keys, self.divided_by = spark, path, keys, divided_by or []
        self.schema = f"{columns}, deleted boolean, batch_id bigint"

    def _start(self, upto: int) -> int:
        """The last complete start that holds nothing after batch ``upto``."""
        found = (int(name[5:]) for name in children(self.spark, self.path) if name.startswith("from="))
        return max((n for n in found if 0 <= n <= upto and exists(self.spark, f"{self.path}/from={n}/batch_id={n}/_SUCCESS")), default=-1)

    def read(self, upto: int = 1 << 62, where: str = "true") -> DataFrame:
        """The rows after batch ``upto``. ``where`` may only name keys and the
        dividing columns; it then reaches the scan."""
        folder = f"{self.path}/from={self._start(upto)}"
        columns = [c for c in self.spark.createDataFrame([], self.schema).columns if c not in ("deleted", "batch_id")]
        if not exists(self.spark, folder):
            return self.spark.createDataFrame([], self.schema).select(*columns)
        rows = self.spark.read.schema(self.schema).parquet(folder).where(F.col("batch_id") <= upto).where(where)
        keys = list(dict.fromkeys([*self.keys, *self.divided_by]))
        return latest_by_key(rows, keys, ["batch_id"], [c for c in columns if c not in keys]).select(*columns)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows that a batch changed; without ``deleted`` all are live."""
        start = self._start(batch_id - 1)
        self._save(changes, f"{self.path}/from={start}/batch_id={batch_id}")
        if batch_id - start >= BATCHES and self._start(batch_id) != batch_id:
            self._save(self.read(batch_id), f"{self.path}/from={batch_id}/batch_id={batch_id}")

    def _save(self, rows: DataFrame, folder: str) -> None:
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        if self.divided_by:  # one file for each division of a batch
            rows = rows.repartition(*self.divided_by)
        rows.write.mode("overwrite").partitionBy(*self.divided_by).parquet(folder)
