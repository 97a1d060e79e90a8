"""Build small landed logs for tests: one parquet file per log table, rows
given as (partition, offset, time, key, payload)."""

from __future__ import annotations

import datetime as dt
import os

from tidewell.sources.logs import log_schema

BASE = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def write_log(spark, folder: str, table: str, rows: list[tuple], parts: int = 1) -> str:
    """Write rows of one table; with ``parts`` > 1 the table becomes a folder
    of that many files, cut in row order."""
    schema = log_schema(table)
    path = os.path.join(folder, f"{table}.parquet")
    if parts == 1:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
        return path
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def keyed(rows: list[tuple[str | None, str | None]], start: float = 0.0, step: float = 1.0,
          partition: int = 0) -> list[tuple]:
    """Rows of one partition in arrival order, one ``step`` seconds apart."""
    return [(partition, i, at(start + i * step), k, v) for i, (k, v) in enumerate(rows)]
