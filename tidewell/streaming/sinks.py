"""Exactly-once outputs of streaming queries.

A changelog table is written by ``foreachBatch``: each micro-batch goes to
its own ``batch_id=N`` folder with overwrite, so a batch replayed after a
restart replaces its earlier attempt instead of adding to it. Together with
the query checkpoint this gives exactly-once results. Reads take the latest
row per key, by batch id or by a version column carried in the rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.tables import latest_by_key


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under its batch id, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def start_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start a query whose batches land in a batch-id changelog at ``path``."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(path)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path)


def read_latest(spark: SparkSession, path: str, key_cols: list[str], value_cols: list[str],
                order_cols: list[str] | None = None, deleted: str | None = None,
                schema: str | None = None) -> DataFrame:
    """The latest row per key of a changelog, by ``order_cols`` (default the
    batch id); rows flagged in ``deleted`` remove their key."""
    log = read_changelog(spark, path, schema)
    order = order_cols or ["batch_id"]
    flag = F.col(deleted) if deleted else F.lit(False)
    log = log.withColumn("__deleted", flag)
    return latest_by_key(log, key_cols, order, value_cols, deleted="__deleted").select(
        *key_cols, *value_cols)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
