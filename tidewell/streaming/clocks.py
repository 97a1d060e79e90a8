"""Windows over a log that close by the clocks of its partitions.

Every log partition has a clock of its own, the largest event time read from
it so far. A record's lateness is judged by that clock alone, so it does not
matter how far other partitions have been read. A window closes once the
clocks of all partitions have passed it. A partition that has sent nothing yet
holds all windows open.

Clocks and open windows are written per batch under the checkpoint folder and
read by the next batch, so a batch replayed after a restart finds what its
first attempt found.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.windows import stream_time
from ..sources.logs import read_log
from . import sinks

CLOCK_SCHEMA = "log string, log_partition int, clock_ms bigint, closed_ms bigint"
#: The closing time before all partitions have a clock.
NEVER = -(1 << 60)

#: (timed rows, held rows, closed before, closed now) to (result, rows to hold)
Close = Callable[[DataFrame, DataFrame, int, int], tuple[DataFrame, DataFrame]]


def partitions_of(spark: SparkSession, base_dir: str, table: str) -> set[tuple[str, int]]:
    """The partitions that a landed log has now."""
    rows = read_log(spark, base_dir, table).select("log_partition").distinct().collect()
    return {(table, r["log_partition"]) for r in rows}


def with_stream_time(rows: DataFrame, ts_ms: str) -> DataFrame:
    """``stream_time_ms``: the record's partition clock just before it."""
    timed = stream_time(rows, ["log", "log_partition"], "log_offset", ts_ms)
    return timed.withColumn("stream_time_ms", F.greatest("stream_time_ms", "clock_ms"))


def start_closing(rows: DataFrame, partitions: Iterable[tuple[str, int]], timed: Callable[[DataFrame], DataFrame],
                  ts_ms: str, close: Close, held_schema: str, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a query over ``rows``, which name their ``log`` and partition.

    ``timed`` adds event and stream times to a batch whose rows carry their
    partition's ``clock_ms``; ``close`` returns what has closed and what to
    hold for the next batch."""
    awaited = set(partitions)
    clocks_path, held_path = os.path.join(checkpoint, "clocks"), os.path.join(checkpoint, "held")

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if batch_id:
            last = spark.read.schema(CLOCK_SCHEMA).parquet(sinks.batch_folder(clocks_path, batch_id - 1)).collect()
            held = spark.read.schema(held_schema).parquet(sinks.batch_folder(held_path, batch_id - 1))
        else:
            last, held = [], spark.createDataFrame([], held_schema)
        clocks = {(r["log"], r["log_partition"]): r["clock_ms"] for r in last}
        before = max((r["closed_ms"] for r in last), default=NEVER)
        known = spark.createDataFrame([(*k, ms) for k, ms in clocks.items()], "log string, log_partition int, clock_ms bigint")
        arrived = df.persist()
        try:
            new = timed(arrived.join(F.broadcast(known), ["log", "log_partition"], "left"))
            for r in new.groupBy("log", "log_partition").agg(F.max(ts_ms).alias("ms")).where("ms is not null").collect():
                at = (r["log"], r["log_partition"])
                clocks[at] = max(clocks.get(at, NEVER), r["ms"])
            now = max(before, min((clocks.get(p, NEVER) for p in awaited | set(clocks)), default=NEVER))
            result, held = close(new, held, before, now)
            sinks.write_batch(held, held_path, batch_id)
            sinks.write_batch(result, out, batch_id)
        finally:
            arrived.unpersist()
        sinks.write_batch(spark.createDataFrame([(*k, ms, now) for k, ms in clocks.items()], CLOCK_SCHEMA), clocks_path, batch_id)

    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
