"""Time windows over keyed records, with per-record lateness.

Times are epoch milliseconds. Windows are aligned to the epoch.

- Tumbling and hopping windows are assigned by arithmetic and ``explode``.
- Lateness: a record's stream time is the largest event time seen before it
  in its clock scope (a log partition); a record is dropped from a window
  whose end is at or before that stream time (no grace period).
- Record-anchored sliding windows: every record at ``t`` defines ``[t-d, t]``
  and, when a later record lies within ``(t, t+d+1]``, ``[t+1, t+d+1]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .running import running

DEFAULT_OFFSET_BUCKET = 1 << 16
# Width of the time buckets that split a key's ordered rows across tasks.
TIME_BUCKET_MS = 600_000


def floor_ms(ms: Column, size_ms: int) -> Column:
    return (ms - F.pmod(ms, F.lit(size_ms))).cast("long")


def stream_time(df: DataFrame, scope: list[str], order_col: str, ts_ms: str,
                out: str = "stream_time_ms", bucket_size: int = DEFAULT_OFFSET_BUCKET,
                counted: Column | None = None) -> DataFrame:
    """Add the largest ``ts_ms`` among earlier rows of the same clock scope.

    ``order_col`` orders rows within the scope (a log offset); ``counted``
    says which rows move the clock (default: all). The first row of a scope
    gets null. The running maximum is bucketed by ``order_col`` so a busy log
    partition runs in many tasks.
    """
    value = F.col(ts_ms) if counted is None else F.when(counted, F.col(ts_ms))
    bucket = "__clock_bucket"
    with_bucket = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_size)))
    ran = running(with_bucket, scope, [order_col], bucket, {out: ("max", value)}, inclusive=False)
    return ran.drop(bucket)


def tumbling(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window."""
    start = floor_ms(F.col(ts_ms), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def hopping(df: DataFrame, ts_ms: str, size_ms: int, advance_ms: int) -> DataFrame:
    """One row per (record, window) for windows ``[s, s+size)`` with ``s`` a
    multiple of ``advance_ms`` that contain the record."""
    n = -(-size_ms // advance_ms)
    last = floor_ms(F.col(ts_ms), advance_ms)
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                                  lambda i: last - i.cast("long") * F.lit(advance_ms)),
                      lambda s: s + F.lit(size_ms) > F.col(ts_ms))
    return (df.withColumn("window_start_ms", F.explode(starts))
              .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def on_time(window_end_ms: Column, stream_time_ms: Column) -> Column:
    """True unless the window had closed before the record arrived."""
    return stream_time_ms.isNull() | (window_end_ms > stream_time_ms)


def window_bounds(df: DataFrame) -> DataFrame:
    """Turn millisecond window bounds into timestamps."""
    return (df.withColumn("window_start", F.timestamp_millis(F.col("window_start_ms")))
              .withColumn("window_end", F.timestamp_millis(F.col("window_end_ms"))))


def sliding_counts(df: DataFrame, key: str, ts_ms: str, size_ms: int,
                   bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Record-anchored sliding window counts per key, both ends inclusive.

    Each record at ``t`` proposes window ends ``t`` and ``t + size + 1``; a
    window with end ``e`` is ``[e - size, e]`` and counts the records inside.
    Windows with equal bounds are one; empty windows are dropped.

    Counting is a range-frame sum over (key, ten-minute bucket). A record also
    lands in the next bucket when it lies within ``size`` of that bucket's
    start, so every candidate end sees all its records in its own bucket and a
    hot key is split by time. Rows only double at most, unlike a 1 ms hop.
    """
    if bucket_ms <= size_ms:
        raise ValueError("bucket_ms must exceed the window size")
    recs = df.select(F.col(key).alias("__k"), F.col(ts_ms).cast("long").alias("__t"))
    home = F.floor(F.col("__t") / F.lit(bucket_ms)).cast("long")
    # Weight-1 rows: records in their own bucket, and again in the next bucket
    # when they lie within ``size`` of its start.
    rec_rows = recs.select("__k", "__t", F.lit(1).alias("__w"), F.explode(
        F.when(F.col("__t") >= (home + 1) * F.lit(bucket_ms) - F.lit(size_ms),
               F.array(home, home + 1)).otherwise(F.array(home))).alias("__b"))
    rec_rows = rec_rows.withColumn("__is_end_home", F.col("__b") == home)
    # Weight-0 rows: candidate right-window ends.
    right_end = F.col("__t") + F.lit(size_ms + 1)
    cand = recs.select("__k", right_end.alias("__t"), F.lit(0).alias("__w"),
                       F.floor(right_end / F.lit(bucket_ms)).cast("long").alias("__b"),
                       F.lit(True).alias("__is_end_home"))
    rows = rec_rows.unionByName(cand)
    w = (Window.partitionBy("__k", "__b").orderBy("__t")
         .rangeBetween(-size_ms, Window.currentRow))
    counted = rows.withColumn("__n", F.sum("__w").over(w)).where(F.col("__is_end_home"))
    ends = counted.groupBy("__k", "__t").agg(F.max("__n").alias("record_count"))
    return (ends.where(F.col("record_count") > 0)
            .select(F.col("__k").alias(key),
                    (F.col("__t") - F.lit(size_ms)).alias("window_start_ms"),
                    F.col("__t").alias("window_end_ms"),
                    F.col("record_count").cast("long").alias("record_count")))
