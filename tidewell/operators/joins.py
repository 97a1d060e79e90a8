"""Joins of keyed streams and tables.

- ``asof_join``: each stream row meets the table version current at its place
  in a merged order, not the final table.
- ``lookup_join``: each stream row meets the final table (a snapshot lookup).
- ``interval_join``: full outer join of two streams on key and a time band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running

# Width of the time buckets that split a key's ordered rows across tasks.
TIME_BUCKET_MS = 600_000


def asof_join(events: DataFrame, versions: DataFrame, key: str, value_cols: list[str],
              ts_col: str = "log_ts", tie_cols: tuple[str, ...] = ("log_partition", "log_offset"),
              deleted: str = "deleted", how: str = "inner", bucket_ms: int = TIME_BUCKET_MS,
              matched_col: str = "matched") -> DataFrame:
    """Attach to each event the latest version of its key at or before it.

    Both sides are merged in ``(ts, side, ties...)`` order with versions first
    on equal times. A version is a non-null struct that carries its deleted
    flag, so a delete hides older values. The running "last version" is
    computed per key and time bucket with a carry between buckets, so a hot key
    spreads over as many tasks as it has buckets.

    ``how`` is ``inner`` (events without a live version drop) or ``left``
    (they stay, with null values and ``matched`` false).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    ties = [f"__tie{i}" for i in range(len(tie_cols))]
    version = F.struct(F.col(deleted).alias("deleted"), *[F.col(c) for c in value_cols])
    event = F.struct(*[F.col(c) for c in events.columns])
    version_type = versions.select(version.alias("v")).schema["v"].dataType
    event_type = events.select(event.alias("e")).schema["e"].dataType
    ver = versions.select(
        F.col(key).alias("__key"), F.col(ts_col).alias("__ts"), F.lit(0).alias("__side"),
        *[F.col(c).alias(t) for c, t in zip(tie_cols, ties)],
        version.alias("__version"), F.lit(None).cast(event_type).alias("__event"))
    ev = events.select(
        F.col(key).alias("__key"), F.col(ts_col).alias("__ts"), F.lit(1).alias("__side"),
        *[F.col(c).alias(t) for c, t in zip(tie_cols, ties)],
        F.lit(None).cast(version_type).alias("__version"), event.alias("__event"))
    merged = ver.unionByName(ev).withColumn(
        "__bucket", F.floor(F.unix_millis(F.col("__ts")) / F.lit(bucket_ms)))
    order = ["__ts", "__side"] + ties
    ran = running(merged, ["__key"], order, "__bucket",
                  {"__current": ("last", F.col("__version"))}, inclusive=True)
    out = ran.where(F.col("__side") == 1)
    live = F.col("__current").isNotNull() & ~F.col("__current.deleted")
    out = out.select("__event.*", live.alias(matched_col),
                     *[F.when(live, F.col(f"__current.{c}")).alias(c) for c in value_cols])
    if how == "inner":
        out = out.where(F.col(matched_col))
    return out


def lookup_join(events: DataFrame, table: DataFrame, event_key: str, table_key: str,
                how: str = "inner") -> DataFrame:
    """Join events to a final table on a key computed from the event.

    No broadcast hint is forced: adaptive execution turns the join into a
    broadcast when the measured size of the table side is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and keeps a shuffled
    join beyond it.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    return events.join(table, events[event_key] == table[table_key], how)


def interval_join(left: DataFrame, right: DataFrame, key: str, band_ms: int,
                  left_ts: str = "ts_ms", right_ts: str = "ts_ms",
                  left_id: list[str] | None = None, right_id: list[str] | None = None,
                  how: str = "full_outer") -> DataFrame:
    """Join rows of two streams with equal keys whose times differ by at most
    ``band_ms`` (both ends inclusive).

    Pairs are found by an equi-join on (key, time bucket of width ``band_ms``)
    with the right side copied into the three neighbouring buckets, so a hot
    key is split by time and every pair is found exactly once (in the left
    row's bucket). Unmatched rows are added with anti-joins on row identity.

    Left columns must not clash with right columns except ``key``; ids name
    the columns that identify a row on each side.
    """
    if how not in ("inner", "left_outer", "right_outer", "full_outer"):
        raise ValueError(f"unsupported join type {how!r}")
    lb = left.withColumn("__lb", F.floor(F.col(left_ts) / F.lit(band_ms)))
    rb = (right.withColumn("__rk", F.col(key)).drop(key)
          .withColumn("__rb0", F.floor(F.col(right_ts) / F.lit(band_ms)))
          .withColumn("__lb2", F.explode(F.array(F.col("__rb0") - 1, F.col("__rb0"), F.col("__rb0") + 1))))
    pairs = (lb.join(rb, (lb[key] == rb["__rk"]) & (lb["__lb"] == rb["__lb2"])
                     & (F.abs(lb[left_ts] - rb[right_ts]) <= F.lit(band_ms)), "inner")
             .drop("__lb", "__rb0", "__lb2", "__rk"))
    parts = [pairs]
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    if how in ("left_outer", "full_outer"):
        lid = left_id or left_cols
        only_left = left.join(pairs.select(*lid).distinct(), lid, "left_anti")
        parts.append(only_left.select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                                       for c in right_cols]))
    if how in ("right_outer", "full_outer"):
        rid = right_id or right_cols
        only_right = right.join(pairs.select(*rid).distinct(), rid, "left_anti")
        parts.append(only_right.select(F.col(key), *[F.lit(None).cast(left.schema[c].dataType).alias(c)
                                                     for c in left_cols], *right_cols))
    out = parts[0].select(key, *left_cols, *right_cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(key, *left_cols, *right_cols))
    return out
