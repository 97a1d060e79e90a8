"""The order job as one stream that keeps stored tables current.

Every micro-batch decodes its orders once and feeds all outputs:

- ``order_rejects`` and ``orders``: each record once, bad ones with payload;
- ``order_totals``: count and revenue per store and type, over all time;
- ``window_revenue``: the same per 15-second window, open windows included;
- ``closed_windows``: windows that all log partitions have passed;
- ``windows_with_store``: window revenue with the store at its last order.

A table takes a window's whole count and revenue so far, which replace the row
before. Which records were read before is known as ranges of offsets. An order
is late by the clock of its own log partition, so it does not matter how far
others were read. Should a partition's records arrive out of their order, its
clock was not what it should have been, and the windows are worked out again
from the stored orders. A store record that arrives late revises or removes the
windows it concerns.

Each batch reads the state that the batch before it left and writes its own
under its number, so a batch that is repeated after a stop does the same again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.offsets import merged, ranges_of, unseen
from ..plans import orders
from ..plans.stores import at_time, history_of
from ..session import new_run_folder
from ..sources.files import children, exists
from . import sinks
from .sources import read_log_stream
from .tables import StoredTable

SCOPE = ["log_partition"]
TOTAL_KEYS = ["location_id", "order_type"]
WINDOW_KEYS = [*TOTAL_KEYS, "window_start"]
#: Windows are filed by type and day, so a lookup reads only its own files.
FILED_BY = ["order_type", "window_date"]
ADDRESS = orders.STORE_FIELDS[1:]
ORDER_SCHEMA = ("log_partition int, log_offset bigint, log_ts timestamp, rec_key string, order_id int, location_id string, "
                "final_amount decimal(18,2), n_items int, ordered_local timestamp_ntz, order_type string")
REJECT_SCHEMA = "log_partition int, log_offset bigint, rec_key string, payload string, reason string"
VERSION_SCHEMA = ("log_partition int, log_offset bigint, log_ts timestamp, deleted boolean, location_id string, "
                  + ", ".join(f"{c} string" for c in orders.STORE_FIELDS))
WINDOW_SCHEMA = ("location_id string, window_start timestamp, window_end timestamp, order_count bigint, revenue decimal(28,2), "
                 "last_order struct<log_ts: timestamp, log_partition: int, log_offset: bigint>")
CLOCK_SCHEMA = "log_partition int, clock_ms bigint, top bigint, closed_ms bigint"
NEVER = -(1 << 60)


class OrderTables:
    """The tables under one output folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        filed = ", order_type string, window_date date"
        self.totals = StoredTable(spark, f"{out}/order_totals", "location_id string, order_count bigint, revenue decimal(28,2), "
                                  "order_type string", TOTAL_KEYS, ["order_type"])
        self.windows = StoredTable(spark, f"{out}/window_revenue", WINDOW_SCHEMA + filed, WINDOW_KEYS, FILED_BY)
        self.closed = StoredTable(spark, f"{out}/closed_windows", "location_id string, window_start timestamp, window_end timestamp, "
                                  "order_count bigint" + filed, WINDOW_KEYS, FILED_BY)
        self.with_store = StoredTable(spark, f"{out}/windows_with_store", "location_id string, window_start timestamp, "
                                      "window_end timestamp, order_count bigint, revenue decimal(28,2), "
                                      + ", ".join(f"{c} string" for c in ADDRESS) + filed, WINDOW_KEYS, FILED_BY)

    def log(self, name: str, schema: str, upto: int = 1 << 62) -> DataFrame:
        """The rows appended to one of the outputs up to a batch."""
        if not exists(self.spark, f"{self.out}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{self.out}/{name}")
        return rows.where(F.col("batch_id") <= upto).drop("batch_id")

    def orders(self, upto: int = 1 << 62) -> DataFrame:
        return self.log("orders", ORDER_SCHEMA, upto)

    def rejects(self) -> DataFrame:
        return self.log("order_rejects", REJECT_SCHEMA)

    def store_versions(self, upto: int = 1 << 62) -> DataFrame:
        return self.log("store_versions", VERSION_SCHEMA, upto).distinct()

    def finish(self) -> None:
        """Emit the windows that closed by the clock of the log as a whole.
        To be called when no more input comes; a restarted job goes on from
        where the partitions were."""
        batches = [int(name[9:]) for name in children(self.spark, f"{self.out}/clocks")]
        if not batches:
            return
        last = max(batches)
        clocks = self.spark.read.schema(CLOCK_SCHEMA).parquet(sinks.batch_folder(f"{self.out}/clocks", last))
        clock, closed = clocks.agg(F.max("clock_ms"), F.max("closed_ms")).first()
        if clock is not None:
            end = F.unix_millis("window_end")
            self.closed.write(self.windows.read().where((end > closed) & (end <= clock)).select(
                "location_id", "window_start", "window_end", "order_count", *FILED_BY), last + 1)


def _windows(timed: DataFrame) -> DataFrame:
    """Window revenue of timed orders in the form of the stored table."""
    return orders.window_revenue(timed.where(F.col("event_ms").isNotNull())).select(
        "location_id", F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
        "order_count", "revenue", "last_order", "order_type",
        F.date_add(F.expr("DATE'1970-01-01'"), F.floor(F.col("window_start_ms") / 86_400_000).cast("int")).alias("window_date"))


def _added(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """New counts and revenue on top of the stored ones of the same keys."""
    touched = stored.join(new.select(*keys), keys, "left_semi")
    sums = [F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")]
    if "last_order" in new.columns:
        sums.append(F.max("last_order").alias("last_order"))
    same = [c for c in new.columns if c not in ("order_count", "revenue", "last_order")]
    return new.unionByName(touched).groupBy(*same).agg(*sums)


def _any_of(column: str, values: list) -> str:
    """A condition on a dividing column with the values that a batch holds."""
    return f"{column} in ({', '.join(repr(str(v)) for v in values)})" if values else "false"


class _Batch:
    """What one micro-batch does to the tables."""

    def __init__(self, tables: OrderTables, batch_id: int, with_stores: bool, with_windows: bool):
        self.tables, self.spark, self.id = tables, tables.spark, batch_id
        self.with_stores, self.with_windows = with_stores, with_windows
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def state(self, name: str, schema: str) -> DataFrame:
        """What the batch before left."""
        if not self.id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(sinks.batch_folder(f"{self.tables.out}/{name}", self.id - 1))

    def saved(self, name: str, schema: str) -> DataFrame:
        """What this batch appended to an output."""
        return self.spark.read.schema(schema).parquet(sinks.batch_folder(f"{self.tables.out}/{name}", self.id))

    def save(self, rows: DataFrame, name: str) -> None:
        sinks.write_batch(rows, f"{self.tables.out}/{name}", self.id)

    def run(self, arrived: DataFrame) -> None:
        try:
            self._orders(arrived.where("log = 'order_log'").drop("log"))
            if self.with_stores:
                self.save(orders.store_versions(arrived.where("log = 'store_log'").drop("log")), "store_versions")
                self._attach_stores()
        finally:
            for df in self.kept:
                df.unpersist()

    def _orders(self, records: DataFrame) -> None:
        seen = self.state("seen", "log_partition int, first bigint, last bigint")
        decoded = orders.classify_orders(records, with_items=False).withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).distinct()
        # Nothing was read before the first batch, which often holds a whole log.
        new = self.keep(unseen(decoded, seen, SCOPE) if self.id else decoded)
        self.save(new.where("reason is not null").select("log_partition", "log_offset", "rec_key", "payload", "reason"), "order_rejects")
        valid = new.where("reason is null").select(*(c.split()[0] for c in ORDER_SCHEMA.split(", ")))
        valid.write.mode("overwrite").partitionBy("order_type").parquet(sinks.batch_folder(f"{self.tables.out}/orders", self.id))
        # All that follows reads what was written: small plans, and nothing to decode again after a loss.
        valid = self.saved("orders", ORDER_SCHEMA)
        new = valid.select("log_partition", "log_offset").union(self.saved("order_rejects", REJECT_SCHEMA).select("log_partition", "log_offset"))

        totals = self.tables.totals
        totals.write(_added(totals.read(self.id - 1), orders.revenue_by_store(valid), TOTAL_KEYS), self.id)
        if self.with_windows:
            self._windows(new, valid)
        self.save(merged(seen.unionByName(ranges_of(new, SCOPE)), SCOPE).coalesce(1), "seen")

    def _windows(self, new: DataFrame, valid: DataFrame) -> None:
        # One row for each log partition.
        before = {r["log_partition"]: r for r in self.state("clocks", CLOCK_SCHEMA).collect()}
        spans = {r["log_partition"]: r for r in new.groupBy("log_partition").agg(
            F.min("log_offset").alias("first"), F.max("log_offset").alias("last")).collect()}
        ordered = all(r["first"] > before[p]["top"] for p, r in spans.items() if p in before)
        clocks = self.spark.createDataFrame([(p, r["clock_ms"]) for p, r in before.items()], "log_partition int, clock_ms bigint")
        table, upto = self.tables.windows, self.id - 1
        if ordered:
            timed = self.keep(orders.with_event_time(valid.join(F.broadcast(clocks), "log_partition", "left"), clock_ms="clock_ms"))
            found = self.keep(_windows(timed))
            days = [r[0] for r in found.select("window_date").distinct().collect()]
            self.changed = self.keep(_added(table.read(upto, _any_of("window_date", days)), found, WINDOW_KEYS)
                                     .withColumn("deleted", F.lit(False)))
        else:
            timed = self.keep(orders.with_event_time(self.tables.orders(self.id)))
            now = _windows(timed).withColumn("deleted", F.lit(False))
            gone = table.read(upto).join(now.select(*WINDOW_KEYS), WINDOW_KEYS, "left_anti").withColumn("deleted", F.lit(True))
            same = table.read(upto).withColumn("deleted", F.lit(False)).select(*now.columns)
            self.changed = self.keep(now.unionByName(gone).join(same, now.columns, "left_anti"))
        table.write(self.changed, self.id)

        latest = {r["log_partition"]: r["ms"] for r in timed.groupBy("log_partition").agg(F.max("event_ms").alias("ms")).collect()}
        rows = []
        for p in before.keys() | spans.keys():
            old = before[p] if p in before else {"clock_ms": None, "top": -1}
            clock = max((ms for ms in (old["clock_ms"], latest.get(p)) if ms is not None), default=None)
            rows.append((p, clock, max(old["top"], spans[p]["last"] if p in spans else -1)))
        closed = max((r["closed_ms"] for r in before.values()), default=NEVER)
        passed = max(closed, min((NEVER if ms is None else ms for _, ms, _ in rows), default=NEVER))
        # Windows that the slowest partition has now passed, and corrections of those closed before.
        end = F.unix_millis("window_end")
        due = table.read(self.id).where((end > closed) & (end <= passed)).withColumn("deleted", F.lit(False))
        self.tables.closed.write(due.unionByName(self.changed.where(end <= closed)).select(
            "location_id", "window_start", "window_end", "order_count", "deleted", *FILED_BY), self.id)
        self.save(self.spark.createDataFrame([(*r, passed) for r in rows], CLOCK_SCHEMA).coalesce(1), "clocks")

    def _attach_stores(self) -> None:
        stores = self.saved("store_versions", VERSION_SCHEMA)
        if stores.isEmpty():  # then only the changed windows can look different
            others = self.tables.windows.read(self.id, "false")
        else:
            others = self.tables.windows.read(self.id)
        others = others.join(stores.select("location_id").distinct(), "location_id", "left_semi")
        affected = others.withColumn("deleted", F.lit(False)).unionByName(self.changed).groupBy(*WINDOW_KEYS, "window_end", "window_date").agg(
            *(F.max(c).alias(c) for c in ("order_count", "revenue", "last_order", "deleted"))).withColumn("at", F.col("last_order.log_ts"))
        found = at_time(affected, history_of(self.tables.store_versions(self.id)), "at", ADDRESS)
        self.tables.with_store.write(found.withColumn("deleted", F.col("deleted") | ~F.col("known")).select(
            "location_id", "window_start", "window_end", "order_count", "revenue", *ADDRESS, *FILED_BY, "deleted"), self.id)


def start_order_tables(spark: SparkSession, base_dir: str, out: str, checkpoint: str, max_files: int | None = None,
                       available_now: bool = True, with_stores: bool = True, with_windows: bool = True) -> StreamingQuery:
    """Keep the tables under ``out`` current with the logs in ``base_dir``.
    Stores are attached to windows, so they need ``with_windows``. Both must
    stay as they were when a job is started again."""
    if with_stores and not with_windows:
        raise ValueError("with_stores needs with_windows")
    logs = ["order_log", "store_log"] if with_stores else ["order_log"]
    arrived = reduce(DataFrame.unionByName, (read_log_stream(spark, base_dir, log, max_files_per_trigger=max_files)
                                             .withColumn("log", F.lit(log)) for log in logs))
    tables = OrderTables(spark, out)

    def write(df: DataFrame, batch_id: int) -> None:
        _Batch(tables, batch_id, with_stores, with_windows).run(df)

    w = arrived.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _run(spark: SparkSession, base_dir: str, run: str, with_stores: bool) -> OrderTables:
    sinks.run_to_end(start_order_tables(spark, base_dir, f"{run}/out", f"{run}/checkpoint", with_stores=with_stores))
    tables = OrderTables(spark, f"{run}/out")
    tables.finish()
    return tables


def order_window_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window revenue as the stream leaves it, open windows included."""
    return _run(spark, base_dir, new_run_folder(spark, "window_revenue"), False).windows.read().select(
        "location_id", "order_type", "window_start", "window_end", "order_count", "revenue")


def order_analytics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window revenue with the store at each window's last order, as the stream leaves it."""
    return _run(spark, base_dir, new_run_folder(spark, "order_tables"), True).with_store.read().select(
        "location_id", "order_type", "window_start", "window_end", "order_count", "revenue", *ADDRESS)
