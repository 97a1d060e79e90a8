"""The order stream's tables equal the batch results, however the logs are cut
into files, in whatever order they are read, and after a stop."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from logdata import at, write_log
from oracle import assert_same_rows_df
from tidewell.operators import offsets
from tidewell.plans import orders
from tidewell.sources.logs import log_schema
from tidewell.streaming import lookups, order_tables, sinks, tables

CUTS = {
    "by offset": ["log_partition", "log_offset"],
    "at random": ["xxhash64(log_partition, log_offset)"],
}


def deal(spark, dst, table, order, files):
    """Write some of four parts of a log as files; copies of records go to the last."""
    rows = spark.read.schema(log_schema(table)).parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    copy = F.row_number().over(Window.partitionBy("log_partition", "log_offset").orderBy("log_ts"))
    parts = rows.withColumn("copy", copy).withColumn("part", F.ntile(4).over(Window.orderBy(*map(F.expr, order))))
    parts = parts.withColumn("part", F.when(F.col("copy") > 1, 4).otherwise(F.col("part")))
    for i in files:
        parts.where(F.col("part") == i).drop("part", "copy").coalesce(1).write.mode("append").parquet(f"{dst}/{table}.parquet")


@pytest.mark.parametrize("cut", CUTS)
def test_every_output_equals_its_batch_query(spark, monkeypatch, cut):
    monkeypatch.setattr(tables, "BATCHES", 2)
    dst, run = tempfile.mkdtemp(prefix="tidewell-orders-in-"), tempfile.mkdtemp(prefix="tidewell-orders-")
    for log, files in (("order_log", [1, 2]), ("store_log", [4])):
        deal(spark, dst, log, CUTS[cut], files)
    start = lambda files: sinks.run_to_end(order_tables.start_order_tables(
        spark, f"file:{dst}", f"{run}/out", f"{run}/checkpoint", max_files=files))
    start(1)
    for log, files in (("order_log", [3, 4]), ("store_log", [1, 3, 2])):
        deal(spark, dst, log, CUTS[cut], files)
    start(None)
    got = order_tables.OrderTables(spark, f"{run}/out")
    got.finish()
    assert_same_rows_df(got.windows.read(), orders.order_window_revenue(spark, dst))
    assert_same_rows_df(got.with_store.read(), orders.window_revenue_with_store(spark, dst))
    assert_same_rows_df(got.closed.read(), orders.order_window_counts(spark, dst))
    assert_same_rows_df(got.totals.read(), orders.order_revenue_by_store(spark, dst))
    assert_same_rows_df(got.rejects(), orders.order_rejects(spark, dst))
    assert_same_rows_df(got.orders(), orders.order_decode(spark, dst))
    last = max(int(name[9:]) for name in os.listdir(f"{run}/out/seen"))
    seen = spark.read.parquet(f"{run}/out/seen/batch_id={last}")
    assert seen.count() == seen.select("log_partition").distinct().count()  # a log without holes keeps one range


def test_lookups_read_their_own_files(spark):
    base = data_dir("sf0.001")
    for name in ("counts_for_type", "count_for_store", "counts_all_types", "revenue_for_type", "revenue_for_store",
                 "window_counts_for_type", "window_counts_all_types", "window_counts_in_range", "window_revenue_for_type"):
        got = getattr(lookups, name)(spark, base)
        assert_same_rows_df(got, getattr(orders, name)(spark, base))
        if name == "window_counts_in_range":
            filters = got._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
            assert "window_date" in filters and "2026-03-03" in filters


def test_an_order_log_that_changes_is_read_again(spark):
    # Made-up orders.
    folder = tempfile.mkdtemp(prefix="tidewell-orders-in-")
    order = lambda i: (f'{{"orderId": {i}, "locationId": "s", "finalAmount": 2.5, "orderType": "GENERAL", "orderLineItems": []}}')
    write_log(spark, folder, "order_log", [(0, i, at(i), str(i), order(i)) for i in range(3)])
    assert lookups.count_for_store(spark, folder, location_id="s").first().order_count == 3
    write_log(spark, folder, "order_log", [(0, i, at(i), str(i), order(i)) for i in range(5)])
    assert lookups.revenue_for_store(spark, folder, location_id="s").first().revenue == 12.5


def test_totals_do_not_wait_for_windows(spark):
    # Made-up orders, some with line items that are no line items.
    folder = tempfile.mkdtemp(prefix="tidewell-orders-in-")
    item = '{"item": "a", "count": 1, "amount": 2.5}'
    items = ["[]", f"[{item}, {item}]", f"[{item}, null]", f"[{item}, 1]", item, '"[]"', '[{"item": "a"}]', "null"]
    order = lambda i, x: f' {{"orderId": {i}, "locationId": "s", "finalAmount": 2.5, "orderType": "GENERAL", "orderLineItems": {x}}}'
    write_log(spark, folder, "order_log", [(0, i, at(i), str(i), order(i, x)) for i, x in enumerate(items)]
              + [(0, 99, at(99), "99", f"[{order(99, '[]')}]")])
    assert [tuple(r) for r in lookups.counts_all_types(spark, folder).collect()] == [("s", 2, "GENERAL")]
    stored = lookups.tables_for(spark, folder, with_windows=False)
    assert sorted((r.log_offset, r.n_items) for r in stored.orders().collect()) == [(0, 0), (1, 2)]
    assert stored.rejects().count() == 7
    assert not os.path.exists(f"{stored.out}/window_revenue")
    assert_same_rows_df(lookups.window_counts_all_types(spark, folder), orders.window_counts_all_types(spark, folder))


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BUCKET", 16)
    chance, known = random.Random(1), set()
    seen = spark.createDataFrame([], "p int, first long, last long")
    for _ in range(3):
        new = {(chance.randrange(2), chance.randrange(150)) for _ in range(90)}
        rows = spark.createDataFrame(sorted(new), "p int, log_offset long")
        assert {tuple(r) for r in offsets.unseen(rows, seen, ["p"]).collect()} == new - known
        known |= new
        found = sorted(map(tuple, offsets.merged(seen.unionByName(offsets.ranges_of(rows, ["p"])), ["p"]).collect()))
        assert {(p, i) for p, first, last in found for i in range(first, last + 1)} == known
        assert all(a[0] != b[0] or a[2] + 1 < b[1] for a, b in zip(found, found[1:]))
        seen = spark.createDataFrame(found, seen.schema)
