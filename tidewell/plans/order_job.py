"""The whole order job as one restartable batch run.

Every step writes its output table under the run folder and marks it done;
a restarted run skips the steps already done and re-reads their tables, so
nothing is counted twice and the outputs equal those of an uninterrupted
run. The decoded orders are written once and every later step reads that
table, which cuts the lineage and keeps the JSON decode to a single pass.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sources.files import exists
from ..sources.logs import load_records
from . import orders as O


def _done(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def _step(spark: SparkSession, out: str, name: str, build: Callable[[], DataFrame],
          partition_by: list[str] | None = None) -> DataFrame:
    """Write a step's table unless an earlier attempt finished it; read it back."""
    path = os.path.join(out, name)
    if not _done(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def run_order_job(spark: SparkSession, base_dir: str, out: str) -> dict[str, DataFrame]:
    """Run (or resume) the order job with outputs under ``out``."""
    classified = _step(spark, out, "classified",
                       lambda: O.classify_orders(load_records(spark, base_dir, "order_log")))
    rejects = _step(spark, out, "order_rejects", lambda: O.order_rejects_of(classified))
    decoded = _step(spark, out, "order_decode", lambda: O.decoded_orders(classified))
    routed = _step(spark, out, "routed_orders", lambda: O.route_orders(decoded), partition_by=["branch"])
    feeds = _step(spark, out, "revenue_feeds", lambda: O.revenue_feed_json(
        decoded.select("location_id", "final_amount", "order_type")).withColumn(
        "feed", F.when(F.col("order_type") == "GENERAL", F.lit("general_orders"))
        .otherwise(F.lit("restaurant_orders"))).drop("order_type"), partition_by=["feed"])
    counts = _step(spark, out, "order_counts_by_store", lambda: O.counts_by_store(decoded))
    revenue = _step(spark, out, "order_revenue_by_store", lambda: O.revenue_by_store(decoded))
    timed = _step(spark, out, "timed_orders", lambda: O.with_event_time(decoded)
                  .where(F.col("event_ms").isNotNull()))
    window_rev = _step(spark, out, "window_revenue", lambda: O.window_revenue(timed))
    window_counts = _step(spark, out, "order_window_counts", lambda: O.closed_windows(window_rev, timed)
                          .select("location_id", "order_type", "window_start_ms", "window_end_ms",
                                  "order_count"))
    versions = _step(spark, out, "store_versions",
                     lambda: O.store_versions(load_records(spark, base_dir, "store_log")))
    enriched = _step(spark, out, "window_revenue_with_store", lambda: O.enrich_windows(window_rev, versions)
                     .select("location_id", "order_type",
                             F.timestamp_millis("window_start_ms").alias("window_start"),
                             F.timestamp_millis("window_end_ms").alias("window_end"),
                             "order_count", "revenue", *O.STORE_FIELDS[1:]))
    return {"classified": classified, "order_rejects": rejects, "order_decode": decoded, "routed_orders": routed,
            "revenue_feeds": feeds, "order_counts_by_store": counts, "order_revenue_by_store": revenue,
            "timed_orders": timed, "order_window_revenue": window_rev, "order_window_counts": window_counts,
            "window_revenue_with_store": enriched}


def order_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the order job in a fresh run folder; return the store-enriched
    window revenue."""
    out = new_run_folder(spark, "order_analytics")
    return run_order_job(spark, base_dir, out)["window_revenue_with_store"]
