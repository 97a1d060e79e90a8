"""Reports on orders for the people who run the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as T
from . import orders

BUSINESS_ZONE = "America/Los_Angeles"


def daily_sales(timed: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Orders and revenue per store, type and calendar day of a time zone, with
    the instants between which the day lasts: 23 to 25 hours."""
    day = T.day_in_zone(F.col("event_ts"), zone)
    sums = timed.groupBy("location_id", "order_type", day.alias("sales_date")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("final_amount").cast("decimal(28,2)").alias("revenue"))
    return sums.select("location_id", "order_type", "sales_date", T.day_start_in_zone(F.col("sales_date"), zone).alias("day_start"),
                       T.day_start_in_zone(F.date_add("sales_date", 1), zone).alias("day_end"), "order_count", "revenue")


def store_daily_sales(spark: SparkSession, base_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    return daily_sales(orders.timed_orders(spark, base_dir), zone)


def late_order_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each window with late orders: what it showed, what it missed and
    what it should have been."""
    timed = orders.timed_orders(spark, base_dir)
    late = F.col("late")
    count = lambda which: F.count_if(which).alias
    money = lambda which: F.coalesce(F.sum(F.when(which, F.col("final_amount"))), F.lit(0)).cast("decimal(28,2)").alias
    sums = timed.groupBy("location_id", "order_type", "window_start_ms", "window_end_ms").agg(
        count(~late)("published_count"), money(~late)("published_revenue"), count(late)("late_count"), money(late)("late_revenue"),
        F.count(F.lit(1)).alias("corrected_count"), F.sum("final_amount").cast("decimal(28,2)").alias("corrected_revenue"))
    return sums.where("late_count > 0").select(
        "location_id", "order_type", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"), "published_count", "published_revenue", "late_count",
        "late_revenue", "corrected_count", "corrected_revenue")


def order_repeat_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids that were sent more than once, with the revenue that plain
    repeats add. Records of an id are one version when all they say is equal."""
    content = ["location_id", "final_amount", "order_type", "ordered_local"]
    valid = orders.valid_orders(spark, base_dir, orders.IDENTITY + ["order_id", *content])
    versions = valid.groupBy("order_id", *content).agg(F.count(F.lit(1)).alias("times"))
    money = lambda times: F.sum(F.col("final_amount") * times).cast("decimal(28,2)")
    return versions.groupBy("order_id").agg(
        F.sum("times").alias("record_count"), F.count(F.lit(1)).alias("version_count"), money(F.col("times")).alias("counted_revenue"),
        money(F.col("times") - 1).alias("repeat_revenue")).where("record_count > 1")


# Reference SQL for DuckDB over the raw order_log table.
STORE_DAILY_SALES_SQL = f"""
SELECT location_id, order_type, sales_date, (sales_date::TIMESTAMP AT TIME ZONE '{BUSINESS_ZONE}') AS day_start,
  ((sales_date + 1)::TIMESTAMP AT TIME ZONE '{BUSINESS_ZONE}') AS day_end, count(*) AS order_count, sum(final_amount)::DECIMAL(28,2) AS revenue
FROM (SELECT *, (make_timestamptz(event_ms * 1000) AT TIME ZONE '{BUSINESS_ZONE}')::DATE AS sales_date FROM ({orders.ORDER_TIMING_SQL}))
GROUP BY ALL
"""

LATE_ORDER_CORRECTIONS_SQL = f"""
WITH late AS (
  SELECT l.location_id, l.order_type, l.window_start, l.window_end, count(*) AS n, sum(final_amount) AS money
  FROM ({orders.ORDER_LATE_RECORDS_SQL}) l JOIN ({orders.ORDER_DECODE_SQL}) USING (log_partition, log_offset) GROUP BY ALL
)
SELECT late.location_id, late.order_type, late.window_start, late.window_end, coalesce(w.order_count, 0) AS published_count,
  coalesce(w.revenue, 0)::DECIMAL(28,2) AS published_revenue, n AS late_count, money::DECIMAL(28,2) AS late_revenue,
  coalesce(w.order_count, 0) + n AS corrected_count, (coalesce(w.revenue, 0) + money)::DECIMAL(28,2) AS corrected_revenue
FROM late LEFT JOIN ({orders.ORDER_WINDOW_REVENUE_SQL}) w USING (location_id, order_type, window_start)
"""

ORDER_REPEAT_AUDIT_SQL = f"""
WITH d AS (SELECT * FROM ({orders.ORDER_DECODE_SQL})),
v AS (SELECT DISTINCT order_id, location_id, final_amount, order_type, ordered_local FROM d)
SELECT order_id, n AS record_count, k AS version_count, total::DECIMAL(28,2) AS counted_revenue, (total - once)::DECIMAL(28,2) AS repeat_revenue
FROM (SELECT order_id, count(*) AS n, sum(final_amount) AS total FROM d GROUP BY 1)
JOIN (SELECT order_id, count(*) AS k, sum(final_amount) AS once FROM v GROUP BY 1) USING (order_id) WHERE n > 1
"""
