"""Canonical order JSON decodes back to the same order, and the intake tap
passes rows through unchanged while counting them."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same_rows_df
from tidewell.operators.taps import tap
from tidewell.plans import orders as O
from tidewell.sources.logs import load_records


def test_normalized_json_decodes_to_the_same_orders(spark):
    path = data_dir("odd")
    normal = O.order_normalize_json(spark, path)
    as_records = normal.select("log_partition", "log_offset", F.current_timestamp().alias("log_ts"),
                               F.lit(None).cast("string").alias("rec_key"), F.col("json").alias("payload"))
    redecoded = O.decoded_orders(O.classify_orders(as_records))
    cols = ["log_partition", "log_offset", "order_id", "location_id", "final_amount", "order_type", "n_items",
            "ordered_local"]
    assert_same_rows_df(redecoded.select(*cols), O.order_decode(spark, path).select(*cols))
    items = O.valid_orders(spark, path, O.IDENTITY + ["line_items"])
    re_items = redecoded.select("log_partition", "log_offset", "line_items")
    assert_same_rows_df(re_items, items)
    assert normal.where(F.col("json").contains("orderLineItemList") | F.col("json").contains("localDateTime")
                        ).count() == 0


def test_tap_passes_rows_and_counts(spark):
    records = load_records(spark, data_dir("sf0.01"), "order_log")
    classified = O.classify_orders(records)
    tapped, seen = tap(classified, "intake", {"rejected": F.col("reason").isNotNull()})
    n = tapped.count()
    metrics = seen.get
    assert metrics["rows"] == n == records.count()
    assert metrics["rejected"] == O.order_rejects_of(classified).count()
