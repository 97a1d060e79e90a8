"""Laws that hold between results, and results that must not depend on how
Spark partitions the work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same_rows_df
from tidewell.plans import balances, colours, orders, text, words


@pytest.fixture(params=["sf0.01", "odd"])
def path(request):
    return data_dir(request.param)


def test_valid_and_rejected_partition_the_records(spark, path):
    taps = {r["label"]: r["records"] for r in orders.intake_tap_counts(spark, path).collect()}
    assert taps["valid"] + taps["rejected"] == taps["all"]
    assert taps["general_orders"] + taps["restaurant_orders"] == taps["valid"]
    assert orders.order_decode(spark, path).count() == taps["valid"]
    assert orders.order_rejects(spark, path).count() == taps["rejected"]


def test_counts_sum_to_valid_orders_and_match_revenue(spark, path):
    counts = orders.order_counts_by_store(spark, path)
    assert counts.agg(F.sum("order_count")).first()[0] == orders.order_decode(spark, path).count()
    revenue = orders.order_revenue_by_store(spark, path).select("location_id", "order_type", "order_count")
    assert_same_rows_df(revenue, counts)


def test_window_counts_and_late_orders_cover_timed_orders(spark, path):
    timed = orders.order_event_time(spark, path).count()
    late = orders.order_late_records(spark, path).count()
    in_windows = orders.order_window_revenue(spark, path).agg(F.sum("order_count")).first()[0] or 0
    assert in_windows + late == timed


def test_colour_counts_sum_to_users(spark, path):
    total = colours.favourite_colour_count(spark, path).agg(F.sum("user_count")).first()[0]
    assert total == colours.colour_choice_table(spark, path).count()


def test_last_running_values_equal_finals(spark, path):
    last = (balances.balance_updates(spark, path).groupBy("account")
            .agg(F.max_by(F.struct("txn_count", "balance", "latest_time"), "log_offset").alias("s"))
            .select("account", "s.*"))
    assert_same_rows_df(last, balances.account_balances(spark, path))
    peaks = (text.word_count_updates(spark, path).groupBy("word")
             .agg(F.max("running_count").alias("count")))
    assert_same_rows_df(peaks, text.word_count(spark, path))


@pytest.mark.parametrize("query", [orders.window_revenue_with_store, colours.favourite_colour_count,
                                   words.word_sliding_counts, balances.balance_updates])
def test_results_do_not_depend_on_partitioning(spark, query):
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = query(spark, path).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = query(spark, path)
        assert_same_rows_df(many, spark.createDataFrame(one, many.schema))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
