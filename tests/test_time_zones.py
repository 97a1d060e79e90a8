"""Results are instants and local date-times independent of the session time
zone, including local times that fall in a daylight-saving gap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_for
from oracle import assert_same_rows
from tidewell.functions import time as T
from tidewell.plans import balances, greetings, orders, reports

CASES = [
    (balances.balance_updates, balances.BALANCE_UPDATES_SQL),
    (orders.order_event_time, orders.ORDER_EVENT_TIME_SQL),
    (orders.window_revenue_with_store, orders.WINDOW_REVENUE_WITH_STORE_SQL),
    (orders.order_decode, orders.ORDER_DECODE_SQL),
    (reports.store_daily_sales, reports.STORE_DAILY_SALES_SQL),
    (greetings.message_cleanup, greetings.MESSAGE_CLEANUP_SQL),
]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_instants_in_another_session_zone(pacific, query, sql):
    path = data_dir("sf0.01")
    df = query(pacific, path)
    types = dict(df.dtypes)
    got = df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else
                      (T.ntz_to_micros(F.col(c)).alias(c) if t == "timestamp_ntz" else F.col(c))
                      for c, t in df.dtypes])
    sel = ", ".join(f"epoch_us({c}) AS {c}" if types[c] in ("timestamp", "timestamp_ntz") else c for c in df.columns)
    assert_same_rows(got, duck_for(path), f"SELECT {sel} FROM ({sql})", got.columns)


def test_dst_gap_local_time(pacific):
    df = pacific.createDataFrame([("2026-03-08T02:27:03.750",)], "s string")
    row = df.select(T.ntz_to_micros(T.parse_iso_local(F.col("s"))).alias("us"),
                    T.iso_local_text(T.parse_iso_local(F.col("s"))).alias("text")).first()
    assert row["us"] == 1772936823750000
    assert row["text"] == "2026-03-08T02:27:03.750000"


def test_days_last_23_to_25_hours(pacific):
    days = pacific.sql("select explode(array(date'2026-03-07', date'2026-03-08', date'2026-11-01')) as day")
    start = lambda d: F.unix_micros(T.day_start_in_zone(d, "America/Los_Angeles"))
    hours = days.select("day", ((start(F.date_add("day", 1)) - start(F.col("day"))) / 3_600_000_000).alias("hours"))
    assert [r["hours"] for r in hours.orderBy("day").collect()] == [24, 23, 25]
    first = days.limit(1).select(T.day_in_zone(T.day_start_in_zone(F.lit("2026-03-08").cast("date"), "Asia/Tokyo"), "Asia/Tokyo").alias("d"))
    assert str(first.first()["d"]) == "2026-03-08"
