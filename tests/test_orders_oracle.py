"""Order queries against independently written SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_for
from oracle import assert_same_rows
from tidewell.plans import orders as O

CASES = [
    (O.order_decode, O.ORDER_DECODE_SQL),
    (O.order_rejects, O.ORDER_REJECTS_SQL),
    (O.order_counts_by_store, O.ORDER_COUNTS_BY_STORE_SQL),
    (O.order_revenue_by_store, O.ORDER_REVENUE_BY_STORE_SQL),
    (O.order_event_time, O.ORDER_EVENT_TIME_SQL),
    (O.order_late_records, O.ORDER_LATE_RECORDS_SQL),
    (O.order_window_revenue, O.ORDER_WINDOW_REVENUE_SQL),
    (O.order_window_counts, O.ORDER_WINDOW_COUNTS_SQL),
    (O.store_snapshot, O.STORE_SNAPSHOT_SQL),
    (O.store_revenue_with_address, O.STORE_REVENUE_WITH_ADDRESS_SQL),
    (O.window_revenue_with_store, O.WINDOW_REVENUE_WITH_STORE_SQL),
    (O.order_type_routing, O.ORDER_TYPE_ROUTING_SQL),
    (O.revenue_feed_by_type, O.REVENUE_FEED_BY_TYPE_SQL),
    (O.counts_for_type, O.COUNTS_FOR_TYPE_SQL),
    (O.count_for_store, O.COUNT_FOR_STORE_SQL),
    (O.counts_all_types, O.COUNTS_ALL_TYPES_SQL),
    (O.revenue_for_type, O.REVENUE_FOR_TYPE_SQL),
    (O.revenue_for_store, O.REVENUE_FOR_STORE_SQL),
    (O.window_counts_all_types, O.WINDOW_COUNTS_ALL_TYPES_SQL),
    (O.window_counts_for_type, O.WINDOW_COUNTS_FOR_TYPE_SQL),
    (O.window_counts_in_range, O.WINDOW_COUNTS_IN_RANGE_SQL),
    (O.window_revenue_for_type, O.WINDOW_REVENUE_FOR_TYPE_SQL),
    (O.intake_tap_counts, O.INTAKE_TAP_COUNTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_checking_sql(spark, dataset, query, sql):
    path = data_dir(dataset)
    assert_same_rows(query(spark, path), duck_for(path), sql)
