"""Lookups of order counts and revenue in the stored tables.

Each lookup takes an ``OrderTables`` that a running job keeps current, and
reads only the files of the order type and the days it asks for. ``tables_for``
gives the tables for a folder of logs: the first lookup of a session brings
them up to date, later ones read them as they are until the log changes. Lookups
of all-time totals do not wait for windows to be worked out.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as T
from ..plans.orders import order_type_param
from ..session import state_root
from ..sources.files import state_of
from ..sources.logs import log_path
from . import sinks
from .order_tables import OrderTables, start_order_tables

_current: dict[tuple[str, bool], OrderTables] = {}


def tables_for(spark: SparkSession, base_dir: str, with_windows: bool = True) -> OrderTables:
    """The current tables; without ``with_windows`` those of windows may be missing."""
    state = f"{spark.sparkContext.applicationId} {state_of(spark, log_path(base_dir, 'order_log'))}"
    if not with_windows and (state, True) in _current:
        return _current[state, True]
    if (state, with_windows) not in _current:
        name = f"order-{'tables' if with_windows else 'totals'}-{hashlib.sha256(state.encode()).hexdigest()[:16]}"
        run = os.path.join(state_root(spark), name)
        sinks.run_to_end(start_order_tables(spark, base_dir, f"{run}/out", f"{run}/checkpoint", with_stores=False, with_windows=with_windows))
        _current[state, with_windows] = OrderTables(spark, f"{run}/out")
    return _current[state, with_windows]


def _of_type(order_type: str) -> str:
    return f"order_type = '{order_type_param(order_type)}'"


# ------------------------------------------------------------ all-time totals

def totals_of_type(tables: OrderTables, order_type: str) -> DataFrame:
    """Count and revenue of each store for one order type."""
    return tables.totals.read(where=_of_type(order_type)).select("location_id", "order_type", "order_count", "revenue")


def counts_for_type(spark: SparkSession, base_dir: str, order_type: str = "general_orders") -> DataFrame:
    return totals_of_type(tables_for(spark, base_dir, with_windows=False), order_type).select("location_id", "order_count")


def count_for_store(spark: SparkSession, base_dir: str, order_type: str = "general_orders",
                    location_id: str = "store_0000001") -> DataFrame:
    return counts_for_type(spark, base_dir, order_type).where(F.col("location_id") == F.lit(location_id))


def counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables_for(spark, base_dir, with_windows=False).totals.read().select("location_id", "order_count", "order_type")


def revenue_for_type(spark: SparkSession, base_dir: str, order_type: str = "restaurant_orders") -> DataFrame:
    return totals_of_type(tables_for(spark, base_dir, with_windows=False), order_type)


def revenue_for_store(spark: SparkSession, base_dir: str, order_type: str = "general_orders",
                      location_id: str = "store_0000001") -> DataFrame:
    return revenue_for_type(spark, base_dir, order_type).where(F.col("location_id") == F.lit(location_id))


# ------------------------------------------------------------ windows

def _windows(tables: OrderTables, where: str = "true") -> DataFrame:
    return tables.windows.read(where=where).withColumnsRenamed({"window_start": "start_window", "window_end": "end_window"})


def _counts(windows: DataFrame) -> DataFrame:
    return windows.select("location_id", "order_count", "order_type", "start_window", "end_window")


def window_counts_for_type(spark: SparkSession, base_dir: str, order_type: str = "general_orders") -> DataFrame:
    return _counts(_windows(tables_for(spark, base_dir), _of_type(order_type)))


def window_counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts(_windows(tables_for(spark, base_dir)))


def window_counts_in_range(spark: SparkSession, base_dir: str, from_time: str = "2026-03-03T00:00:00",
                           to_time: str = "2026-03-03T12:00:00") -> DataFrame:
    """Windows that start in ``[from_time, to_time]`` (UTC)."""
    start, end = (F.timestamp_micros(T.ntz_to_micros(T.parse_iso_local(F.lit(t)))) for t in (from_time, to_time))
    days = f"window_date between DATE'{from_time[:10]}' and DATE'{to_time[:10]}'"
    return _counts(_windows(tables_for(spark, base_dir), days)).where(F.col("start_window").between(start, end))


def window_revenue_for_type(spark: SparkSession, base_dir: str, order_type: str = "restaurant_orders") -> DataFrame:
    return _windows(tables_for(spark, base_dir), _of_type(order_type)).select(
        "location_id", F.col("revenue").alias("total_revenue"), "order_count", "order_type", "start_window", "end_window")
