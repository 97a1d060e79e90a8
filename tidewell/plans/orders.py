"""The order job: decode, quarantine, route, event time, lateness, counts,
revenue, 15-second windows and store enrichment.

Orders arrive as JSON records on an order log keyed by order id. A record is
a valid order when its payload is one JSON object with an integer
``orderId``, a string ``locationId``, a numeric ``finalAmount`` with at most
two decimals, an ``orderType`` of exactly ``GENERAL`` or ``RESTAURANT``, and
an array of line items (``orderLineItems``, or the alias
``orderLineItemList``) whose items have a string ``item``, an integer
``count`` and a numeric ``amount``. The order time (``orderedDateTime`` or
the alias ``localDateTime``) is optional and may be ISO local text or an
array ``[y, m, d, h, mi, s?, nanos?]``. Everything else is set aside with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..operators.fence import fence
from ..operators.joins import asof_join
from ..operators.routing import branch_first_match, encode_json
from ..operators.tables import latest_by_key
from ..operators.windows import on_time, stream_time, tumbling
from ..sources.logs import load_records, read_log
from ..sources.staging import staged

ORDER_TYPES = ("GENERAL", "RESTAURANT")

# Branch names of the routing step, by order type, in routing order.
BRANCHES = (("general_orders", "GENERAL"), ("restaurant_orders", "RESTAURANT"))

# Accepted spellings of an order type parameter (compared trimmed, lower-cased).
ORDER_TYPE_NAMES = {
    "general_orders": "GENERAL", "general": "GENERAL",
    "restaurant_orders": "RESTAURANT", "restaurant": "RESTAURANT",
}

# Order times are local at this fixed offset from UTC.
ORDER_UTC_OFFSET_HOURS = -7.0

WINDOW_MS = 15_000

ITEM_SCHEMA = "array<struct<item:string,count:int,amount:decimal(38,18)>>"
RAW_ITEM_SCHEMA = "array<struct<item:variant,count:variant,amount:variant>>"


def order_type_param(name: str) -> str:
    """Map an order type parameter to its enum value, or raise ValueError."""
    key = (name or "").strip().lower()
    if key not in ORDER_TYPE_NAMES:
        raise ValueError(f"unknown order type {name!r}; use general_orders or restaurant_orders")
    return ORDER_TYPE_NAMES[key]


def _present(v: Column) -> Column:
    return ~J.is_absent_or_null(v)


def _two_decimals(v: Column, amount: Column) -> Column:
    """The type names the scale of the number as sent, without zeros at its
    end; ``amount`` has been cut to 22 decimals already."""
    return ~J.json_type(v).rlike(r",([3-9]|\d\d)\)\z") & (amount == F.round(amount, 2))


def classify_orders(records: DataFrame, with_items: bool = True) -> DataFrame:
    """Every record with ``reason`` (null for a valid order) and the decoded
    order fields (null unless valid). Without ``with_items``, line items are
    checked as well, but only their number ``n_items`` is returned."""
    payload = F.col("payload")
    df = records.withColumn("__v", J.object_variant(payload))
    pv = F.col("__v")
    order_id, location, amount = J.field(pv, "orderId"), J.field(pv, "locationId"), J.field(pv, "finalAmount")
    otype = J.field(pv, "orderType")
    items_main, items_alias = J.field(pv, "orderLineItems"), J.field(pv, "orderLineItemList")
    items_v = F.when(_present(items_main), items_main).otherwise(items_alias)
    date_main, date_alias = J.field(pv, "orderedDateTime"), J.field(pv, "localDateTime")
    date_v = F.when(_present(date_main), date_main).otherwise(date_alias)
    df = df.withColumns({"__items": F.try_variant_get(items_v, "$", RAW_ITEM_SCHEMA), "__date": date_v,
                         "__amount": F.try_variant_get(amount, "$", "decimal(38,22)")})

    items = F.col("__items")
    # An element that is not an object makes the whole array null; one that is
    # null has none of the fields, so the field checks reject it.
    items_ok = items.isNotNull() & F.forall(items, lambda x: (
        J.is_string(x["item"]) & J.is_int32(x["count"])
        & J.is_number(x["amount"]) & F.try_variant_get(x["amount"], "$", "decimal(38,18)").isNotNull()))

    date = F.col("__date")
    date_is_string = J.is_string(date)
    date_is_array = J.is_array(date)
    local = (F.when(date_is_string, T.parse_iso_local(J.as_string(date)))
             .when(date_is_array, T.parse_local_parts(J.as_array(date))))
    date_ok = J.is_absent_or_null(date) | local.isNotNull()

    amount_dec = F.col("__amount")
    amount_ok = (J.is_number(amount) & amount_dec.isNotNull() & _two_decimals(amount, amount_dec)
                 & amount_dec.try_cast("decimal(18,2)").isNotNull())
    fields_ok = (J.is_int32(order_id) & J.is_string(location) & amount_ok
                 & J.is_string(otype) & J.as_string(otype).isin(*ORDER_TYPES) & items_ok & date_ok)

    reason = (F.when(payload.isNull(), F.lit("null_payload"))
              .when(payload == F.lit(""), F.lit("empty_payload"))
              .when(pv.isNull(), F.lit("malformed_json"))
              .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("invalid_field")))
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    decoded_items = F.transform(items, lambda x: F.struct(
        J.as_string(x["item"]).alias("item"),
        J.as_long(x["count"]).cast("int").alias("count"),
        F.try_variant_get(x["amount"], "$", "decimal(38,18)").alias("amount")))
    return fence(df.select(
        "log_partition", "log_offset", "log_ts", "rec_key", "payload", "reason",
        F.when(valid, J.as_long(order_id).cast("int")).alias("order_id"),
        F.when(valid, J.as_string(location)).alias("location_id"),
        F.when(valid, amount_dec.cast("decimal(18,2)")).alias("final_amount"),
        F.when(valid, J.as_string(otype)).alias("order_type"),
        F.when(valid, decoded_items).cast(ITEM_SCHEMA).alias("line_items") if with_items
        else F.when(valid, F.size(items)).alias("n_items"),
        F.when(valid, local).alias("ordered_local"),
    ))


def decoded_orders(classified: DataFrame) -> DataFrame:
    """Valid orders, one row per record."""
    return (classified.where(F.col("reason").isNull()).drop("reason")
            .withColumn("n_items", F.size("line_items")))


def order_rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "rec_key", "payload", "reason")


def with_event_time(orders: DataFrame, utc_offset_hours: float = ORDER_UTC_OFFSET_HOURS,
                    window_ms: int = WINDOW_MS, clock_ms: str | None = None) -> DataFrame:
    """Add event time, fallback flag, stream time, window and lateness.

    The event time is the local order time read at a fixed UTC offset, cut to
    milliseconds; without one, the largest event time so far in the record's
    log partition. The stream time is that largest event time before the
    record; a record is late when its window had ended by then. Rows keep a
    null ``event_ts`` when there is no time at all. ``clock_ms`` names a column
    with the partition's largest event time before these rows.
    """
    direct = F.unix_millis(T.local_to_instant(F.col("ordered_local"), utc_offset_hours))
    df = orders.withColumn("__direct_ms", direct)
    df = stream_time(df, ["log_partition"], "log_offset", "__direct_ms", out="stream_time_ms")
    if clock_ms:
        df = df.withColumn("stream_time_ms", F.greatest("stream_time_ms", clock_ms))
    df = df.withColumn("event_ms", F.coalesce(F.col("__direct_ms"), F.col("stream_time_ms")))
    df = tumbling(df, "event_ms", window_ms)
    return df.select(
        "*",
        F.timestamp_millis(F.col("event_ms")).alias("event_ts"),
        F.col("__direct_ms").isNull().alias("from_fallback"),
        (F.col("event_ms").isNotNull() & ~on_time(F.col("window_end_ms"), F.col("stream_time_ms")))
        .alias("late"),
    ).drop("__direct_ms")


# ---------------------------------------------------------------- loading
#
# Landing copies of a record are identical rows, so their decoded values are
# identical too. The order log, the largest table, is therefore decoded where
# it is read, and copies are removed afterwards on the few decoded columns a
# result needs: the shuffle that removes them carries those columns instead
# of the raw JSON.

IDENTITY = ["log_partition", "log_offset"]

# Columns of a decoded order, without the line items.
ORDER_COLUMNS = IDENTITY + ["log_ts", "rec_key", "order_id", "location_id", "final_amount", "order_type",
                            "n_items", "ordered_local"]


def classified_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed order row, copies included, decoded and classified."""
    return classify_orders(read_log(spark, base_dir, "order_log"))


def once(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record of the given columns (which include the record
    position)."""
    return df.select(*columns).distinct()


def classified_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record once, decoded and classified."""
    return classify_orders(load_records(spark, base_dir, "order_log"))


def valid_orders(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid orders, one row per record, with the requested columns."""
    return once(decoded_orders(classified_rows(spark, base_dir)), columns or ORDER_COLUMNS)


def timed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders that have an event time, with their window and lateness.

    The decoded orders are staged once, as the running clock reads them in
    two branches."""
    decoded = staged(valid_orders(spark, base_dir), "orders")
    return with_event_time(decoded).where(F.col("event_ms").isNotNull())


# ---------------------------------------------------------------- results

def order_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders, one row per valid record."""
    return valid_orders(spark, base_dir, [
        "log_partition", "log_offset", "rec_key", "order_id", "location_id", "final_amount",
        "order_type", "n_items", "ordered_local"])


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of records that are not valid orders, with a reason."""
    rejects = order_rejects_of(classified_rows(spark, base_dir))
    return once(rejects, rejects.columns)


def route_orders(orders: DataFrame) -> DataFrame:
    """Valid orders re-keyed by location and labelled with their branch; the
    first matching branch wins and there is no default branch."""
    routed = branch_first_match(orders, [(name, F.col("order_type") == F.lit(otype)) for name, otype in BRANCHES])
    return (routed.select("log_partition", "log_offset", F.col("location_id").alias("key"), "order_id",
                    "location_id", "final_amount", "order_type", "branch"))


def order_type_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_orders(valid_orders(spark, base_dir, IDENTITY + [
        "order_id", "location_id", "final_amount", "order_type"]))


def revenue_feed_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-type revenue feed rows: location and final amount of each order."""
    return valid_orders(spark, base_dir, IDENTITY + ["location_id", "final_amount", "order_type"])


def revenue_feed_json(feed: DataFrame) -> DataFrame:
    """Encode revenue feed rows as keyed JSON records."""
    return encode_json(feed, {"locationId": "location_id", "finalAmount": "final_amount"},
                       key="location_id", keep=["order_type"])


def order_normalize_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid order as canonical JSON: standard names, ISO local time."""
    orders = valid_orders(spark, base_dir, ORDER_COLUMNS + ["line_items"])
    body = F.struct(
        F.col("order_id").alias("orderId"), F.col("location_id").alias("locationId"),
        F.col("final_amount").alias("finalAmount"), F.col("order_type").alias("orderType"),
        F.col("line_items").alias("orderLineItems"),
        T.iso_local_text(F.col("ordered_local")).alias("orderedDateTime"))
    return orders.select("log_partition", "log_offset", "order_id",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def order_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return timed_orders(spark, base_dir).select(
        "log_partition", "log_offset", "order_id", "location_id", "order_type", "event_ts",
        "from_fallback")


def order_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return (timed_orders(spark, base_dir).where(F.col("late"))
            .select("log_partition", "log_offset", "location_id", "order_type", "event_ts",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"),
                    F.timestamp_millis("stream_time_ms").alias("stream_time")))


def counts_by_store(orders: DataFrame) -> DataFrame:
    return orders.groupBy("location_id", "order_type").agg(F.count(F.lit(1)).alias("order_count"))


def revenue_by_store(orders: DataFrame) -> DataFrame:
    return orders.groupBy("location_id", "order_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("final_amount").cast("decimal(28,2)").alias("revenue"))


def order_counts_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count of valid orders per store and type; late and undated
    orders count too."""
    return counts_by_store(valid_orders(spark, base_dir, IDENTITY + ["location_id", "order_type"]))


def order_revenue_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count and exact revenue per store and type."""
    return revenue_by_store(valid_orders(spark, base_dir, IDENTITY + ["location_id", "order_type",
                                                                       "final_amount"]))


def window_revenue(timed: DataFrame) -> DataFrame:
    """Count, revenue and last order per (store, type, window) over on-time
    orders, open windows included."""
    return (timed.where(~F.col("late"))
            .groupBy("location_id", "order_type", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast("decimal(28,2)").alias("revenue"),
                 F.max(F.struct("log_ts", "log_partition", "log_offset")).alias("last_order")))


def closed_windows(windows: DataFrame, timed: DataFrame) -> DataFrame:
    """Windows that ended at or before the largest event time of all timed
    orders. The maximum is one row, joined to every window."""
    clock = timed.agg(F.max("event_ms").alias("__clock_ms"))
    return (windows.crossJoin(F.broadcast(clock))
            .where(F.col("window_end_ms") <= F.col("__clock_ms")).drop("__clock_ms"))


def order_window_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return (window_revenue(timed_orders(spark, base_dir))
            .select("location_id", "order_type",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"),
                    "order_count", "revenue"))


def order_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed windows only, each once with its final count."""
    timed = timed_orders(spark, base_dir)
    return (closed_windows(window_revenue(timed), timed)
            .select("location_id", "order_type",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis("window_end_ms").alias("window_end"),
                    "order_count"))


# ---------------------------------------------------------------- lookups

def counts_for_type(spark: SparkSession, base_dir: str, order_type: str = "general_orders") -> DataFrame:
    otype = order_type_param(order_type)
    return (order_counts_by_store(spark, base_dir).where(F.col("order_type") == F.lit(otype))
            .select("location_id", "order_count"))


def count_for_store(spark: SparkSession, base_dir: str, order_type: str = "general_orders",
                    location_id: str = "store_0000001") -> DataFrame:
    otype = order_type_param(order_type)
    return (order_counts_by_store(spark, base_dir)
            .where((F.col("order_type") == F.lit(otype)) & (F.col("location_id") == F.lit(location_id)))
            .select("location_id", "order_count"))


def counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_counts_by_store(spark, base_dir).select("location_id", "order_count", "order_type")


def revenue_for_type(spark: SparkSession, base_dir: str, order_type: str = "restaurant_orders") -> DataFrame:
    otype = order_type_param(order_type)
    return order_revenue_by_store(spark, base_dir).where(F.col("order_type") == F.lit(otype))


def revenue_for_store(spark: SparkSession, base_dir: str, order_type: str = "general_orders",
                      location_id: str = "store_0000001") -> DataFrame:
    otype = order_type_param(order_type)
    return order_revenue_by_store(spark, base_dir).where(
        (F.col("order_type") == F.lit(otype)) & (F.col("location_id") == F.lit(location_id)))


def _window_count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_revenue(timed_orders(spark, base_dir)).select(
        "location_id", "order_count", "order_type",
        F.timestamp_millis("window_start_ms").alias("start_window"),
        F.timestamp_millis("window_end_ms").alias("end_window"))


def window_counts_for_type(spark: SparkSession, base_dir: str,
                           order_type: str = "general_orders") -> DataFrame:
    otype = order_type_param(order_type)
    return _window_count_rows(spark, base_dir).where(F.col("order_type") == F.lit(otype))


def window_counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _window_count_rows(spark, base_dir)


def window_counts_in_range(spark: SparkSession, base_dir: str,
                           from_time: str = "2026-03-03T00:00:00",
                           to_time: str = "2026-03-03T12:00:00") -> DataFrame:
    """Window counts whose start lies in ``[from_time, to_time]`` (UTC)."""
    lo = T.parse_iso_local(F.lit(from_time))
    hi = T.parse_iso_local(F.lit(to_time))
    lo_ts, hi_ts = F.timestamp_micros(T.ntz_to_micros(lo)), F.timestamp_micros(T.ntz_to_micros(hi))
    return _window_count_rows(spark, base_dir).where(F.col("start_window").between(lo_ts, hi_ts))


def window_revenue_for_type(spark: SparkSession, base_dir: str,
                            order_type: str = "restaurant_orders") -> DataFrame:
    otype = order_type_param(order_type)
    return (window_revenue(timed_orders(spark, base_dir))
            .where(F.col("order_type") == F.lit(otype))
            .select("location_id", F.col("revenue").alias("total_revenue"), "order_count", "order_type",
                    F.timestamp_millis("window_start_ms").alias("start_window"),
                    F.timestamp_millis("window_end_ms").alias("end_window")))


# ---------------------------------------------------------------- stores

STORE_FIELDS = ["body_location_id", "address_line1", "address_line2", "city", "state", "zip",
                "contact_num"]
ADDRESS_FIELDS = ("addressLine1", "address_line1"), ("addressLine2", "address_line2"), \
    ("city", "city"), ("state", "state"), ("zip", "zip")


def store_versions(records: DataFrame) -> DataFrame:
    """Counting store changelog rows: deletes (null payload) and payloads that
    are one JSON object whose address is an object or null. Other records
    change nothing and are left out. Fields are taken as sent."""
    payload = F.col("payload")
    df = records.where(F.col("rec_key").isNotNull()).withColumn("__v", J.object_variant(payload))
    address = J.field(F.col("__v"), "address")
    counting = payload.isNull() | (F.col("__v").isNotNull()
                                   & (J.is_absent_or_null(address) | J.is_object(address)))
    df = df.where(counting)
    pv = F.col("__v")
    addr = J.field(pv, "address")
    cols = {"deleted": payload.isNull(),
            "location_id": F.col("rec_key"),
            "body_location_id": J.as_string(J.field(pv, "locationId")),
            "contact_num": J.as_string(J.field(pv, "contactNum"))}
    for src, dst in ADDRESS_FIELDS:
        cols[dst] = J.as_string(J.field(addr, src))
    return df.select("log_partition", "log_offset", "log_ts", *[c.alias(n) for n, c in cols.items()])


def snapshot_of(versions: DataFrame) -> DataFrame:
    """Per location the latest counting version by offset, deletes applied."""
    return latest_by_key(versions, ["location_id"], ["log_offset"], STORE_FIELDS + ["log_ts"],
                         deleted="deleted").withColumnRenamed("log_ts", "updated_at")


def store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store table at the end of the changelog, deletes applied."""
    versions = store_versions(load_records(spark, base_dir, "store_log"))
    return snapshot_of(versions).select("location_id", *STORE_FIELDS, "updated_at")


def store_revenue_with_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue per store and type with the store's current record."""
    revenue = order_revenue_by_store(spark, base_dir)
    stores = store_snapshot(spark, base_dir)
    return revenue.join(stores, "location_id", "inner").select(
        "location_id", "order_type", "order_count", "revenue", *STORE_FIELDS[1:])


def enrich_windows(windows: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach to each window the store version current at its last order's
    record time (a store record at the same time counts as earlier)."""
    events = windows.select("*", F.col("last_order.log_ts").alias("__ts"),
                            F.col("last_order.log_partition").alias("__p"),
                            F.col("last_order.log_offset").alias("__o"))
    vers = versions.select(F.col("location_id"), F.col("log_ts").alias("__ts"),
                           F.col("log_partition").alias("__p"), F.col("log_offset").alias("__o"),
                           "deleted", *STORE_FIELDS)
    return asof_join(events, vers, "location_id", STORE_FIELDS, ts_col="__ts",
                     tie_cols=("__p", "__o"), how="inner")


def window_revenue_with_store(spark: SparkSession, base_dir: str) -> DataFrame:
    windows = window_revenue(timed_orders(spark, base_dir))
    versions = store_versions(load_records(spark, base_dir, "store_log"))
    return enrich_windows(windows, versions).select(
        "location_id", "order_type",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "order_count", "revenue", *STORE_FIELDS[1:])


# ---------------------------------------------------------------- taps

TAP_LABELS = ("all", "rejected", "valid", "general_orders", "restaurant_orders",
              "no_event_time", "late")


def intake_tap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per intake stage label, every label present (0 when empty)."""
    classified = once(classified_rows(spark, base_dir), IDENTITY + ["reason", "order_type"])
    timed = with_event_time(staged(valid_orders(spark, base_dir), "orders"))
    intake = classified.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("order_type") == F.lit("GENERAL")).alias("general_orders"),
        F.count_if(F.col("order_type") == F.lit("RESTAURANT")).alias("restaurant_orders"))
    timing = timed.agg(
        F.count_if(F.col("event_ms").isNull()).alias("no_event_time"),
        F.count_if(F.col("late")).alias("late"))
    both = intake.crossJoin(timing)
    stack = ", ".join(f"'{lab}', `{lab}`" for lab in TAP_LABELS)
    return both.select(F.expr(f"stack({len(TAP_LABELS)}, {stack}) as (label, records)")).select(
        "label", F.col("records").cast("long").alias("records"))


# ---------------------------------------------------------------- checking SQL
#
# The same results written independently as DuckDB SQL over the raw log
# tables (views named order_log and store_log): window functions over whole
# log partitions and an ASOF JOIN, where the Spark plans above use bucketed
# running aggregates. Tests compare the two.

ORDER_RECORDS_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM order_log),
obj AS (
  SELECT *, coalesce(json_type(pv) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pj
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pv FROM rec)
),
f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(pj, '$.orderId') END AS t_id,
    CASE WHEN is_obj THEN json_type(pj, '$.locationId') END AS t_loc,
    CASE WHEN is_obj THEN json_type(pj, '$.finalAmount') END AS t_amt,
    CASE WHEN is_obj THEN json_type(pj, '$.orderType') END AS t_type,
    CASE WHEN is_obj THEN
      CASE WHEN coalesce(json_type(pj, '$.orderLineItems'), 'NULL') <> 'NULL'
           THEN json_extract(pj, '$.orderLineItems') ELSE json_extract(pj, '$.orderLineItemList') END
    END AS items_j,
    CASE WHEN is_obj THEN
      CASE WHEN coalesce(json_type(pj, '$.orderedDateTime'), 'NULL') <> 'NULL'
           THEN json_extract(pj, '$.orderedDateTime') ELSE json_extract(pj, '$.localDateTime') END
    END AS date_j
  FROM obj
),
g AS (
  SELECT *,
    CASE WHEN is_obj AND t_amt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(json_extract_string(pj, '$.finalAmount') AS DECIMAL(38, 10)) END AS amt,
    CASE WHEN items_j IS NOT NULL AND json_type(items_j) = 'ARRAY' THEN
      coalesce(list_bool_and([
        json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.item'), '') = 'VARCHAR'
        AND coalesce(json_type(x, '$.count'), '') IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(json_extract_string(x, '$.count') AS BIGINT) BETWEEN -2147483648 AND 2147483647
        AND coalesce(json_type(x, '$.amount'), '') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
        FOR x IN json_extract(items_j, '$[*]')]), true)
    ELSE false END AS items_ok,
    CASE WHEN items_j IS NOT NULL AND json_type(items_j) = 'ARRAY' THEN json_array_length(items_j) END AS n_items_raw,
    CASE WHEN date_j IS NULL OR json_type(date_j) = 'NULL' THEN 'none'
         WHEN json_type(date_j) = 'VARCHAR' THEN 'text'
         WHEN json_type(date_j) = 'ARRAY' THEN 'parts'
         ELSE 'bad' END AS date_kind
  FROM f
),
h AS (
  SELECT *,
    CASE WHEN date_kind = 'text' AND regexp_full_match(json_extract_string(date_j, '$'),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN TRY_CAST(regexp_replace(replace(json_extract_string(date_j, '$'), 'T', ' '), '(\.\d{6})\d+$', '\1')
                       AS TIMESTAMP)
         WHEN date_kind = 'parts' THEN (
           SELECT CASE WHEN len(p) BETWEEN 5 AND 7
                        AND list_bool_and([json_type(e) IN ('UBIGINT', 'BIGINT') FOR e IN p])
                        AND p[1]::BIGINT BETWEEN 1 AND 9999 AND p[2]::BIGINT BETWEEN 1 AND 12
                        AND p[3]::BIGINT BETWEEN 1 AND 31 AND p[4]::BIGINT BETWEEN 0 AND 23
                        AND p[5]::BIGINT BETWEEN 0 AND 59
                        AND coalesce(p[6]::BIGINT, 0) BETWEEN 0 AND 59
                        AND coalesce(p[7]::BIGINT, 0) BETWEEN 0 AND 999999999
                  THEN try(make_timestamp(p[1]::BIGINT, p[2]::BIGINT, p[3]::BIGINT, p[4]::BIGINT, p[5]::BIGINT,
                                          coalesce(p[6]::BIGINT, 0)::DOUBLE)
                           + to_microseconds(coalesce(p[7]::BIGINT, 0) // 1000)) END
           FROM (SELECT json_extract(date_j, '$[*]') AS p))
    END AS local_ts
  FROM g
),
c AS (
  SELECT log_partition, log_offset, log_ts, rec_key, payload, pj,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN payload = '' THEN 'empty_payload'
         WHEN NOT is_obj THEN 'malformed_json'
         WHEN NOT (
           coalesce(t_id, '') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract_string(pj, '$.orderId') AS BIGINT) BETWEEN -2147483648 AND 2147483647
           AND coalesce(t_loc, '') = 'VARCHAR'
           AND amt IS NOT NULL AND amt * 100 = floor(amt * 100) AND abs(amt) < 1e16
           AND coalesce(t_type, '') = 'VARCHAR'
           AND json_extract_string(pj, '$.orderType') IN ('GENERAL', 'RESTAURANT')
           AND items_ok
           AND (date_kind = 'none' OR (date_kind <> 'bad' AND local_ts IS NOT NULL)))
         THEN 'invalid_field' END AS reason,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(pj, '$.orderId') AS INTEGER) END AS order_id_raw,
    is_obj, amt, n_items_raw, local_ts
  FROM h
)
SELECT log_partition, log_offset, log_ts, rec_key, payload, reason,
  CASE WHEN reason IS NULL THEN order_id_raw END AS order_id,
  CASE WHEN reason IS NULL THEN json_extract_string(pj, '$.locationId') END AS location_id,
  CASE WHEN reason IS NULL THEN amt::DECIMAL(18, 2) END AS final_amount,
  CASE WHEN reason IS NULL THEN json_extract_string(pj, '$.orderType') END AS order_type,
  CASE WHEN reason IS NULL THEN n_items_raw::INTEGER END AS n_items,
  CASE WHEN reason IS NULL THEN local_ts END AS ordered_local
FROM c
"""

ORDER_DECODE_SQL = f"""
SELECT log_partition, log_offset, rec_key, order_id, location_id, final_amount, order_type, n_items, ordered_local
FROM ({ORDER_RECORDS_SQL}) WHERE reason IS NULL
"""

ORDER_REJECTS_SQL = f"""
SELECT log_partition, log_offset, rec_key, payload, reason FROM ({ORDER_RECORDS_SQL}) WHERE reason IS NOT NULL
"""

ORDER_COUNTS_BY_STORE_SQL = f"""
SELECT location_id, order_type, count(*) AS order_count
FROM ({ORDER_DECODE_SQL}) GROUP BY location_id, order_type
"""

ORDER_REVENUE_BY_STORE_SQL = f"""
SELECT location_id, order_type, count(*) AS order_count, sum(final_amount)::DECIMAL(28, 2) AS revenue
FROM ({ORDER_DECODE_SQL}) GROUP BY location_id, order_type
"""

# Valid orders with event time (ms), stream time and lateness, one window of 15 s.
ORDER_TIMING_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN ordered_local IS NOT NULL
                 THEN (epoch_us(ordered_local) + 25200000000) // 1000 END AS direct_ms
  FROM ({ORDER_RECORDS_SQL}) WHERE reason IS NULL
),
s AS (
  SELECT *, max(direct_ms) OVER (PARTITION BY log_partition ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
  FROM v
)
SELECT *, coalesce(direct_ms, stream_ms) AS event_ms,
  (coalesce(direct_ms, stream_ms) // 15000) * 15000 AS start_ms,
  (coalesce(direct_ms, stream_ms) // 15000) * 15000 + 15000 AS end_ms,
  stream_ms IS NOT NULL AND (coalesce(direct_ms, stream_ms) // 15000) * 15000 + 15000 <= stream_ms AS late
FROM s WHERE coalesce(direct_ms, stream_ms) IS NOT NULL
"""

ORDER_EVENT_TIME_SQL = f"""
SELECT log_partition, log_offset, order_id, location_id, order_type, make_timestamp(event_ms * 1000) AS event_ts,
  direct_ms IS NULL AS from_fallback
FROM ({ORDER_TIMING_SQL})
"""

ORDER_LATE_RECORDS_SQL = f"""
SELECT log_partition, log_offset, location_id, order_type, make_timestamp(event_ms * 1000) AS event_ts,
  make_timestamp(start_ms * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
  make_timestamp(stream_ms * 1000) AS stream_time
FROM ({ORDER_TIMING_SQL}) WHERE late
"""

ORDER_WINDOW_REVENUE_SQL = f"""
SELECT location_id, order_type, make_timestamp(start_ms * 1000) AS window_start,
  make_timestamp(end_ms * 1000) AS window_end, count(*) AS order_count,
  sum(final_amount)::DECIMAL(28, 2) AS revenue
FROM ({ORDER_TIMING_SQL}) WHERE NOT late GROUP BY ALL
"""

ORDER_WINDOW_COUNTS_SQL = f"""
WITH t AS ({ORDER_TIMING_SQL})
SELECT location_id, order_type, make_timestamp(start_ms * 1000) AS window_start,
  make_timestamp(end_ms * 1000) AS window_end, count(*) AS order_count
FROM t WHERE NOT late AND end_ms <= (SELECT max(event_ms) FROM t) GROUP BY ALL
"""

STORE_VERSIONS_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM store_log WHERE rec_key IS NOT NULL),
o AS (
  SELECT *, coalesce(json_type(pv) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pj
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pv FROM rec)
)
SELECT log_partition, log_offset, log_ts, rec_key AS location_id, payload IS NULL AS deleted,
  json_extract_string(pj, '$.locationId') AS body_location_id,
  json_extract_string(pj, '$.address.addressLine1') AS address_line1,
  json_extract_string(pj, '$.address.addressLine2') AS address_line2,
  json_extract_string(pj, '$.address.city') AS city,
  json_extract_string(pj, '$.address.state') AS state,
  json_extract_string(pj, '$.address.zip') AS zip,
  json_extract_string(pj, '$.contactNum') AS contact_num
FROM o
WHERE payload IS NULL OR (is_obj AND coalesce(json_type(pj, '$.address'), 'NULL') IN ('NULL', 'OBJECT'))
"""

STORE_SNAPSHOT_SQL = f"""
SELECT location_id, body_location_id, address_line1, address_line2, city, state, zip, contact_num,
  log_ts AS updated_at
FROM ({STORE_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY log_offset DESC) = 1 AND NOT deleted
"""

STORE_REVENUE_WITH_ADDRESS_SQL = f"""
SELECT r.location_id, r.order_type, r.order_count, r.revenue, s.address_line1, s.address_line2, s.city, s.state,
  s.zip, s.contact_num
FROM ({ORDER_REVENUE_BY_STORE_SQL}) r JOIN ({STORE_SNAPSHOT_SQL}) s ON r.location_id = s.location_id
"""

WINDOW_REVENUE_WITH_STORE_SQL = f"""
WITH t AS ({ORDER_TIMING_SQL}),
w AS (
  SELECT location_id, order_type, start_ms, end_ms, count(*) AS order_count,
    sum(final_amount)::DECIMAL(28, 2) AS revenue, max(log_ts) AS last_ts
  FROM t WHERE NOT late GROUP BY ALL
),
s AS ({STORE_VERSIONS_SQL})
SELECT w.location_id, w.order_type, make_timestamp(w.start_ms * 1000) AS window_start,
  make_timestamp(w.end_ms * 1000) AS window_end, w.order_count, w.revenue,
  s.address_line1, s.address_line2, s.city, s.state, s.zip, s.contact_num
FROM w ASOF JOIN s ON w.location_id = s.location_id AND w.last_ts >= s.log_ts
WHERE NOT s.deleted
"""

ORDER_TYPE_ROUTING_SQL = f"""
SELECT log_partition, log_offset, location_id AS key, order_id, location_id, final_amount, order_type,
  CASE order_type WHEN 'GENERAL' THEN 'general_orders' WHEN 'RESTAURANT' THEN 'restaurant_orders' END AS branch
FROM ({ORDER_DECODE_SQL})
"""

REVENUE_FEED_BY_TYPE_SQL = f"""
SELECT log_partition, log_offset, location_id, final_amount, order_type FROM ({ORDER_DECODE_SQL})
"""

COUNTS_FOR_TYPE_SQL = f"""
SELECT location_id, order_count FROM ({ORDER_COUNTS_BY_STORE_SQL}) WHERE order_type = 'GENERAL'
"""

COUNT_FOR_STORE_SQL = f"""
SELECT location_id, order_count FROM ({ORDER_COUNTS_BY_STORE_SQL})
WHERE order_type = 'GENERAL' AND location_id = 'store_0000001'
"""

COUNTS_ALL_TYPES_SQL = f"SELECT location_id, order_count, order_type FROM ({ORDER_COUNTS_BY_STORE_SQL})"

REVENUE_FOR_TYPE_SQL = f"SELECT * FROM ({ORDER_REVENUE_BY_STORE_SQL}) WHERE order_type = 'RESTAURANT'"

REVENUE_FOR_STORE_SQL = f"""
SELECT * FROM ({ORDER_REVENUE_BY_STORE_SQL}) WHERE order_type = 'GENERAL' AND location_id = 'store_0000001'
"""

WINDOW_COUNTS_ALL_TYPES_SQL = f"""
SELECT location_id, order_count, order_type, window_start AS start_window, window_end AS end_window
FROM ({ORDER_WINDOW_REVENUE_SQL})
"""

WINDOW_COUNTS_FOR_TYPE_SQL = f"SELECT * FROM ({WINDOW_COUNTS_ALL_TYPES_SQL}) WHERE order_type = 'GENERAL'"

WINDOW_COUNTS_IN_RANGE_SQL = f"""
SELECT * FROM ({WINDOW_COUNTS_ALL_TYPES_SQL})
WHERE start_window BETWEEN TIMESTAMP '2026-03-03 00:00:00' AND TIMESTAMP '2026-03-03 12:00:00'
"""

WINDOW_REVENUE_FOR_TYPE_SQL = f"""
SELECT location_id, revenue AS total_revenue, order_count, order_type, window_start AS start_window,
  window_end AS end_window
FROM ({ORDER_WINDOW_REVENUE_SQL}) WHERE order_type = 'RESTAURANT'
"""

INTAKE_TAP_COUNTS_SQL = f"""
WITH c AS ({ORDER_RECORDS_SQL}), t AS ({ORDER_TIMING_SQL})
SELECT * FROM (VALUES
  ('all', (SELECT count(*) FROM c)),
  ('rejected', (SELECT count(*) FROM c WHERE reason IS NOT NULL)),
  ('valid', (SELECT count(*) FROM c WHERE reason IS NULL)),
  ('general_orders', (SELECT count(*) FROM c WHERE order_type = 'GENERAL')),
  ('restaurant_orders', (SELECT count(*) FROM c WHERE order_type = 'RESTAURANT')),
  ('no_event_time', (SELECT count(*) FROM c WHERE reason IS NULL) - (SELECT count(*) FROM t)),
  ('late', (SELECT count(*) FROM t WHERE late))
) AS v(label, records)
"""
