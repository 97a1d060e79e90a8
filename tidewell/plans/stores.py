"""The store dimension with its history: which record of a store was current when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running import running
from ..sources.logs import load_records
from ..sources.staging import staged
from .orders import STORE_FIELDS, store_versions

BUCKET = 1 << 16


def history_of(versions: DataFrame) -> DataFrame:
    """Each store version with the interval of record time in which it was
    current: from its own time up to the smallest time of any later record.

    Record times may run backwards along the log. A version is then current
    only until the later record's time, or never. The smallest time still to
    come is a running minimum from the end of the log."""
    backwards = versions.withColumn("__back", -F.col("log_offset"))
    backwards = backwards.withColumn("__bucket", F.floor(F.col("__back") / F.lit(BUCKET)))
    ran = running(backwards, ["location_id"], ["__back"], "__bucket", {"valid_to": ("min", F.col("log_ts"))}, inclusive=False)
    current = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("log_ts"))
    return ran.where(~F.col("deleted") & current).select(
        "location_id", *STORE_FIELDS, F.col("log_ts").alias("valid_from"), "valid_to")


def at_time(rows: DataFrame, history: DataFrame, at: str, fields: list[str], how: str = "left") -> DataFrame:
    """Attach the store record that was current at the time ``at`` of a row.
    Intervals of a store never overlap, so no row is doubled."""
    known = history.select(F.col("location_id").alias("__store"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"), *fields)
    joined = rows.join(known, (F.col("location_id") == F.col("__store")) & (F.col("__from") <= F.col(at))
                       & (F.col("__to").isNull() | (F.col("__to") > F.col(at))), how)
    return joined.withColumn("known", F.col("__store").isNotNull()).drop("__store", "__from", "__to")


def store_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history as a table under the session's state folder."""
    return staged(history_of(store_versions(load_records(spark, base_dir, "store_log"))), "store-history")


# Reference SQL for DuckDB over the raw store_log table: which record is
# current is asked for every instant at which a store has a record.
STORE_DIMENSION_HISTORY_SQL = r"""
WITH r AS (
  SELECT rec_key, log_offset, log_ts, payload IS NULL AS deleted, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM (SELECT DISTINCT * FROM store_log) WHERE rec_key IS NOT NULL
),
v AS (
  SELECT * FROM r WHERE deleted OR (json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.address'), 'NULL') IN ('NULL', 'OBJECT'))
),
t AS (SELECT DISTINCT rec_key, log_ts AS t FROM v),
c AS (SELECT t.rec_key, t.t, max(v.log_offset) AS log_offset FROM t JOIN v ON v.rec_key = t.rec_key AND v.log_ts <= t.t GROUP BY ALL),
i AS (
  SELECT rec_key, log_offset, min(t) AS valid_from, max(t) AS last_t FROM c GROUP BY ALL
)
SELECT i.rec_key AS location_id, j->>'$.locationId' AS body_location_id, j->>'$.address.addressLine1' AS address_line1,
  j->>'$.address.addressLine2' AS address_line2, j->>'$.address.city' AS city, j->>'$.address.state' AS state,
  j->>'$.address.zip' AS zip, j->>'$.contactNum' AS contact_num, valid_from,
  (SELECT min(t.t) FROM t WHERE t.rec_key = i.rec_key AND t.t > i.last_t) AS valid_to
FROM i JOIN v USING (rec_key, log_offset) WHERE NOT deleted
"""
