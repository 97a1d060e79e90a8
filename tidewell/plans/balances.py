"""Account balances from a log of JSON transactions.

Transactions carry ``name``, ``amount`` and ``time`` with no declared schema;
fields are read by name. A transaction is usable when it has a key, an
integer amount and an ISO instant in UTC. Each usable transaction moves its
account's balance: count, 64-bit sum and latest time (never before the epoch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..operators.fence import fence
from ..operators.running import running
from ..sources.logs import load_records

DEFAULT_OFFSET_BUCKET = 1 << 16


def decode_transactions(records: DataFrame) -> DataFrame:
    """One row per record whose payload is one JSON object, with the fields
    read by name and a ``valid`` flag."""
    payload = F.col("payload")
    df = records.withColumn("__v", J.object_variant(payload))
    v = F.col("__v")
    amount, time = J.field(v, "amount"), J.field(v, "time")
    out = df.select(
        "log_partition", "log_offset", "log_ts", "rec_key", v.isNotNull().alias("__object"),
        J.as_string(J.field(v, "name")).alias("name"),
        F.when(J.is_integer(amount), J.as_long(amount)).alias("amount"),
        T.truncate_to_millis(F.when(J.is_string(time), T.parse_iso_instant_z(J.as_string(time))))
        .alias("txn_time"))
    out = out.withColumn("valid", F.col("rec_key").isNotNull() & F.col("amount").isNotNull()
                         & F.col("txn_time").isNotNull())
    return fence(out).where(F.col("__object")).drop("__object")


def usable_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_transactions(load_records(spark, base_dir, "txn_log")).where(F.col("valid"))


def _not_before_epoch(ts):
    return F.greatest(ts, F.timestamp_millis(F.lit(0)))


def txn_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_transactions(load_records(spark, base_dir, "txn_log")).select(
        "log_partition", "log_offset", "rec_key", "name", "amount", "txn_time", "valid")


def running_balances(txns: DataFrame, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """The balance after each transaction of an account, in offset order."""
    df = txns.withColumn("__b", F.floor(F.col("log_offset") / F.lit(bucket_size)))
    ran = running(df, ["rec_key"], ["log_offset"], "__b", {
        "txn_count": ("count", F.lit(1)),
        "balance": ("sum", F.col("amount")),
        "__latest": ("max", F.col("txn_time")),
    })
    return ran.select(
        F.col("rec_key").alias("account"), "log_partition", "log_offset",
        F.col("txn_count").cast("long").alias("txn_count"),
        F.col("balance").cast("long").alias("balance"),
        _not_before_epoch(F.col("__latest")).alias("latest_time"))


def balance_json(df: DataFrame) -> DataFrame:
    return df.withColumn("balance_json", F.to_json(F.struct(
        F.col("txn_count").alias("Count"), F.col("balance").alias("Balance"),
        T.instant_text_millis(F.col("latest_time")).alias("Date"))))


def balance_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One balance record per usable transaction, as JSON too."""
    return balance_json(running_balances(usable_transactions(spark, base_dir)))


def final_balances(txns: DataFrame) -> DataFrame:
    return txns.groupBy(F.col("rec_key").alias("account")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("long").alias("balance"),
        _not_before_epoch(F.max("txn_time")).alias("latest_time"))


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final balance per account."""
    return final_balances(usable_transactions(spark, base_dir))


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw txn_log table, with plain window functions per account.

TXN_FIELDS_SQL = r"""
WITH r AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pv FROM (SELECT DISTINCT * FROM txn_log)),
o AS (SELECT *, CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pj FROM r),
f AS (
  SELECT log_partition, log_offset, rec_key,
    json_extract_string(pj, '$.name') AS name,
    CASE WHEN json_type(pj, '$.amount') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(pj, '$.amount') AS BIGINT) END AS amount,
    CASE WHEN json_type(pj, '$.time') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(pj, '$.time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         THEN make_timestamp(epoch_us(TRY_CAST(regexp_replace(regexp_replace(
                json_extract_string(pj, '$.time'), 'Z$', ''), '(\.\d{6})\d+$', '\1') AS TIMESTAMP)) // 1000 * 1000) END
      AS txn_time
  FROM o WHERE pj IS NOT NULL
)
SELECT *, rec_key IS NOT NULL AND amount IS NOT NULL AND txn_time IS NOT NULL AS valid FROM f
"""

ACCOUNT_BALANCES_SQL = f"""
SELECT rec_key AS account, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
  greatest(max(txn_time), TIMESTAMP '1970-01-01 00:00:00') AS latest_time
FROM ({TXN_FIELDS_SQL}) WHERE valid GROUP BY rec_key
"""

BALANCE_UPDATES_SQL = f"""
WITH r AS (
  SELECT rec_key AS account, log_partition, log_offset,
    count(*) OVER w AS txn_count, (sum(amount) OVER w)::BIGINT AS balance,
    greatest(max(txn_time) OVER w, TIMESTAMP '1970-01-01 00:00:00') AS latest_time
  FROM ({TXN_FIELDS_SQL}) WHERE valid
  WINDOW w AS (PARTITION BY rec_key ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, '{{"Count":' || txn_count || ',"Balance":' || balance || ',"Date":"'
  || strftime(latest_time, '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN epoch_ms(latest_time) % 1000 = 0 THEN '' ELSE '.' || lpad((epoch_ms(latest_time) % 1000)::VARCHAR, 3, '0') END
  || 'Z"}}' AS balance_json
FROM r
"""
