"""Greeting feeds: decode, quarantine, merge, clean and upper-case.

Two topics (an English and a Spanish feed) land in one log with a topic
column. A payload decodes when it is one JSON object whose ``message`` (if
present and not null) is a string and whose ``timeStamp`` (if present and not
null) is ISO local text or an array ``[y, m, d, h, mi, s?, nanos?]``. A null
payload is a record with no value. Everything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..functions.text import code_points
from ..operators.fence import fence
from ..sources.logs import load_records
from ..sources.staging import staged
from .duckdb_text import upper_full

ENGLISH_TOPIC = "greetings"

# The exact message that marks a transient failure upstream.
TRANSIENT_ERROR = "Transient Error"

DEFAULT_MAX_ERRORS = 2


def classify_greetings(records: DataFrame) -> DataFrame:
    """Every record with ``decoded`` (false for rejects), the ``reason`` of a
    reject, ``has_value``, ``message`` and ``time_stamp``."""
    payload = F.col("payload")
    df = records.withColumn("__v", J.object_variant(payload))
    v = F.col("__v")
    msg, ts = J.field(v, "message"), J.field(v, "timeStamp")
    local = (F.when(J.is_string(ts), T.parse_iso_local(J.as_string(ts)))
             .when(J.is_array(ts), T.parse_local_parts(J.as_array(ts))))
    msg_ok = J.is_absent_or_null(msg) | J.is_string(msg)
    ts_ok = J.is_absent_or_null(ts) | local.isNotNull()
    typed = msg_ok & (J.is_absent_or_null(ts) | J.is_string(ts) | J.is_array(ts))
    reason = (F.when(payload.isNull(), F.lit(None)).when(v.isNull(), F.lit("malformed_json"))
              .when(~typed, F.lit("wrong_type")).when(~ts_ok, F.lit("bad_date")))
    return fence(df.select(
        "topic", "log_partition", "log_offset", "log_ts", "rec_key", "payload",
        reason.isNull().alias("decoded"), reason.alias("reason"),
        payload.isNotNull().alias("has_value"),
        F.when(payload.isNotNull(), J.as_string(msg)).alias("message"),
        F.when(payload.isNotNull(), local).alias("time_stamp")))


def greeting_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_records(spark, base_dir, "greeting_log")


def classified_greetings(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_greetings(greeting_records(spark, base_dir))


def greeting_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return (classified_greetings(spark, base_dir).where(F.col("decoded"))
            .select("topic", "log_partition", "log_offset", "rec_key", "has_value", "message", "time_stamp"))


def greeting_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected records with their raw payload and a reason."""
    return classified.where(~F.col("decoded")).select(
        "topic", "log_partition", "log_offset", "rec_key", "payload", "reason")


def greeting_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of all greeting feeds, the partners' included."""
    every = greeting_records(spark, base_dir).unionByName(load_records(spark, base_dir, "greeting_partner_log"))
    return staged(greeting_quarantine(classify_greetings(every)), "greeting-rejects")


def reject_counts(classified: DataFrame, max_errors: int | None = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Rejected records per topic, every topic present, with the budget flag."""
    over = (F.col("rejected") > F.lit(max_errors)) if max_errors is not None else F.lit(False)
    return (classified.groupBy("topic")
            .agg(F.count_if(~F.col("decoded")).cast("long").alias("rejected"))
            .withColumn("over_budget", over))


def greeting_reject_budget(spark: SparkSession, base_dir: str,
                           max_errors: int | None = DEFAULT_MAX_ERRORS) -> DataFrame:
    return reject_counts(classified_greetings(spark, base_dir), max_errors)


class RejectBudgetExceeded(RuntimeError):
    """A feed had more undecodable records than its budget allows."""


def enforce_reject_budget(counts: DataFrame) -> None:
    """Fail with an error naming each feed over budget. ``counts`` has one row
    per topic, so the check reads a handful of rows."""
    over = [r["topic"] for r in counts.where(F.col("over_budget")).select("topic").collect()]
    if over:
        raise RejectBudgetExceeded(f"undecodable records over budget in feed(s): {', '.join(sorted(over))}")


def greeting_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds as one, every record once, key and payload unchanged."""
    return greeting_records(spark, base_dir).select(
        "topic", "log_partition", "log_offset", "rec_key", "payload")


def kept_greetings(classified: DataFrame) -> DataFrame:
    """Decoded records with a key and a message that is not the transient
    failure marker (exact match)."""
    return classified.where(F.col("decoded") & F.col("rec_key").isNotNull() & F.col("has_value")
                            & F.col("message").isNotNull() & (F.col("message") != F.lit(TRANSIENT_ERROR)))


def message_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_greetings(classified_greetings(spark, base_dir)).select(
        "topic", "log_partition", "log_offset", "rec_key",
        F.upper(F.col("message")).alias("message"), "time_stamp")


def cleaned_json(cleaned: DataFrame) -> DataFrame:
    """Output records as JSON with ``message`` and ``timeStamp``."""
    return cleaned.select("topic", "log_partition", "log_offset", F.col("rec_key").alias("key"), F.to_json(
        F.struct(F.col("message"), T.iso_local_text(F.col("time_stamp")).alias("timeStamp")),
        {"ignoreNullFields": "false"}).alias("value"))


def write_cleaned_feed(spark: SparkSession, base_dir: str, out: str, max_errors: int | None = DEFAULT_MAX_ERRORS) -> None:
    """Clean both feeds into keyed JSON records under ``out/feed``, with the
    rejects and their counts beside them. A feed over its budget of rejects
    fails the run before anything is published; its rejects stay to be read."""
    classified = staged(classified_greetings(spark, base_dir), "greetings")
    greeting_quarantine(classified).write.mode("overwrite").parquet(f"{out}/rejects")
    counts = reject_counts(classified, max_errors)
    counts.write.mode("overwrite").parquet(f"{out}/reject_counts")
    enforce_reject_budget(counts)
    cleaned = kept_greetings(classified).withColumn("message", F.upper("message"))
    cleaned_json(cleaned).write.mode("overwrite").partitionBy("topic").parquet(f"{out}/feed")


def message_uppercase(spark: SparkSession, base_dir: str) -> DataFrame:
    """English feed, every record with a value, null keys kept. The topic is
    chosen before decoding, so the filter reaches the scan."""
    english = greeting_records(spark, base_dir).where(F.col("topic") == F.lit(ENGLISH_TOPIC))
    return (classify_greetings(english)
            .where(F.col("decoded") & F.col("has_value"))
            .select("log_partition", "log_offset", "rec_key", F.upper(F.col("message")).alias("message"),
                    "time_stamp"))


def message_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One upper-cased row per code point of each kept message."""
    kept = kept_greetings(classified_greetings(spark, base_dir))
    return kept.select("topic", "log_partition", "log_offset", F.upper(F.col("rec_key")).alias("key_upper"),
                       F.posexplode(code_points(F.col("message"))).alias("position", "__c")).select(
        "topic", "log_partition", "log_offset", F.col("position").cast("int").alias("position"),
        "key_upper", F.upper(F.col("__c")).alias("ch"))


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw greeting_log table.

GREETING_CLASSIFIED_SQL = r"""
WITH r AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pv FROM (SELECT DISTINCT * FROM greeting_log)),
o AS (SELECT *, CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pj FROM r),
f AS (
  SELECT *, coalesce(json_type(pj, '$.message'), 'NULL') AS t_msg, coalesce(json_type(pj, '$.timeStamp'), 'NULL') AS t_ts,
    json_extract(pj, '$.timeStamp') AS ts_j
  FROM o
),
g AS (
  SELECT *,
    CASE WHEN t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(ts_j, '$'),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN TRY_CAST(regexp_replace(replace(json_extract_string(ts_j, '$'), 'T', ' '), '(\.\d{6})\d+$', '\1')
                       AS TIMESTAMP)
         WHEN t_ts = 'ARRAY' THEN (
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
           FROM (SELECT json_extract(ts_j, '$[*]') AS p))
    END AS local_ts
  FROM f
)
SELECT topic, log_partition, log_offset, rec_key, payload,
  payload IS NULL OR (pj IS NOT NULL AND t_msg IN ('NULL', 'VARCHAR')
                      AND (t_ts = 'NULL' OR local_ts IS NOT NULL)) AS decoded,
  payload IS NOT NULL AS has_value,
  CASE WHEN t_msg = 'VARCHAR' THEN json_extract_string(pj, '$.message') END AS message,
  local_ts AS time_stamp,
  CASE WHEN payload IS NULL THEN NULL WHEN pj IS NULL THEN 'malformed_json'
       WHEN t_msg NOT IN ('NULL', 'VARCHAR') OR t_ts NOT IN ('NULL', 'VARCHAR', 'ARRAY') THEN 'wrong_type'
       WHEN t_ts <> 'NULL' AND local_ts IS NULL THEN 'bad_date' END AS reason
FROM g
"""

GREETING_REJECTS_SQL = f"""
SELECT topic, log_partition, log_offset, rec_key, payload, reason
FROM ({GREETING_CLASSIFIED_SQL.replace("FROM greeting_log", "FROM (FROM greeting_log UNION ALL FROM greeting_partner_log)")})
WHERE reason IS NOT NULL
"""

GREETING_DECODE_SQL = f"""
SELECT topic, log_partition, log_offset, rec_key, has_value, message,
  CASE WHEN has_value THEN time_stamp END AS time_stamp
FROM ({GREETING_CLASSIFIED_SQL}) WHERE decoded
"""

GREETING_REJECT_BUDGET_SQL = f"""
SELECT topic, count(*) FILTER (WHERE NOT decoded) AS rejected, count(*) FILTER (WHERE NOT decoded) > 2 AS over_budget
FROM ({GREETING_CLASSIFIED_SQL}) GROUP BY topic
"""

GREETING_FEED_MERGE_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, rec_key, payload FROM greeting_log
"""

_KEPT_SQL = f"""
SELECT * FROM ({GREETING_DECODE_SQL})
WHERE rec_key IS NOT NULL AND has_value AND message IS NOT NULL AND message <> 'Transient Error'
"""

MESSAGE_CLEANUP_SQL = f"""
SELECT topic, log_partition, log_offset, rec_key, {upper_full("message")} AS message, time_stamp
FROM ({_KEPT_SQL})
"""

MESSAGE_UPPERCASE_SQL = f"""
SELECT log_partition, log_offset, rec_key, {upper_full("message")} AS message, time_stamp
FROM ({GREETING_DECODE_SQL}) WHERE has_value AND topic = 'greetings'
"""

MESSAGE_CHARACTERS_SQL = f"""
WITH c AS (
  SELECT topic, log_partition, log_offset, {upper_full("rec_key")} AS key_upper,
    regexp_extract_all(message, '(?s).') AS chars
  FROM ({_KEPT_SQL})
)
SELECT topic, log_partition, log_offset, (generate_subscripts(chars, 1) - 1)::INTEGER AS position, key_upper,
  {upper_full("unnest(chars)")} AS ch
FROM c
"""
