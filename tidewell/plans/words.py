"""The keyed word log, read as a stream and as a table.

Records are keyed by a letter code and carry one word. As a table, the
latest record per key wins (by offset) and a null value deletes the key. As a
stream, records are counted, reduced and windowed by record time, with the
stream time of each log partition deciding lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utf16_length
from ..operators.aggregates import distinct_set, ordered_concat
from ..operators.tables import latest_by_key
from ..operators.windows import hopping, on_time, sliding_counts, stream_time, tumbling
from ..sources.logs import load_records
from .duckdb_text import upper_full

SECOND_MS = 1_000
TUMBLE_MS = 5 * SECOND_MS
HOP_SIZE_MS, HOP_ADVANCE_MS = 5 * SECOND_MS, 3 * SECOND_MS
SLIDE_MS = 5 * SECOND_MS
MIN_WORD_LENGTH = 3


def word_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_records(spark, base_dir, "word_log")


def keyed_words(records: DataFrame) -> DataFrame:
    """Stream records that have both a key and a value."""
    return records.where(F.col("rec_key").isNotNull() & F.col("payload").isNotNull())


def word_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (keyed_words(word_records(spark, base_dir)).groupBy("rec_key")
            .agg(F.count(F.lit(1)).alias("record_count")))


def word_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per value, regrouped by the value; the key does not matter."""
    return (word_records(spark, base_dir).where(F.col("payload").isNotNull())
            .groupBy(F.col("payload").alias("word")).agg(F.count(F.lit(1)).alias("record_count")))


def word_reduce_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per key joined by '-' in offset order; upper-cased once a key has
    two or more (a lone value is passed through unchanged). Upper-casing the
    joined text equals joining the upper-cased words, as '-' has no case."""
    joined = ordered_concat(keyed_words(word_records(spark, base_dir)), "rec_key", "log_offset", "payload")
    return joined.select("rec_key", F.when(F.col("value_count") == 1, F.col("joined"))
                         .otherwise(F.upper(F.col("joined"))).alias("reduced"))


def word_distinct_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = distinct_set(keyed_words(word_records(spark, base_dir)), "rec_key", "payload")
    return sets.select("rec_key", F.col("values").alias("words"),
                       F.col("value_count").cast("int").alias("word_count"),
                       F.col("row_count").alias("record_count"))


def word_table(records: DataFrame) -> DataFrame:
    """The word table: latest value per key by offset, deletes applied."""
    rows = records.where(F.col("rec_key").isNotNull()).withColumn("deleted", F.col("payload").isNull())
    return latest_by_key(rows, ["rec_key"], ["log_offset"], ["payload"]).select(
        "rec_key", F.col("payload").alias("word"))


def word_table_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_table(word_records(spark, base_dir))


def current_words_of(table: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Keep words of at least ``min_length`` UTF-16 units, upper-cased. The
    filter applies to the latest value, so a short update removes the key."""
    return (table.where(utf16_length(F.col("word")) >= F.lit(min_length))
            .select("rec_key", F.upper(F.col("word")).alias("word")))


def current_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_words_of(word_table(word_records(spark, base_dir)))


def timed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed words with record time in milliseconds and the stream time of
    their log partition (largest earlier record time)."""
    words = keyed_words(word_records(spark, base_dir)).withColumn("ts_ms", F.unix_millis("log_ts"))
    return stream_time(words, ["log_partition"], "log_offset", "ts_ms")


def _window_counts(windows: DataFrame) -> DataFrame:
    return (windows.where(on_time(F.col("window_end_ms"), F.col("stream_time_ms")))
            .groupBy("rec_key", "log_partition", "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("record_count")))


def _with_bounds(df: DataFrame) -> DataFrame:
    return df.select("rec_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                     F.timestamp_millis("window_end_ms").alias("window_end"),
                     F.col("record_count").cast("long").alias("record_count"))


def word_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_bounds(_window_counts(tumbling(timed_words(spark, base_dir), "ts_ms", TUMBLE_MS)))


def word_hopping_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_bounds(_window_counts(
        hopping(timed_words(spark, base_dir), "ts_ms", HOP_SIZE_MS, HOP_ADVANCE_MS)))


def word_tumbling_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tumbling counts of windows that have closed in their key's log
    partition, one final row each. The per-partition clock has one row per
    log partition."""
    timed = timed_words(spark, base_dir)
    counts = _window_counts(tumbling(timed, "ts_ms", TUMBLE_MS))
    clocks = timed.groupBy("log_partition").agg(F.max("ts_ms").alias("__clock_ms"))
    return _with_bounds(counts.join(F.broadcast(clocks), "log_partition")
                        .where(F.col("window_end_ms") <= F.col("__clock_ms")))


def word_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-anchored 5 s sliding windows; records more than the window size
    behind their partition's stream time are dropped first."""
    timed = timed_words(spark, base_dir)
    kept = timed.where(F.col("stream_time_ms").isNull()
                       | (F.col("ts_ms") >= F.col("stream_time_ms") - F.lit(SLIDE_MS)))
    return _with_bounds(sliding_counts(kept, "rec_key", "ts_ms", SLIDE_MS))


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw word_log table: window functions over whole log
# partitions and a range self-join for the sliding windows.

WORD_KEYED_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM word_log) WHERE rec_key IS NOT NULL AND payload IS NOT NULL
"""

WORD_KEY_COUNTS_SQL = f"""
SELECT rec_key, count(*) AS record_count FROM ({WORD_KEYED_SQL}) GROUP BY rec_key
"""

WORD_VALUE_COUNTS_SQL = """
SELECT payload AS word, count(*) AS record_count
FROM (SELECT DISTINCT * FROM word_log) WHERE payload IS NOT NULL GROUP BY payload
"""

WORD_REDUCE_CONCAT_SQL = f"""
SELECT rec_key, CASE WHEN count(*) = 1 THEN string_agg(payload, '-' ORDER BY log_offset)
                     ELSE {upper_full("string_agg(payload, '-' ORDER BY log_offset)")} END AS reduced
FROM ({WORD_KEYED_SQL}) GROUP BY rec_key
"""

WORD_DISTINCT_SETS_SQL = f"""
SELECT rec_key, list_sort(list(DISTINCT payload)) AS words, count(DISTINCT payload)::INTEGER AS word_count,
  count(*) AS record_count
FROM ({WORD_KEYED_SQL}) GROUP BY rec_key
"""

WORD_TABLE_LATEST_SQL = """
SELECT rec_key, payload AS word FROM (SELECT DISTINCT * FROM word_log) WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC) = 1 AND payload IS NOT NULL
"""

CURRENT_WORDS_SQL = f"""
SELECT rec_key, {upper_full("word")} AS word FROM ({WORD_TABLE_LATEST_SQL})
WHERE length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 2
"""

WORD_TIMED_SQL = f"""
SELECT *, epoch_ms(log_ts) AS ts_ms,
  max(epoch_ms(log_ts)) OVER (PARTITION BY log_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
FROM ({WORD_KEYED_SQL})
"""

WORD_TUMBLING_COUNTS_SQL = f"""
SELECT rec_key, make_timestamp((ts_ms // 5000) * 5000 * 1000) AS window_start,
  make_timestamp(((ts_ms // 5000) * 5000 + 5000) * 1000) AS window_end, count(*) AS record_count
FROM ({WORD_TIMED_SQL})
WHERE stream_ms IS NULL OR (ts_ms // 5000) * 5000 + 5000 > stream_ms
GROUP BY ALL
"""

WORD_HOPPING_COUNTS_SQL = f"""
WITH w AS (
  SELECT rec_key, ts_ms, stream_ms, unnest([(ts_ms // 3000) * 3000, (ts_ms // 3000) * 3000 - 3000]) AS s
  FROM ({WORD_TIMED_SQL})
)
SELECT rec_key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
  count(*) AS record_count
FROM w WHERE s + 5000 > ts_ms AND (stream_ms IS NULL OR s + 5000 > stream_ms)
GROUP BY ALL
"""

WORD_TUMBLING_FINAL_SQL = f"""
WITH t AS ({WORD_TIMED_SQL}),
c AS (SELECT log_partition, max(ts_ms) AS clock FROM t GROUP BY log_partition)
SELECT rec_key, make_timestamp((ts_ms // 5000) * 5000 * 1000) AS window_start,
  make_timestamp(((ts_ms // 5000) * 5000 + 5000) * 1000) AS window_end, count(*) AS record_count
FROM t JOIN c USING (log_partition)
WHERE (stream_ms IS NULL OR (ts_ms // 5000) * 5000 + 5000 > stream_ms)
  AND (ts_ms // 5000) * 5000 + 5000 <= clock
GROUP BY ALL
"""

WORD_SLIDING_COUNTS_SQL = f"""
WITH k AS (SELECT rec_key, ts_ms FROM ({WORD_TIMED_SQL}) WHERE stream_ms IS NULL OR ts_ms >= stream_ms - 5000),
e AS (SELECT DISTINCT rec_key, unnest([ts_ms, ts_ms + 5001]) AS end_ms FROM k)
SELECT e.rec_key, make_timestamp((e.end_ms - 5000) * 1000) AS window_start, make_timestamp(e.end_ms * 1000) AS window_end,
  count(*) AS record_count
FROM e JOIN k ON e.rec_key = k.rec_key AND k.ts_ms BETWEEN e.end_ms - 5000 AND e.end_ms
GROUP BY ALL
"""
