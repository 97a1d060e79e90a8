"""Word counts over free-text lines.

Lines are lower-cased and cut into tokens on runs of non-word characters
(word characters are ASCII letters, digits and underscore), following the
rules of a Java ``split("\\\\W+")``, including its leading empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from ..operators.running import running
from ..sources.logs import load_records

# Width of the time buckets that split a key's ordered rows across tasks.
TIME_BUCKET_MS = 600_000


def tokens_of(records: DataFrame) -> DataFrame:
    """One row per token occurrence with its position in the line."""
    lines = records.where(F.col("payload").isNotNull())
    return lines.select("log_partition", "log_offset", "log_ts",
                        F.posexplode(word_tokens(F.lower(F.col("payload")))).alias("position", "word"))


def text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens_of(load_records(spark, base_dir, "text_lines"))


def counts_of(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_of(text_tokens(spark, base_dir))


def running_counts(tokens: DataFrame, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Each occurrence with the count of its word so far, in (time, partition,
    offset, position) order; bucketed by time so a frequent word spreads."""
    df = tokens.withColumn("__b", F.floor(F.unix_millis("log_ts") / F.lit(bucket_ms)))
    ran = running(df, ["word"], ["log_ts", "log_partition", "log_offset", "position"], "__b",
                  {"running_count": ("count", F.lit(1))})
    return ran.select("log_partition", "log_offset", F.col("position").cast("int").alias("position"),
                      "word", "running_count")


def word_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_counts(text_tokens(spark, base_dir))


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw text_lines table. Java lower-cases a dotted capital I
# to 'i' plus a combining dot, which the replace reproduces.

TEXT_TOKENS_SQL = r"""
WITH l AS (
  SELECT log_partition, log_offset, log_ts, lower(replace(payload, 'İ', 'i̇')) AS line
  FROM (SELECT DISTINCT * FROM text_lines) WHERE payload IS NOT NULL
),
t AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_matches(line, '^[^A-Za-z0-9_]') AND regexp_matches(line, '[A-Za-z0-9_]')
                 THEN list_concat([''], regexp_extract_all(line, '[A-Za-z0-9_]+'))
                 ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END AS tokens
  FROM l
)
SELECT log_partition, log_offset, log_ts, unnest(tokens) AS word, generate_subscripts(tokens, 1) - 1 AS position
FROM t
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TEXT_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_UPDATES_SQL = f"""
SELECT log_partition, log_offset, position::INTEGER AS position, word,
  row_number() OVER (PARTITION BY word ORDER BY log_ts, log_partition, log_offset, position) AS running_count
FROM ({TEXT_TOKENS_SQL})
"""
