"""Checks of the landed logs themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.offsets import BUCKET, merged, ranges_of
from ..operators.running import running
from ..sources.logs import MULTI_TOPIC_LOGS, read_log

LOGS = ("order_log", "store_log", "greeting_log", "greeting_partner_log", "txn_log", "colour_lines", "text_lines", "word_log",
        "user_log", "purchase_log", "abbreviation_log", "description_log", "relay_log")
SCOPE = ["topic", "log_partition"]


def offset_gaps(records: DataFrame) -> DataFrame:
    """Unbroken runs of missing offsets between landed ones. The landed offsets
    are first joined to ranges, so a gap costs one row however long it is."""
    landed = merged(ranges_of(records, SCOPE), SCOPE).withColumn("__bucket", F.floor(F.col("first") / F.lit(BUCKET)))
    before = running(landed, SCOPE, ["first"], "__bucket", {"__last": ("max", F.col("last"))}, inclusive=False)
    return before.where("__last is not null").select(
        *SCOPE, (F.col("__last") + 1).alias("gap_start"), (F.col("first") - 1).alias("gap_end"),
        (F.col("first") - F.col("__last") - 1).alias("missing_count"))


def log_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The missing offsets of all landed logs. A log without a topic column is
    a topic of its own."""
    def positions(log: str) -> DataFrame:
        topic = F.col("topic") if log in MULTI_TOPIC_LOGS else F.lit(log)
        return read_log(spark, base_dir, log).select(topic.alias("topic"), "log_partition", "log_offset")

    return offset_gaps(reduce(DataFrame.union, map(positions, LOGS)))


# Reference SQL for DuckDB over the raw tables: each landed offset and the next one.
LOG_OFFSET_GAPS_SQL = f"""
WITH r AS ({" UNION ".join(f"SELECT {'topic' if log in MULTI_TOPIC_LOGS else repr(log)} AS topic, log_partition, log_offset FROM {log}" for log in LOGS)}),
n AS (SELECT *, lead(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS next FROM r)
SELECT topic, log_partition, log_offset + 1 AS gap_start, next - 1 AS gap_end, next - log_offset - 1 AS missing_count
FROM n WHERE next > log_offset + 1
"""
