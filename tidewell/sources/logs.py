"""Landed message logs: read with a declared schema and drop landing copies.

A landed log has one row per record as a consumer wrote it. Landing is
at-least-once, so a record may appear twice as identical rows; its identity is
its position (log partition and offset, plus topic for multi-topic logs).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

LOG_FIELDS = [
    StructField("log_partition", IntegerType(), False),
    StructField("log_offset", LongType(), False),
    StructField("log_ts", TimestampType(), False),
    StructField("rec_key", StringType(), True),
    StructField("payload", StringType(), True),
]

LOG_SCHEMA = StructType(LOG_FIELDS)
TOPIC_LOG_SCHEMA = StructType([StructField("topic", StringType(), False)] + LOG_FIELDS)

# Tables whose records carry a topic column as part of their identity.
MULTI_TOPIC_LOGS = {"greeting_log", "greeting_partner_log", "relay_log"}


def log_schema(table: str) -> StructType:
    return TOPIC_LOG_SCHEMA if table in MULTI_TOPIC_LOGS else LOG_SCHEMA


def identity_columns(table: str) -> list[str]:
    cols = ["log_partition", "log_offset"]
    return (["topic"] + cols) if table in MULTI_TOPIC_LOGS else cols


def log_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{table}.{fmt}")


def read_log(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed log with its declared schema (no inference)."""
    return spark.read.schema(log_schema(table)).format(fmt).load(log_path(base_dir, table, fmt))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record position.

    Landing copies are identical rows (same position, same content), so a
    plain ``distinct`` removes them: a hash aggregate with a map-side partial
    step, where de-duplicating on the position columns alone would need a
    sort-based aggregate to carry the string payload.
    """
    return df.distinct()


def load_records(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a log and keep each record once."""
    return distinct_records(read_log(spark, base_dir, table, fmt))


def with_millis(df: DataFrame, ts_col: str = "log_ts", out: str = "ts_ms") -> DataFrame:
    """Record time as epoch milliseconds (record times are whole milliseconds)."""
    return df.withColumn(out, F.unix_millis(F.col(ts_col)))


def from_kafka(df: DataFrame) -> DataFrame:
    """Map rows of Spark's ``kafka`` source (batch or stream) onto the log
    schema: partition, offset, record time, key and value as text."""
    return df.select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_ts"), F.col("key").cast("string").alias("rec_key"),
        F.col("value").cast("string").alias("payload"))


def read_kafka_log(spark: SparkSession, servers: str, topic: str, streaming: bool = False,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Read a topic with Spark's ``kafka`` source as a log table. Needs the
    Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return from_kafka(raw)

