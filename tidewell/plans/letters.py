"""Abbreviations and descriptions: two keyed logs joined as tables and as
streams within a time band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import TIME_BUCKET_MS, interval_join
from ..operators.running import running
from ..operators.tables import latest_by_key
from ..operators.windows import DEFAULT_OFFSET_BUCKET
from ..sources.logs import load_records
from ..sources.staging import staged

BAND_MS = 5_000


def table_of(records: DataFrame, value_name: str) -> DataFrame:
    rows = records.where(F.col("rec_key").isNotNull()).withColumn("deleted", F.col("payload").isNull())
    return latest_by_key(rows, ["rec_key"], ["log_offset"], ["payload"]).withColumnRenamed(
        "payload", value_name)


def abbreviation_description_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of the two final tables on key."""
    abbrev = table_of(load_records(spark, base_dir, "abbreviation_log"), "abbreviation")
    desc = table_of(load_records(spark, base_dir, "description_log"), "description")
    return abbrev.join(desc, "rec_key", "inner").select("rec_key", "abbreviation", "description")


def band_join(abbrevs: DataFrame, descs: DataFrame, band_ms: int = BAND_MS) -> DataFrame:
    left = (abbrevs.where(F.col("rec_key").isNotNull() & F.col("payload").isNotNull())
            .select("rec_key", F.col("log_partition").alias("a_partition"),
                    F.col("log_offset").alias("a_offset"), F.col("payload").alias("abbreviation"),
                    F.unix_millis("log_ts").alias("a_ts_ms")))
    right = (descs.where(F.col("rec_key").isNotNull() & F.col("payload").isNotNull())
             .select("rec_key", F.col("log_partition").alias("d_partition"),
                     F.col("log_offset").alias("d_offset"), F.col("payload").alias("description"),
                     F.unix_millis("log_ts").alias("d_ts_ms")))
    joined = interval_join(left, right, "rec_key", band_ms, left_ts="a_ts_ms", right_ts="d_ts_ms",
                           left_id=["a_partition", "a_offset"], right_id=["d_partition", "d_offset"])
    return joined.select("rec_key", "a_partition", "a_offset", "abbreviation", "d_partition", "d_offset",
                         "description")


def abbreviation_description_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of records with equal keys within 5 s of each other."""
    return band_join(load_records(spark, base_dir, "abbreviation_log"),
                     load_records(spark, base_dir, "description_log"))


def joined_changes(abbrevs: DataFrame, descs: DataFrame) -> DataFrame:
    """Every change of the join of two keyed tables, in one merged order.

    A record arrives at the largest record time that its log partition has
    shown up to it. Each record then sets its own side of its key and meets
    what the other side holds at that moment. A row with ``removed`` says that
    the key has left the join."""
    def side(records: DataFrame, source: str, place: int) -> DataFrame:
        rows = records.select(F.lit(source).alias("source"), F.lit(place).alias("__side"), "log_partition", "log_offset",
                              "log_ts", "rec_key", "payload")
        rows = rows.withColumn("__bucket", F.floor(F.col("log_offset") / F.lit(DEFAULT_OFFSET_BUCKET)))
        return running(rows, ["log_partition"], ["log_offset"], "__bucket", {"__arrival": ("max", F.col("log_ts"))})

    merged = side(abbrevs, "abbreviation", 0).unionByName(side(descs, "description", 1)).where(F.col("rec_key").isNotNull())
    merged = merged.withColumn("__bucket", F.floor(F.unix_millis("__arrival") / F.lit(TIME_BUCKET_MS)))
    # A struct is never null, so a delete hides the value before it.
    value, left = F.struct("payload"), F.col("__side") == 0
    ran = running(merged, ["rec_key"], ["__arrival", "__side", "log_partition", "log_offset"], "__bucket",
                  {"__a": ("last", F.when(left, value)), "__d": ("last", F.when(~left, value))}, inclusive=False)
    own, other = (F.when(left, F.col(x)).otherwise(F.col(y))["payload"] for x, y in (("__a", "__d"), ("__d", "__a")))
    removed = F.col("payload").isNull()
    return (ran.where(other.isNotNull() & (~removed | own.isNotNull()))
            .select("source", "log_partition", "log_offset", "rec_key", removed.alias("removed"),
                    F.when(~removed, F.when(left, F.col("payload")).otherwise(other)).alias("abbreviation"),
                    F.when(~removed, F.when(left, other).otherwise(F.col("payload"))).alias("description")))


def abbreviation_description_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes of the joined tables, written as a changelog keyed by ``rec_key``."""
    changes = joined_changes(load_records(spark, base_dir, "abbreviation_log"), load_records(spark, base_dir, "description_log"))
    return staged(changes, "joined-changes")


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw abbreviation_log and description_log tables: ranked
# tables and a full outer join with a band condition.

ABBREVIATION_DESCRIPTION_JOIN_SQL = """
WITH a AS (
  SELECT rec_key, payload FROM (SELECT DISTINCT * FROM abbreviation_log) WHERE rec_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC) = 1 AND payload IS NOT NULL
),
d AS (
  SELECT rec_key, payload FROM (SELECT DISTINCT * FROM description_log) WHERE rec_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC) = 1 AND payload IS NOT NULL
)
SELECT a.rec_key, a.payload AS abbreviation, d.payload AS description FROM a JOIN d USING (rec_key)
"""

ABBREVIATION_DESCRIPTION_INTERVAL_JOIN_SQL = """
WITH a AS (
  SELECT rec_key, log_partition, log_offset, payload, epoch_ms(log_ts) AS t
  FROM (SELECT DISTINCT * FROM abbreviation_log) WHERE rec_key IS NOT NULL AND payload IS NOT NULL
),
d AS (
  SELECT rec_key, log_partition, log_offset, payload, epoch_ms(log_ts) AS t
  FROM (SELECT DISTINCT * FROM description_log) WHERE rec_key IS NOT NULL AND payload IS NOT NULL
)
SELECT coalesce(a.rec_key, d.rec_key) AS rec_key, a.log_partition AS a_partition, a.log_offset AS a_offset,
  a.payload AS abbreviation, d.log_partition AS d_partition, d.log_offset AS d_offset, d.payload AS description
FROM a FULL OUTER JOIN d ON a.rec_key = d.rec_key AND abs(a.t - d.t) <= 5000
"""

# Each record looks up the last record of either side at its own moment.
ABBREVIATION_DESCRIPTION_CHANGES_SQL = """
WITH r AS (
  SELECT 'abbreviation' AS source, 0 AS side, * FROM (SELECT DISTINCT * FROM abbreviation_log)
  UNION ALL SELECT 'description', 1, * FROM (SELECT DISTINCT * FROM description_log)
),
o AS (
  SELECT *, row_number() OVER (ORDER BY arrival, side, log_partition, log_offset) AS n FROM (
    SELECT *, max(log_ts) OVER (PARTITION BY side, log_partition ORDER BY log_offset) AS arrival FROM r)
  WHERE rec_key IS NOT NULL
),
j AS (
  SELECT o.*,
    (SELECT arg_max(struct_pack(v := x.payload), x.n) FROM o x WHERE x.rec_key = o.rec_key AND x.side = o.side AND x.n < o.n).v AS own,
    (SELECT arg_max(struct_pack(v := x.payload), x.n) FROM o x WHERE x.rec_key = o.rec_key AND x.side <> o.side AND x.n < o.n).v AS other
  FROM o
)
SELECT source, log_partition, log_offset, rec_key, payload IS NULL AS removed,
  CASE WHEN payload IS NOT NULL THEN CASE side WHEN 0 THEN payload ELSE other END END AS abbreviation,
  CASE WHEN payload IS NOT NULL THEN CASE side WHEN 1 THEN payload ELSE other END END AS description
FROM j WHERE other IS NOT NULL AND (payload IS NOT NULL OR own IS NOT NULL)
"""
