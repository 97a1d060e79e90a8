"""Purchase enrichment with the buyer's profile.

Profiles come from a user changelog (a null value deletes the user);
purchases from a purchase log, both keyed by user handle. The as-of form
gives each purchase the profile as it stood at that point of the merged logs;
the snapshot form looks purchases up in the final user table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import asof_join, lookup_join
from ..operators.tables import latest_by_key
from ..sources.logs import load_records

MERGE_ORDER_TIES = ("log_partition", "log_offset")


def enriched_text(purchase: Column, user_info: Column) -> Column:
    """``Purchase :P`` followed, with no separator, by ``UserInfo : [U]`` or
    ``UserInfo : null``."""
    return F.concat(F.lit("Purchase :"), purchase,
                    F.when(user_info.isNotNull(), F.concat(F.lit("UserInfo : ["), user_info, F.lit("]")))
                    .otherwise(F.lit("UserInfo : null")))


def user_versions(records: DataFrame) -> DataFrame:
    return (records.where(F.col("rec_key").isNotNull())
            .select("log_partition", "log_offset", "log_ts", "rec_key",
                    F.col("payload").alias("user_info"), F.col("payload").isNull().alias("deleted")))


def purchases_of(records: DataFrame) -> DataFrame:
    return (records.where(F.col("rec_key").isNotNull() & F.col("payload").isNotNull())
            .select("log_partition", "log_offset", "log_ts", F.col("rec_key").alias("user_name"),
                    F.col("payload").alias("purchase")))


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (purchases_of(load_records(spark, base_dir, "purchase_log")),
            user_versions(load_records(spark, base_dir, "user_log")))


def enrich_asof(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Left as-of join: every purchase, with the profile current before it in
    (time, side, partition, offset) order, users first on equal times."""
    versions = users.withColumnRenamed("rec_key", "user_name")
    joined = asof_join(purchases, versions, "user_name", ["user_info"], ts_col="log_ts",
                       tie_cols=MERGE_ORDER_TIES, how="left")
    return joined.select("log_partition", "log_offset", "user_name", "purchase", "matched", "user_info",
                         enriched_text(F.col("purchase"), F.col("user_info")).alias("enriched"))


def purchase_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The left-joined feed; its matched rows are the inner-joined feed."""
    return enrich_asof(*_inputs(spark, base_dir))


def purchase_user_asof_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_enrichment(spark, base_dir).where(F.col("matched")).drop("matched")


def user_snapshot(users: DataFrame) -> DataFrame:
    """The final user table: per user the record with the highest (time,
    partition, offset), unless it is a delete."""
    return latest_by_key(users, ["rec_key"], ["log_ts", "log_partition", "log_offset"], ["user_info"])


def _snapshot_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    purchases, users = _inputs(spark, base_dir)
    snap = user_snapshot(users)
    joined = lookup_join(purchases, snap, "user_name", "rec_key", how)
    return joined.select("log_partition", "log_offset", "user_name", "purchase", "user_info",
                         enriched_text(F.col("purchase"), F.col("user_info")).alias("enriched"))


def purchase_snapshot_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return _snapshot_join(spark, base_dir, "inner")


def purchase_snapshot_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return _snapshot_join(spark, base_dir, "left")


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw purchase_log and user_log tables: an ASOF JOIN for the
# as-of form and a ranked snapshot for the lookup form.

_PURCHASES_SQL = """
SELECT log_partition, log_offset, log_ts, rec_key AS user_name, payload AS purchase
FROM (SELECT DISTINCT * FROM purchase_log) WHERE rec_key IS NOT NULL AND payload IS NOT NULL
"""

_USERS_SQL = """
SELECT log_ts, rec_key, payload FROM (SELECT DISTINCT * FROM user_log) WHERE rec_key IS NOT NULL
"""

PURCHASE_ENRICHMENT_SQL = f"""
WITH j AS (
  SELECT p.*, u.rec_key IS NOT NULL AND u.payload IS NOT NULL AS matched,
    CASE WHEN u.rec_key IS NOT NULL THEN u.payload END AS user_info
  FROM ({_PURCHASES_SQL}) p ASOF LEFT JOIN ({_USERS_SQL}) u
    ON p.user_name = u.rec_key AND p.log_ts >= u.log_ts
)
SELECT log_partition, log_offset, user_name, purchase, matched, user_info,
  'Purchase :' || purchase || CASE WHEN user_info IS NULL THEN 'UserInfo : null'
                                   ELSE 'UserInfo : [' || user_info || ']' END AS enriched
FROM j
"""

PURCHASE_USER_ASOF_INNER_SQL = f"""
SELECT log_partition, log_offset, user_name, purchase, user_info, enriched
FROM ({PURCHASE_ENRICHMENT_SQL}) WHERE matched
"""

_USER_SNAPSHOT_SQL = """
SELECT rec_key, payload AS user_info FROM (SELECT DISTINCT * FROM user_log) WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
  AND payload IS NOT NULL
"""

PURCHASE_SNAPSHOT_LEFT_SQL = f"""
SELECT p.log_partition, p.log_offset, p.user_name, p.purchase, s.user_info,
  'Purchase :' || p.purchase || CASE WHEN s.user_info IS NULL THEN 'UserInfo : null'
                                     ELSE 'UserInfo : [' || s.user_info || ']' END AS enriched
FROM ({_PURCHASES_SQL}) p LEFT JOIN ({_USER_SNAPSHOT_SQL}) s ON p.user_name = s.rec_key
"""

PURCHASE_SNAPSHOT_INNER_SQL = f"""
SELECT * FROM ({PURCHASE_SNAPSHOT_LEFT_SQL}) WHERE user_info IS NOT NULL
"""
