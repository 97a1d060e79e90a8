"""Favourite colours from ``user,colour`` lines.

Lines are lower-cased and split at commas; a choice is valid when the colour
is one of the allowed colours. Invalid lines are dropped before the user
table, so a user's earlier choice stands. Users are then counted by their
current colour; a colour that loses all its users stays at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running import running
from ..sources.logs import load_records

# Width of the time buckets that split a key's ordered rows across tasks.
TIME_BUCKET_MS = 600_000

# The colours a user may choose.
ALLOWED_COLOURS = ("red", "green", "blue")

LINE_ORDER = ("log_ts", "log_partition", "log_offset")


def parse_lines(records: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLOURS) -> DataFrame:
    """User and colour of each line that has a comma and is not only commas."""
    line = F.lower(F.col("payload"))
    parts = F.split(line, ",", -1)
    colour = F.when((F.size(parts) > 1) & (F.get(parts, 1) != F.lit("")), F.get(parts, 1))
    return (records.where(F.col("payload").isNotNull() & F.col("payload").contains(",")
                          & ~F.col("payload").rlike(r"^,+\z"))
            .select("log_partition", "log_offset", "log_ts",
                    F.get(parts, 0).alias("user_name"), colour.alias("colour"))
            .withColumn("valid", F.coalesce(F.col("colour").isin(*allowed), F.lit(False))))


def colour_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_lines(load_records(spark, base_dir, "colour_lines"))


def choices_of(parsed: DataFrame) -> DataFrame:
    """Current colour per user: the colour of the last valid line."""
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    return (parsed.where(F.col("valid")).groupBy("user_name")
            .agg(F.max_by("colour", order).alias("colour")))


def colour_choice_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return choices_of(colour_line_parse(spark, base_dir))


def counts_of(parsed: DataFrame) -> DataFrame:
    """Users per colour that was ever a current colour, zeros kept.

    Every valid line makes its colour some user's current colour at that
    moment, so the colours to report are the distinct valid colours.
    """
    valid = parsed.where(F.col("valid"))
    ever = valid.select("colour").distinct()
    current = choices_of(parsed).groupBy("colour").agg(F.count(F.lit(1)).alias("__n"))
    return (ever.join(current, "colour", "left")
            .select("colour", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("user_count")))


def favourite_colour_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_of(colour_line_parse(spark, base_dir))


def colour_count_changelog(parsed: DataFrame, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """The running colour counts as a changelog.

    For every valid line that changes a user's colour: -1 for the old colour
    and +1 for the new, each with the colour's count after the change. The
    previous colour of a user and the running count of a colour are bucketed
    running aggregates, so neither a busy user nor a popular colour sits in
    one task.
    """
    valid = (parsed.where(F.col("valid"))
             .withColumn("__b", F.floor(F.unix_millis(F.col("log_ts")) / F.lit(bucket_ms))))
    with_prev = running(valid, ["user_name"], list(LINE_ORDER), "__b",
                        {"__prev": ("last", F.col("colour"))}, inclusive=False)
    changes = with_prev.where(F.col("__prev").isNull() | (F.col("__prev") != F.col("colour")))
    keep = ["log_ts", "log_partition", "log_offset", "__b"]
    deltas = changes.select(*keep, "colour", F.lit(1).alias("delta"), F.lit(1).alias("__side")).unionByName(
        changes.where(F.col("__prev").isNotNull())
        .select(*keep, F.col("__prev").alias("colour"), F.lit(-1).alias("delta"), F.lit(0).alias("__side")))
    ran = running(deltas, ["colour"], list(LINE_ORDER) + ["__side"], "__b",
                  {"user_count": ("sum", F.col("delta"))})
    return ran.select("log_partition", "log_offset", "colour", "delta",
                      F.col("user_count").cast("long").alias("user_count"))


# ---------------------------------------------------------------- checking SQL
#
# DuckDB over the raw colour_lines table. Java lower-cases a dotted capital I
# to 'i' plus a combining dot, which the replace reproduces.

COLOUR_LINE_PARSE_SQL = r"""
WITH l AS (
  SELECT log_partition, log_offset, log_ts, string_split(lower(replace(payload, 'İ', 'i̇')), ',') AS parts
  FROM (SELECT DISTINCT * FROM colour_lines)
  WHERE payload IS NOT NULL AND contains(payload, ',') AND NOT regexp_full_match(payload, ',+')
)
SELECT log_partition, log_offset, log_ts, parts[1] AS user_name,
  CASE WHEN len(parts) > 1 AND parts[2] <> '' THEN parts[2] END AS colour,
  coalesce(len(parts) > 1 AND parts[2] IN ('red', 'green', 'blue'), false) AS valid
FROM l
"""

COLOUR_CHOICE_TABLE_SQL = f"""
SELECT user_name, colour FROM ({COLOUR_LINE_PARSE_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
"""

FAVOURITE_COLOUR_COUNT_SQL = f"""
SELECT e.colour, count(c.user_name) AS user_count
FROM (SELECT DISTINCT colour FROM ({COLOUR_LINE_PARSE_SQL}) WHERE valid) e
LEFT JOIN ({COLOUR_CHOICE_TABLE_SQL}) c ON c.colour = e.colour
GROUP BY e.colour
"""


def colour_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The colour-count changelog: one row per -1/+1 change with the colour's
    user count after it, in line order."""
    return colour_count_changelog(colour_line_parse(spark, base_dir))


COLOUR_COUNT_UPDATES_SQL = f"""
WITH v AS (
  SELECT *, lag(colour) OVER (PARTITION BY user_name ORDER BY log_ts, log_partition, log_offset) AS prev
  FROM ({COLOUR_LINE_PARSE_SQL}) WHERE valid
),
c AS (SELECT * FROM v WHERE prev IS NULL OR prev <> colour),
d AS (
  SELECT log_ts, log_partition, log_offset, colour, 1 AS delta, 1 AS side FROM c
  UNION ALL
  SELECT log_ts, log_partition, log_offset, prev AS colour, -1 AS delta, 0 AS side FROM c WHERE prev IS NOT NULL
)
SELECT log_partition, log_offset, colour, delta,
  sum(delta) OVER (PARTITION BY colour ORDER BY log_ts, log_partition, log_offset, side
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_count
FROM d
"""
