"""Streaming forms of the pipelines.

Each job has a ``start_*`` function that takes the input folder, an output
folder and a checkpoint folder and returns the running query, so it can be
stopped and restarted on the same checkpoint; and a function of
``(spark, base_dir)`` that runs the job over everything available in a fresh
folder under the session's state root and returns the result table read
back from its output.

Copies of a record are dropped with streaming de-duplication on the record
position. Without a watermark that state keeps every position seen; it lives
in the RocksDB state store and is checkpointed with the query.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import time as T
from ..functions.text import utf16_length
from ..plans import balances, colours, greetings, letters, orders, text, words
from ..operators.joins import interval_join
from ..operators.tables import latest_by_key
from ..operators.windows import sliding_counts, window_bounds
from ..session import new_run_folder
from ..sources.logs import identity_columns
from . import clocks, sinks, stateful
from .sources import read_log_stream


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_folder(spark, name)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def _records(spark: SparkSession, base_dir: str, table: str, max_files: int | None) -> DataFrame:
    """The log as a stream, each record once. Every record position stays in
    the de-duplication state, which is exact whenever a copy arrives; a
    record-time watermark would bound it but drop records that arrive behind
    other partitions."""
    stream = read_log_stream(spark, base_dir, table, max_files_per_trigger=max_files)
    return stream.dropDuplicates(identity_columns(table))


def _awaited(spark: SparkSession, base_dir: str, table: str, partitions: list[int] | None) -> set[tuple[str, int]]:
    if partitions is None:
        return clocks.partitions_of(spark, base_dir, table)
    return {(table, p) for p in partitions}


# ------------------------------------------------------------ order counts

COUNT_SCHEMA = "location_id string, order_type string, order_count bigint"


def start_order_counts(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Counts per store and type, each batch's changed counts written under
    its batch id; undecodable records go to a quarantine folder."""
    classified = orders.classify_orders(_records(spark, base_dir, "order_log", max_files))
    counts = (orders.decoded_orders(classified).groupBy("location_id", "order_type")
              .agg(F.count(F.lit(1)).alias("order_count")))
    q_counts = sinks.start_changelog(counts, os.path.join(out, "counts"),
                                     os.path.join(checkpoint, "counts"), available_now=available_now)
    rejects = orders.order_rejects_of(classified)
    w = (rejects.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", os.path.join(checkpoint, "rejects"))
         .option("path", os.path.join(out, "rejects")))
    if available_now:
        w = w.trigger(availableNow=True)
    return [q_counts, w.start()]


def read_order_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count per key of the materialized count table."""
    return sinks.read_latest(spark, os.path.join(out, "counts"), ["location_id", "order_type"],
                             ["order_count"], schema=COUNT_SCHEMA)


def order_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "order_counts")
    for q in start_order_counts(spark, base_dir, out, ckpt):
        sinks.run_to_end(q)
    return read_order_counts(spark, out)


def order_count_state_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The named, queryable count table kept by the streaming count job."""
    return order_counts_stream(spark, base_dir)


# ------------------------------------------------------------ window counts

WINDOW_COUNT_SCHEMA = ("location_id string, order_type string, window_start timestamp, window_end timestamp, "
                       "order_count bigint")
OPEN_COUNT_SCHEMA = "location_id string, order_type string, window_start_ms bigint, window_end_ms bigint, order_count bigint"


def _close_order_windows(timed: DataFrame, held: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
    keys = ["location_id", "order_type", "window_start_ms", "window_end_ms"]
    fresh = timed.where(F.col("event_ms").isNotNull() & ~F.col("late") & (F.col("window_end_ms") > before))
    counts = (fresh.groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count")).unionByName(held)
              .groupBy(*keys).agg(F.sum("order_count").alias("order_count")))
    closed = window_bounds(counts.where(F.col("window_end_ms") <= now))
    return (closed.select("location_id", "order_type", "window_start", "window_end", "order_count"),
            counts.where(F.col("window_end_ms") > now))


def start_order_window_counts(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                              max_files: int | None = None, available_now: bool = True,
                              partitions: list[int] | None = None) -> StreamingQuery:
    """15 s window counts per store and type, each window emitted once when
    all log partitions have passed its end. Late orders and orders without a
    time of their own are treated as in ``orders.with_event_time``.
    ``partitions`` names the log's partitions, by default those landed now."""
    valid = orders.decoded_orders(orders.classify_orders(_records(spark, base_dir, "order_log", max_files)))
    rows = valid.select("log_partition", "log_offset", "location_id", "order_type", "ordered_local",
                        F.lit("order_log").alias("log"))
    return clocks.start_closing(rows, _awaited(spark, base_dir, "order_log", partitions),
                                lambda new: orders.with_event_time(new, clock_ms="clock_ms"), "event_ms",
                                _close_order_windows, OPEN_COUNT_SCHEMA, out, checkpoint, available_now)


def read_order_window_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, WINDOW_COUNT_SCHEMA).drop("batch_id")


def order_window_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "order_window_counts")
    sinks.run_to_end(start_order_window_counts(spark, base_dir, out, ckpt))
    return read_order_window_counts(spark, out)


# ------------------------------------------------------------ balances

BALANCE_SCHEMA = "account string, txn_count bigint, balance bigint, latest_time timestamp"


def start_balances(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                   max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    txns = balances.decode_transactions(_records(spark, base_dir, "txn_log", max_files)).where(F.col("valid"))
    return sinks.start_changelog(balances.final_balances(txns), out, checkpoint, available_now=available_now)


def read_balances(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest(spark, out, ["account"], ["txn_count", "balance", "latest_time"],
                             schema=BALANCE_SCHEMA)


def balance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "balances")
    sinks.run_to_end(start_balances(spark, base_dir, out, ckpt))
    return read_balances(spark, out)


# ------------------------------------------------------------ word counts

WORD_COUNT_SCHEMA = "word string, count bigint"


def start_word_counts(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    tokens = text.tokens_of(_records(spark, base_dir, "text_lines", max_files))
    return sinks.start_changelog(text.counts_of(tokens), out, checkpoint, available_now=available_now)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest(spark, out, ["word"], ["count"], schema=WORD_COUNT_SCHEMA)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "word_counts")
    sinks.run_to_end(start_word_counts(spark, base_dir, out, ckpt))
    return read_word_counts(spark, out)


# ------------------------------------------------------------ colour counts

DELTA_SCHEMA = "colour string, delta int"
CHOICE_STATE_SCHEMA = "colour string, ts long, part int, off long"


def start_colour_counts(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = read_log_stream(spark, base_dir, "colour_lines", max_files_per_trigger=max_files)
    parsed = colours.parse_lines(lines).where(F.col("valid")).select(
        "user_name", "colour", F.unix_micros("log_ts").alias("ts"),
        F.col("log_partition").alias("part"), F.col("log_offset").alias("off"))
    deltas = parsed.groupBy("user_name").applyInPandasWithState(
        stateful.colour_deltas, DELTA_SCHEMA, CHOICE_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    counts = deltas.groupBy("colour").agg(F.sum("delta").cast("long").alias("user_count"))
    return sinks.start_changelog(counts, out, checkpoint, available_now=available_now)


def read_colour_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest(spark, out, ["colour"], ["user_count"], schema="colour string, user_count bigint")


def colour_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "colour_counts")
    sinks.run_to_end(start_colour_counts(spark, base_dir, out, ckpt))
    return read_colour_counts(spark, out)


# ------------------------------------------------------------ upsert tables

def _latest_in_batch(key: str, order: str, value_cols: list[str]):
    def write_batch(out: str):
        def write(df: DataFrame, batch_id: int) -> None:
            latest = (df.groupBy(key).agg(F.max_by(F.struct(order, "deleted", *value_cols), F.col(order))
                                          .alias("__v")).select(key, "__v.*"))
            sinks.write_batch(latest, out, batch_id)
        return write
    return write_batch


STORE_ROW_SCHEMA = ("location_id string, log_offset bigint, deleted boolean, body_location_id string, "
                    "address_line1 string, address_line2 string, city string, state string, zip string, "
                    "contact_num string, updated_at timestamp")


def start_store_upsert(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert store versions: every batch writes its latest version per store
    (deletes included); a read keeps the version with the highest offset, so
    a version never overwrites a later one and a copy changes nothing."""
    versions = orders.store_versions(read_log_stream(spark, base_dir, "store_log",
                                                     max_files_per_trigger=max_files))
    versions = versions.withColumnRenamed("log_ts", "updated_at")
    fields = orders.STORE_FIELDS + ["updated_at"]
    w = (versions.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_latest_in_batch("location_id", "log_offset", fields)(out)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_store_table(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest(spark, out, ["location_id"], orders.STORE_FIELDS + ["updated_at"],
                             order_cols=["log_offset"], deleted="deleted", schema=STORE_ROW_SCHEMA)


def store_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "store_table")
    sinks.run_to_end(start_store_upsert(spark, base_dir, out, ckpt))
    return read_store_table(spark, out)


WORD_ROW_SCHEMA = "rec_key string, log_offset bigint, deleted boolean, word string"


def start_current_words(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The filtered, upper-cased word table: a delete or a word that fails the
    length filter removes the key."""
    rows = (read_log_stream(spark, base_dir, "word_log", max_files_per_trigger=max_files)
            .where(F.col("rec_key").isNotNull())
            .select("rec_key", "log_offset",
                    (F.col("payload").isNull() | (utf16_length(F.col("payload")) < words.MIN_WORD_LENGTH))
                    .alias("deleted"),
                    F.upper(F.col("payload")).alias("word")))
    w = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_latest_in_batch("rec_key", "log_offset", ["word"])(out)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_current_words(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest(spark, out, ["rec_key"], ["word"], order_cols=["log_offset"],
                             deleted="deleted", schema=WORD_ROW_SCHEMA)


def current_words_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "current_words")
    sinks.run_to_end(start_current_words(spark, base_dir, out, ckpt))
    return read_current_words(spark, out)


# ------------------------------------------------------------ greetings

CLEANED_SCHEMA = ("topic string, log_partition int, log_offset bigint, rec_key string, message string, "
                  "time_stamp timestamp_ntz")


def _cleanup_batch(out: str, max_errors: int | None):
    rejects_path = os.path.join(out, "rejects")
    cleaned_path = os.path.join(out, "cleaned")

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        counts = df.groupBy("topic").agg(F.count_if(~F.col("decoded")).cast("long").alias("rejected"))
        sinks.write_batch(counts, rejects_path, batch_id)
        cleaned = greetings.kept_greetings(df).select(
            "topic", "log_partition", "log_offset", "rec_key", F.upper(F.col("message")).alias("message"),
            "time_stamp")
        if max_errors is not None:
            totals = (spark.read.schema("topic string, rejected bigint, batch_id bigint").parquet(rejects_path)
                      .where(F.col("batch_id") <= F.lit(batch_id))
                      .groupBy("topic").agg(F.sum("rejected").alias("rejected"))
                      .withColumn("over_budget", F.col("rejected") > F.lit(max_errors)))
            greetings.enforce_reject_budget(totals)
        sinks.write_batch(cleaned, cleaned_path, batch_id)
    return write


def start_message_cleanup(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                          max_errors: int | None = None, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Clean both greeting feeds; the reject counts per feed are kept by batch
    id, so the budget spans batches and restarts. A feed over budget fails the
    query before that batch's rows are written."""
    classified = greetings.classify_greetings(_records(spark, base_dir, "greeting_log", max_files))
    w = (classified.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_cleanup_batch(out, max_errors)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_cleaned(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, os.path.join(out, "cleaned"), CLEANED_SCHEMA).drop("batch_id")


def message_cleanup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "message_cleanup")
    sinks.run_to_end(start_message_cleanup(spark, base_dir, out, ckpt, max_errors=None))
    return read_cleaned(spark, out)


# ------------------------------------------------------------ enrichment

ENRICH_SCHEMA = ("log_partition int, log_offset bigint, user_name string, purchase string, matched boolean, "
                 "user_info string, enriched string")
ENRICH_REVISION_SCHEMA = ENRICH_SCHEMA + ", revision int"
PROFILE_STATE_SCHEMA = "versions string, purchases string"


def start_purchase_enrichment(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                              max_files: int | None = None, available_now: bool = True,
                              retention: str | None = None) -> StreamingQuery:
    """As-of enrichment of purchases from both logs as streams. Output rows
    carry a revision; ``read_enrichment`` keeps the latest per purchase.
    ``retention`` (for example "1 hour") bounds the state with a watermark on
    record time; without it every purchase stays in state."""
    def side(table: str, tag: int) -> DataFrame:
        rows = read_log_stream(spark, base_dir, table, max_files_per_trigger=max_files)
        rows = rows.where(F.col("rec_key").isNotNull())
        if tag == 1:
            rows = rows.where(F.col("payload").isNotNull())
        rows = rows.select(F.lit(tag).alias("side"), "rec_key", "log_ts", F.unix_micros("log_ts").alias("ts"),
                           F.col("log_partition").alias("part"), F.col("log_offset").alias("off"), "payload")
        return rows.withWatermark("log_ts", retention) if retention else rows
    merged = side("user_log", 0).unionByName(side("purchase_log", 1))
    retention_ms = _interval_ms(spark, retention) if retention else None
    enriched = merged.groupBy("rec_key").applyInPandasWithState(
        stateful.enrich_purchases(retention_ms), ENRICH_REVISION_SCHEMA, PROFILE_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    w = (enriched.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", out))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _interval_ms(spark: SparkSession, text: str) -> int:
    row = spark.sql(f"SELECT unix_millis(TIMESTAMP'1970-01-01 00:00:00 UTC' + INTERVAL {text}) AS ms").first()
    return int(row["ms"])


def read_enrichment(spark: SparkSession, out: str) -> DataFrame:
    """The latest revision of every enriched purchase."""
    cols = [c.strip().split(" ")[0] for c in ENRICH_SCHEMA.split(",")]
    rows = spark.read.schema(ENRICH_REVISION_SCHEMA).parquet(out).withColumn("deleted", F.lit(False))
    return latest_by_key(rows, ["log_partition", "log_offset"], ["revision"],
                         [c for c in cols if c not in ("log_partition", "log_offset")]).select(*cols)


def purchase_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "purchase_enrichment")
    sinks.run_to_end(start_purchase_enrichment(spark, base_dir, out, ckpt))
    return read_enrichment(spark, out)


# ------------------------------------------------------------ interval join

INTERVAL_SCHEMA = ("rec_key string, a_partition int, a_offset bigint, abbreviation string, "
                   "d_partition int, d_offset bigint, description string")


OPEN_SIDE_SCHEMA = ("log string, rec_key string, log_partition int, log_offset bigint, payload string, "
                    "ts_ms bigint, fresh boolean")


def _close_bands(lateness_ms: int):
    """Pairs are emitted with the batch that brings their second record,
    unmatched records once no partner can come on time."""
    def close(timed: DataFrame, held: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        band, settled, settles = letters.BAND_MS, before - lateness_ms, now - lateness_ms
        in_time = F.col("stream_time_ms").isNull() | (F.col("ts_ms") >= F.col("stream_time_ms") - lateness_ms)
        fresh = timed.where(in_time & (F.col("ts_ms") >= settled)).withColumn("fresh", F.lit(True))
        rows = held.unionByName(fresh.select(*held.columns))

        def side(table: str, prefix: str, value: str) -> DataFrame:
            return rows.where(F.col("log") == table).select(
                "rec_key", F.col("log_partition").alias(f"{prefix}_partition"), F.col("log_offset").alias(f"{prefix}_offset"),
                F.col("payload").alias(value), F.col("ts_ms").alias(f"{prefix}_ts_ms"), F.col("fresh").alias(f"{prefix}_fresh"))
        joined = interval_join(side("abbreviation_log", "a", "abbreviation"), side("description_log", "d", "description"),
                               "rec_key", band, left_ts="a_ts_ms", right_ts="d_ts_ms",
                               left_id=["a_partition", "a_offset"], right_id=["d_partition", "d_offset"])
        paired = F.col("a_offset").isNotNull() & F.col("d_offset").isNotNull()
        last = F.coalesce("a_ts_ms", "d_ts_ms") + band
        emitted = F.when(paired, F.col("a_fresh") | F.col("d_fresh")).otherwise((last >= settled) & (last < settles))
        result = joined.where(emitted).select("rec_key", "a_partition", "a_offset", "abbreviation",
                                              "d_partition", "d_offset", "description")
        return result, rows.where(F.col("ts_ms") >= settles - 2 * band).withColumn("fresh", F.lit(False))
    return close


def start_interval_join(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                        lateness: str = "30 seconds", max_files: int | None = None,
                        available_now: bool = True, partitions: list[int] | None = None) -> StreamingQuery:
    """Full outer join of two logs within 5 s. A record is dropped only when it
    is more than ``lateness`` behind its own log partition; unmatched rows are
    emitted once all partitions of both logs have passed their band.
    ``partitions`` names the partitions of each log, by default those landed
    now."""
    def side(table: str) -> DataFrame:
        rows = _records(spark, base_dir, table, max_files)
        return (rows.where(F.col("rec_key").isNotNull() & F.col("payload").isNotNull())
                .select(F.lit(table).alias("log"), "rec_key", "log_partition", "log_offset", "payload",
                        F.unix_millis("log_ts").alias("ts_ms")))
    tables = ["abbreviation_log", "description_log"]
    awaited = set().union(*(_awaited(spark, base_dir, t, partitions) for t in tables))
    return clocks.start_closing(side(tables[0]).unionByName(side(tables[1])), awaited,
                                lambda new: clocks.with_stream_time(new, "ts_ms"), "ts_ms",
                                _close_bands(_interval_ms(spark, lateness)), OPEN_SIDE_SCHEMA, out, checkpoint, available_now)


def read_interval_join(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, INTERVAL_SCHEMA).drop("batch_id")


def interval_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "interval_join")
    sinks.run_to_end(start_interval_join(spark, base_dir, out, ckpt))
    return read_interval_join(spark, out)


# ------------------------------------------------------------ sliding windows

SLIDING_SCHEMA = "rec_key string, window_start timestamp, window_end timestamp, record_count bigint"


def _close_sliding(size_ms: int):
    """Records up to ``size_ms`` behind their partition count, so a window is
    final when all partitions are that far past its end."""
    def close(timed: DataFrame, held: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        settled, settles = before - size_ms, now - size_ms
        in_time = F.col("stream_time_ms").isNull() | (F.col("ts_ms") >= F.col("stream_time_ms") - size_ms)
        rows = held.unionByName(timed.where(in_time & (F.col("ts_ms") >= settled)).select("rec_key", "ts_ms"))
        end = F.col("window_end_ms")
        closed = sliding_counts(rows, "rec_key", "ts_ms", size_ms).where((end >= settled) & (end < settles))
        return (window_bounds(closed).select("rec_key", "window_start", "window_end", "record_count"),
                rows.where(F.col("ts_ms") >= settles - size_ms - 1))
    return close


def start_sliding_counts(spark: SparkSession, base_dir: str, out: str, checkpoint: str,
                         size_ms: int = words.SLIDE_MS, max_files: int | None = None,
                         available_now: bool = True, partitions: list[int] | None = None) -> StreamingQuery:
    """Record-anchored sliding counts, each window emitted once.
    ``partitions`` names the log's partitions, by default those landed now."""
    rows = words.keyed_words(_records(spark, base_dir, "word_log", max_files)).select(
        F.lit("word_log").alias("log"), "log_partition", "log_offset", "rec_key", F.unix_millis("log_ts").alias("ts_ms"))
    return clocks.start_closing(rows, _awaited(spark, base_dir, "word_log", partitions),
                                lambda new: clocks.with_stream_time(new, "ts_ms"), "ts_ms",
                                _close_sliding(size_ms), "rec_key string, ts_ms bigint", out, checkpoint, available_now)


def read_sliding_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, SLIDING_SCHEMA).drop("batch_id")


def word_sliding_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed sliding windows emitted by the stream (windows still open when
    the input ends are not emitted)."""
    out, ckpt = _paths(spark, "sliding_counts")
    sinks.run_to_end(start_sliding_counts(spark, base_dir, out, ckpt))
    return read_sliding_counts(spark, out)
