"""One new balance record for every transaction, kept up by a stream.

A batch continues each account's running values from where the last batch left
them. If an account's transaction arrives after later ones, the account is run
again from its stored transactions, and the new rows replace the old. Which
records were read before is known as ranges of offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.offsets import merged, ranges_of, unseen
from ..plans import balances
from ..session import new_run_folder
from . import sinks
from .sources import read_log_stream
from .tables import StoredTable

SCOPE = ["log_partition"]
RANGE_SCHEMA = "log_partition int, first bigint, last bigint"
TXN_SCHEMA = "log_partition int, log_offset bigint, rec_key string, amount bigint, txn_time timestamp"
UPDATE_SCHEMA = ("account string, log_partition int, log_offset bigint, txn_count bigint, balance bigint, latest_time timestamp, "
                 "balance_json string")


def _accounts(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable(spark, f"{out}/accounts", "account string, txn_count bigint, balance bigint, latest_time timestamp, top bigint",
                       ["account"])


def _continued(new: DataFrame, before: DataFrame, accounts: DataFrame) -> DataFrame:
    """Running balances of the new transactions, and of earlier ones of the
    accounts whose new transactions are not the last."""
    first = new.groupBy(F.col("rec_key").alias("account")).agg(F.min("log_offset").alias("first"))
    known = accounts.join(first, "account")
    behind = known.where("first < top").select(F.col("account").alias("rec_key"))
    ran = balances.running_balances(new.unionByName(before.join(behind, "rec_key", "left_semi")))
    base = known.where("first > top").select("account", *(F.col(c).alias(f"_{c}") for c in ("txn_count", "balance", "latest_time")))
    zero = F.lit(0).cast("long")
    return ran.join(base, "account", "left").select(
        "account", "log_partition", "log_offset", (F.col("txn_count") + F.coalesce("_txn_count", zero)).alias("txn_count"),
        (F.col("balance") + F.coalesce("_balance", zero)).alias("balance"), F.greatest("latest_time", "_latest_time").alias("latest_time"))


def start_balance_updates(spark: SparkSession, base_dir: str, out: str, checkpoint: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Write ``updates`` (a feed keyed by account), ``accounts`` and ``set_aside``
    (records without an amount or a time) under ``out``."""
    accounts = _accounts(spark, out)

    def write(df: DataFrame, batch_id: int) -> None:
        def saved(name: str, schema: str, first: int = 0, last: int = batch_id) -> DataFrame:
            if last < 0:
                return spark.createDataFrame([], schema)
            rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out}/{name}")
            return rows.where(F.col("batch_id").between(first, last)).drop("batch_id")

        seen = saved("seen", RANGE_SCHEMA, batch_id - 1, batch_id - 1)
        fresh = unseen(balances.decode_transactions(df).distinct(), seen, SCOPE).persist()
        try:
            sinks.write_batch(fresh.where("not valid"), f"{out}/set_aside", batch_id)
            sinks.write_batch(fresh.where("valid").select("log_partition", "log_offset", "rec_key", "amount", "txn_time"), f"{out}/txns", batch_id)
            sinks.write_batch(merged(seen.unionByName(ranges_of(fresh, SCOPE)), SCOPE).coalesce(1), f"{out}/seen", batch_id)
        finally:
            fresh.unpersist()
        new = saved("txns", TXN_SCHEMA, batch_id)
        ran = _continued(new, saved("txns", TXN_SCHEMA, last=batch_id - 1), accounts.read(batch_id - 1))
        sinks.write_batch(balances.balance_json(ran), f"{out}/updates", batch_id)
        last = F.max_by(F.struct("txn_count", "balance", "latest_time", F.col("log_offset").alias("top")), "log_offset")
        accounts.write(saved("updates", UPDATE_SCHEMA, batch_id).groupBy("account").agg(last.alias("v")).select("account", "v.*"), batch_id)

    w = (read_log_stream(spark, base_dir, "txn_log", max_files_per_trigger=max_files).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_balance_updates(spark: SparkSession, out: str) -> DataFrame:
    """The latest row of every transaction."""
    return sinks.read_latest(spark, f"{out}/updates", ["log_partition", "log_offset"],
                             ["account", "txn_count", "balance", "latest_time", "balance_json"], schema=UPDATE_SCHEMA).select(
        *(c.split()[0] for c in UPDATE_SCHEMA.split(", ")))


def read_accounts(spark: SparkSession, out: str) -> DataFrame:
    return _accounts(spark, out).read().drop("top")


def balance_updates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_folder(spark, "balance_updates")
    sinks.run_to_end(start_balance_updates(spark, base_dir, f"{run}/out", f"{run}/checkpoint"))
    return read_balance_updates(spark, f"{run}/out")
