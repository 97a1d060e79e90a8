"""Streaming jobs: the final table equals the batch result however the input
is cut into files and batches, and after a stop and a restart on the same
checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same_rows_df
from tidewell.plans import colours, enrichment, greetings, letters, orders, text, words, balances
from tidewell.sources.logs import log_schema
from tidewell.streaming import balance_updates, jobs, sinks

PARTS = 4


def split_copy(spark, src: str, dst: str, table: str, order: list[str], parts: int = PARTS,
               first: int | None = None) -> None:
    """Copy a log as ``parts`` files cut in ``order``; ``first`` limits the
    copy to the first files (the rest can be added later)."""
    rows = spark.read.schema(log_schema(table)).parquet(os.path.join(src, f"{table}.parquet"))
    n = rows.count()
    size = -(-n // parts)
    from pyspark.sql import Window
    ranked = rows.withColumn("__i", F.row_number().over(Window.orderBy(*order)) - 1)
    path = os.path.join(dst, f"{table}.parquet")
    for i in range(parts if first is None else first):
        (ranked.where((F.col("__i") >= i * size) & (F.col("__i") < (i + 1) * size)).drop("__i")
         .coalesce(1).write.mode("append").parquet(path))


def add_rest(spark, src, dst, table, order, first):
    rows = spark.read.schema(log_schema(table)).parquet(os.path.join(src, f"{table}.parquet"))
    n = rows.count()
    size = -(-n // PARTS)
    from pyspark.sql import Window
    ranked = rows.withColumn("__i", F.row_number().over(Window.orderBy(*order)) - 1)
    for i in range(first, PARTS):
        (ranked.where((F.col("__i") >= i * size) & (F.col("__i") < (i + 1) * size)).drop("__i")
         .coalesce(1).write.mode("append").parquet(os.path.join(dst, f"{table}.parquet")))


OFFSET_ORDER = ["log_partition", "log_offset"]
TIME_ORDER = ["log_ts", "log_partition", "log_offset"]


def run_with_restart(spark, tables, start, order=OFFSET_ORDER):
    src = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="tidewell-stream-in-")
    out = tempfile.mkdtemp(prefix="tidewell-stream-out-")
    ckpt = tempfile.mkdtemp(prefix="tidewell-stream-ckpt-")
    for t in tables:
        split_copy(spark, src, dst, t, order, first=2)
    queries = start(spark, f"file:{dst}", out, ckpt, max_files=1)
    for q in (queries if isinstance(queries, list) else [queries]):
        sinks.run_to_end(q)
    for t in tables:
        add_rest(spark, src, dst, t, order, 2)
    queries = start(spark, f"file:{dst}", out, ckpt, max_files=1)
    for q in (queries if isinstance(queries, list) else [queries]):
        sinks.run_to_end(q)
    return dst, out


def test_balances_stream_restart(spark):
    dst, out = run_with_restart(spark, ["txn_log"], jobs.start_balances)
    assert_same_rows_df(jobs.read_balances(spark, out), balances.account_balances(spark, dst))


@pytest.mark.parametrize("order", [OFFSET_ORDER, TIME_ORDER], ids=["by offset", "by time"])
def test_balance_updates_stream_restart(spark, order):
    dst, out = run_with_restart(spark, ["txn_log"], balance_updates.start_balance_updates, order=order)
    assert_same_rows_df(balance_updates.read_balance_updates(spark, out), balances.balance_updates(spark, dst))
    assert_same_rows_df(balance_updates.read_accounts(spark, out), balances.account_balances(spark, dst))


def test_word_count_stream_restart(spark):
    dst, out = run_with_restart(spark, ["text_lines"], jobs.start_word_counts)
    assert_same_rows_df(jobs.read_word_counts(spark, out), text.word_count(spark, dst))


def test_order_count_table_restart(spark):
    dst, out = run_with_restart(spark, ["order_log"], jobs.start_order_counts)
    assert_same_rows_df(jobs.read_order_counts(spark, out), orders.order_counts_by_store(spark, dst))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert_same_rows_df(rejects, orders.order_rejects(spark, dst))


def test_colour_count_stream_restart(spark):
    dst, out = run_with_restart(spark, ["colour_lines"], jobs.start_colour_counts, order=TIME_ORDER)
    assert_same_rows_df(jobs.read_colour_counts(spark, out), colours.favourite_colour_count(spark, dst))


def test_store_upsert_restart(spark):
    dst, out = run_with_restart(spark, ["store_log"], jobs.start_store_upsert)
    assert_same_rows_df(jobs.read_store_table(spark, out), orders.store_snapshot(spark, dst))


def test_current_words_stream_restart(spark):
    dst, out = run_with_restart(spark, ["word_log"], jobs.start_current_words)
    assert_same_rows_df(jobs.read_current_words(spark, out), words.current_words(spark, dst))


def test_message_cleanup_stream_restart(spark):
    dst, out = run_with_restart(spark, ["greeting_log"],
                                lambda s, d, o, c, max_files: jobs.start_message_cleanup(s, d, o, c, None, max_files))
    assert_same_rows_df(jobs.read_cleaned(spark, out), greetings.message_cleanup(spark, dst))


def test_message_cleanup_stream_budget_fails(spark):
    with pytest.raises(Exception, match="over budget"):
        run_with_restart(spark, ["greeting_log"],
                         lambda s, d, o, c, max_files: jobs.start_message_cleanup(s, d, o, c, 2, max_files))


def test_purchase_enrichment_stream_in_time_order(spark):
    dst, out = run_with_restart(spark, ["user_log", "purchase_log"], jobs.start_purchase_enrichment,
                                order=TIME_ORDER)
    assert_same_rows_df(jobs.read_enrichment(spark, out), enrichment.purchase_enrichment(spark, dst))


def test_purchase_enrichment_stream_cut_by_offset(spark):
    # Each log cut in its own offset order: profiles and purchases arrive out
    # of time order across the two logs.
    dst, out = run_with_restart(spark, ["user_log", "purchase_log"], jobs.start_purchase_enrichment)
    assert_same_rows_df(jobs.read_enrichment(spark, out), enrichment.purchase_enrichment(spark, dst))



def test_order_job_resumes_on_a_storage_uri(spark, monkeypatch):
    from tidewell.plans import order_job
    out = f"file:{tempfile.mkdtemp(prefix='tidewell-orders-')}"
    first = order_job.run_order_job(spark, data_dir("sf0.001"), out)

    def repeated(*_):
        raise AssertionError("a finished step was built again")

    for step in ("classify_orders", "decoded_orders", "counts_by_store", "window_revenue", "enrich_windows"):
        monkeypatch.setattr(orders, step, repeated)
    again = order_job.run_order_job(spark, data_dir("sf0.001"), out)
    assert {k: v.count() for k, v in again.items()} == {k: v.count() for k, v in first.items()}


def test_lagging_partitions_lose_nothing(spark):
    # One log partition is read after another, one file per batch.
    src, dst = data_dir("sf0.01"), tempfile.mkdtemp(prefix="tidewell-stream-in-")
    for t in ["order_log", "word_log", "abbreviation_log", "description_log"]:
        rows = spark.read.schema(log_schema(t)).parquet(os.path.join(src, f"{t}.parquet"))
        for r in rows.select("log_partition").distinct().orderBy("log_partition").collect():
            (rows.where(F.col("log_partition") == r.log_partition).coalesce(1)
             .write.mode("append").parquet(os.path.join(dst, f"{t}.parquet")))

    def run(start, read):
        out, ckpt = tempfile.mkdtemp(prefix="tidewell-stream-out-"), tempfile.mkdtemp(prefix="tidewell-stream-ckpt-")
        sinks.run_to_end(start(spark, f"file:{dst}", out, ckpt, max_files=1))
        return read(spark, out)

    def passed(timed, ts):
        return timed.groupBy("log_partition").agg(F.max(ts).alias("ms")).agg(F.min("ms")).first()[0]

    timed = orders.timed_orders(spark, dst)
    expected = orders.order_window_revenue(spark, dst).drop("revenue").where(
        F.unix_millis("window_end") <= passed(timed, "event_ms"))
    assert expected.count() > 0
    assert_same_rows_df(run(jobs.start_order_window_counts, jobs.read_order_window_counts), expected)

    end = passed(words.timed_words(spark, dst), "ts_ms") - words.SLIDE_MS
    expected = words.word_sliding_counts(spark, dst).where(F.unix_millis("window_end") < end)
    assert expected.count() > 0
    assert_same_rows_df(run(jobs.start_sliding_counts, jobs.read_sliding_counts), expected)

    got = run(jobs.start_interval_join, jobs.read_interval_join)
    expected = letters.abbreviation_description_interval_join(spark, dst)
    pairs = "a_offset is not null and d_offset is not null"
    assert_same_rows_df(got.where(pairs), expected.where(pairs))
    assert got.exceptAll(expected).isEmpty() and got.count() > 0.9 * expected.count()
