"""tidewell: keyed event streams and changelog tables on Spark.

The library works on landed message logs (one row per record, with its log
partition, offset, record time, key and payload) and offers DataFrame
operators for decoding, routing, latest-value tables with deletes, as-of,
lookup and interval joins, running and retracting aggregates, time windows
with per-record lateness, and the pipelines built from them.

Every operator is a plain function from DataFrames to a DataFrame, so it can
be chained with ``DataFrame.transform`` and planned by Catalyst.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
