"""Write an intermediate result once and read it back.

A plan that uses one expensive intermediate in several branches (a running
aggregate reads its input for the rows and for the bucket totals) would
compute it once per branch. Writing it as a Parquet table under the session's
state folder cuts the lineage: every branch reads the table, and a lost
executor re-reads files instead of recomputing from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the state root, read back."""
    path = new_run_folder(df.sparkSession, f"stage-{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
