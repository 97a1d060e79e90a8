"""Landed logs read as streams.

A log table is either a folder of files (the usual landing layout, new files
arriving over time) or one file inside a folder of tables; the second is
streamed from its folder with a file-name filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import is_folder
from ..sources.logs import log_schema


def read_log_stream(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one landed log with its declared schema."""
    path = os.path.join(base_dir, f"{table}.{fmt}")
    reader = spark.readStream.schema(log_schema(table)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(base_dir)
