"""Questions about paths, asked of the file system that Spark uses for them, so
that URIs of shared storage work like local paths."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    fs, p = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def state_of(spark: SparkSession, path: str) -> str:
    """A text that changes when a file, or a file of a folder, is added or written anew."""
    fs, p = _located(spark, path)
    return ";".join(sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p)))
