"""Operators for preparing text corpora: filtering, scoring, de-duplication,
mixing and packing of documents, and web archives.

Each module holds one operator with its general interface and a thin query
``(spark, base_dir) -> DataFrame`` that applies it to a whole table.
"""
