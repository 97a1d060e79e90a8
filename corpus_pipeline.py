"""A corpus from raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, base_dir). It reads the documents
that the stage before it kept and returns a table with the columns of
``documents``. The last one returns the pieces of the packed sequences.
``run`` writes every stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import mixture, neardup, packing, quality, toxicity
from tidewell.llm.text import table, tokenizer_file
from tidewell.sources.staging import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.filter_by_quality(docs).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them,
    finds less than even odds to be toxic."""
    model = toxicity.train(docs, table(spark, base_dir, "labels"))
    return toxicity.score(docs, model, keep=COLUMNS).where("score < 0.5").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    id. Rows count as documents of their own, whatever their ids."""
    rows = staged(docs.select(*COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = neardup.near_duplicates(rows, similarity=80, key="_row").select("_row", "component_id")
    found = staged(rows.select("_row", "doc_id").join(found, "_row"), "classes")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    firsts = found.groupBy("component_id").agg(smallest.alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = staged(firsts.select("component_id", F.col("first._row").alias("first")), "firsts")
    # There are fewer copies than documents to keep, so the texts need not be shuffled to find them.
    copies = staged(found.join(firsts, "component_id").where("_row <> first").select("_row"), "copies")
    return rows.join(copies, "_row", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixture.mixed_rows(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents with their places in the packed sequences."""
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
