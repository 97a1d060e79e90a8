"""Language identification by the nearest centroid of character n-grams.

A text's letters, lower-cased, with every other run of characters as one gap,
are counted as hashed 1- to 3-grams. Counts are weighed by inverse document
frequency over all training texts, dampened and normalised. Each language has
several centroids, found by spherical k-means on a bounded sample. A text gets
the language of the centroid with the largest cosine. One that is farther than
``reject_distance`` from all of them is marked as rejected.

Defined cases: a null text and one without letters get ``und`` and score 0;
texts of any length are read whole; repeated rows get the same answer; with no
training text every text is ``und``; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from .text import fold, table

GRAMS = 1 << 13
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 400
OTHER = re.compile(r"[\W\d_]+")


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams; None if it has no letter."""
    letters = OTHER.sub(" ", text or "").strip()
    if not letters:
        return None
    c = np.frombuffer(f" {letters.lower()} ".encode("utf-32-le"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + c[2:]
    count = lambda h: np.bincount((h * np.uint32(0xC2B2AE35)) >> np.uint32(19), minlength=GRAMS)
    return (count(c) + count(two) + count(three)).astype(np.float32)


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / max(float(np.linalg.norm(v)), 1e-12)


@dataclass
class Centroids:
    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray


def _cluster(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means."""
    means = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(10):
        nearest = (points @ means.T).argmax(axis=1)
        means = np.stack([points[nearest == i].sum(axis=0) if (nearest == i).any() else means[i] for i in range(len(means))])
        means /= np.linalg.norm(means, axis=1, keepdims=True)
    return means


def train(labelled: DataFrame, text: str = "text", label: str = "lang", centroids: int = CENTROIDS,
          per_language: int = SAMPLE_PER_LANGUAGE) -> Centroids:
    """Learn from rows with a label. Document frequencies are taken over all of
    them, centroids from about ``per_language`` texts of each language."""
    rows = labelled.select(F.col(text).alias("t"), F.col(label).alias("l")).where("l is not null and t is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            for t in batch.column("t"):
                if (c := gram_counts(t.as_py())) is not None:
                    seen += c > 0
                    n += 1
        yield pa.RecordBatch.from_pydict({"gram": np.arange(-1, GRAMS), "n": np.array([n, *seen])})

    counted = rows.select("t").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(GRAMS + 1)
    seen[counted["gram"].to_numpy() + 1] = counted["n"].to_numpy()
    idf = np.log((seen[0] + 1) / (seen[1:] + 1)).astype(np.float32) + 1
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("l") == name, F.lit(min(1.0, per_language / n))).otherwise(share)
    chance = F.pmod(F.xxhash64("t", F.monotonically_increasing_id()), F.lit(1 << 20)) / float(1 << 20)
    # Twice the expected number bounds the sample whatever the hashes.
    sample = rows.where(chance < share).limit(2 * per_language * max(len(sizes), 1))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(l.as_py(), _vector(c, idf).astype(np.float16).tobytes())
                     for t, l in zip(batch.column("t"), batch.column("l")) if (c := gram_counts(t.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.binary()))],
                                             names=["l", "v"])

    points: dict[str, list] = {}
    for r in sample.mapInArrow(vectors, "l string, v binary").collect():
        points.setdefault(r["l"], []).append(np.frombuffer(r["v"], np.float16).astype(np.float32))
    rng, names, means = np.random.default_rng(0), [], []
    for name in sorted(points):
        found = _cluster(np.stack(sorted(points[name], key=lambda v: v.tobytes())), centroids, rng)
        names += [name] * len(found)
        means.append(found)
    return Centroids(names, np.concatenate(means) if means else np.zeros((0, GRAMS), np.float32), idf)


def identify(docs: DataFrame, model: Centroids, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
             reject_distance: float = 0.85) -> DataFrame:
    """The columns in ``keep``, ``lang_pred``, ``score`` (cosine, 0 to 1) and
    ``rejected``, for texts too far from every centroid."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = StructType([*source.select(*keep).schema.fields])
    for name, kind in (("lang_pred", StringType()), ("score", DoubleType()), ("rejected", BooleanType())):
        schema = schema.add(name, kind)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for t in batch.column("_text"):
                counts = gram_counts(t.as_py())
                if counts is None or not m.languages:
                    names.append("und"), scores.append(0.0)
                    continue
                near = m.vectors @ _vector(counts, m.idf)
                best = int(near.argmax())
                names.append(m.languages[best]), scores.append(float(min(max(near[best], 0.0), 1.0)))
            far = pa.array([s < 1 - reject_distance for s in scores], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()), far],
                                             names=[*keep, "lang_pred", "score", "rejected"])

    return source.mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    return fold(key, 3) == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, base_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
