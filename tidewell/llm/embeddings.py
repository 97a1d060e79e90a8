"""Near-duplicate embeddings: an exact range join in a metric space.

Pivots divide the unit vectors into cells, each vector going to its nearest
pivot. Vectors within the range of each other may lie in different cells, but
then both are near the border: by the triangle inequality, the distance of a
vector from the plane between two pivots is at most the distance to any vector
beyond it. So a vector is copied to a later cell only if that plane, and the
ball around the cell's pivot, are within the range. Cells are then joined
independently. A cell is cut into tiles of bounded size, and a task compares
one pair of tiles in double precision. It writes one row for each vector with
a link: how many it has there, and one member of its local component.

Equal vectors are one class with a count. Vectors spread evenly in many
dimensions are all near some border, so their cells prune little: the join
stays exact, and its work then grows as the square of the distinct vectors.

Defined cases: null, empty and zero vectors, and those with null or non-finite
components, link with nothing; vectors of different lengths do not link; rows
that repeat an id are vectors of their own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.staging import staged
from .components import components
from .text import table

PIVOTS = 16
TILE = 3072
SLACK = 1e-9


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _place(pivots: np.ndarray, reach: float):
    """Each vector's home cell, then the later cells that it may reach into."""
    gaps = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            rows, cells, guest = [], [], []
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                if n != pivots.shape[1]:  # few and odd: one cell for each length
                    rows.append(at), cells.append(np.zeros(len(at), int)), guest.append(np.zeros(len(at), bool))
                    continue
                near = _unit(batch.column("vector").take(pa.array(at))) @ pivots.T
                home = near.argmax(axis=1)
                own = near[np.arange(len(at)), home]
                beyond = own[:, None] - near <= reach * gaps[home] + SLACK
                beyond &= np.arange(len(pivots)) > home[:, None]
                x, c = np.nonzero(beyond)
                rows += [at, at[x]]
                cells += [home, c]
                guest += [np.zeros(len(at), bool), np.ones(len(x), bool)]
            take = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
            held = batch.take(pa.array(take(rows, np.int64)))
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(take(cells, np.int64)), pa.array(take(guest, bool))],
                                             names=[*batch.schema.names, "cell", "guest"])
    return place


def _compare(similarity: float):
    """Links between the two tiles of a task, or within its only one."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        left = rows.column("left").to_numpy(zero_copy_only=False)
        right = rows.column("right").to_numpy(zero_copy_only=False)
        a, b = np.flatnonzero(left), np.flatnonzero(right)
        rep, copies = rows.column("rep").to_numpy(), rows.column("copies").to_numpy()
        unit = _unit(rows.column("vector").combine_chunks())
        i, j = np.nonzero(unit[a] @ unit[b].T >= similarity)
        i, j = a[i], b[j]
        keep = (i < j) | ~(left[j] & right[i])  # within one tile each pair once
        i, j = i[keep & (i != j)], j[keep & (i != j)]
        found = np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
        top = np.arange(len(rep))
        while True:
            low = top.copy()
            np.minimum.at(low, i, top[j])
            np.minimum.at(low, j, top[i])
            low = low[low]
            if (low == top).all():
                break
            top = low
        hit = np.flatnonzero(found)
        return pa.table({"rep": rep[hit], "other": rep[top[hit]], "found": found[hit].astype(np.int64)})
    return compare


def linked_vectors(rows: DataFrame, similarity: float = 0.95, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Per row: the key, ``n_links`` and ``component_id``, the smallest key
    reachable over pairs with a cosine of at least ``similarity``."""
    spark, v = rows.sparkSession, F.col(vector).cast("array<double>")
    usable = F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(F.col(key).cast("long").alias(key), F.when(usable, v).alias("vector"))
    classes = staged(given.where("vector is not null").groupBy("vector").agg(F.min(key).alias("least"), F.count("*").alias("copies"))
                     .withColumn("rep", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "vectors")
    chosen = classes.orderBy(F.xxhash64("vector"), "rep").select("vector").limit(PIVOTS).collect()
    lengths = [len(r["vector"]) for r in chosen]
    size = max(set(lengths), key=lengths.count) if lengths else 1
    pivots = np.array([r["vector"] for r in chosen if len(r["vector"]) == size] or [[1.0]])
    pivots = pivots / np.abs(pivots).max(axis=1, keepdims=True)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    reach = float(np.sqrt(2 - 2 * similarity))
    placed = staged(classes.select("rep", "copies", "size", "vector").mapInArrow(
        _place(pivots, reach), "rep long, copies long, size int, vector array<double>, cell long, guest boolean"), "cells")
    tiles = placed.groupBy("size", "cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / TILE).alias("homes"), F.ceil(F.count_if("guest") / TILE).alias("guests"))
    part = F.pmod(F.xxhash64("rep"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes")))
    span = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(F.array().cast("array<bigint>"))
    role = lambda a, b, left, right: F.struct(a.alias("a"), b.alias("b"), left.alias("left"), right.alias("right"))
    yes, no, p = F.lit(True), F.lit(False), F.col("part")
    # Tile a is compared with home tiles b >= a, and with guest tiles, numbered from -1 down.
    with_homes = F.transform(span("homes"), lambda t: role(F.least(p, t), F.greatest(p, t), p <= t, p >= t))
    as_home = F.concat(with_homes, F.transform(span("guests"), lambda g: role(p, -1 - g, yes, no)))
    as_guest = F.transform(span("homes"), lambda t: role(t, -1 - p, no, yes))
    tasks = (placed.join(tiles, ["size", "cell"]).withColumn("part", part)
             .select("rep", "copies", "vector", "size", "cell", F.inline(F.when(F.col("guest"), as_guest).otherwise(as_home))))
    links = staged(tasks.groupBy("size", "cell", "a", "b").applyInArrow(
        _compare(similarity), "rep long, other long, found long"), "links")
    joined = components(links.select(F.col("rep").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "rep")
    counts = links.groupBy("rep").agg(F.sum("found").alias("found"))
    known = (classes.join(counts, "rep", "left").join(joined, "rep", "left")
             .withColumn("component", F.coalesce("component", "rep")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    named = known.join(least, "component").select(
        "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return given.join(named, "vector", "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", key).alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95."""
    found = linked_vectors(table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
