"""Near-duplicate documents by an inverted join of MinHash coordinates.

Each distinct set of word shingles has a signature of ``COORDINATES`` minima.
Sets as similar as asked agree in at least ``n`` coordinates. A set is posted
under the values of neighbouring coordinates, two at a time if ``n`` is more
than half of them all, since each coordinate that differs spoils one posting
only. Values of two coordinates seldom agree by chance, however many sets there
are. If sets must share ``m`` postings, each may skip its ``m - 1`` most
frequent ones: two such sets still meet in the rest, which leaves frequent
passages out. Of postings that list the same sets one is looked at. Where sets meet, their colliding coordinates are counted,
and those with ``n`` or more form groups. A group's sets are then compared in
full. A pair that is connected already is skipped in both steps, so no list's
or group's pairs are ever written out. Large lists and groups are cut into
tiles, and each pair of tiles is a task of its own.

The threshold ``n`` follows from the similarity asked for: two sets exactly as
similar miss it with a probability of at most ``MISSED``, more similar ones far
more rarely.

Defined cases: documents of fewer words than a shingle have their whole word
sequence as one shingle; null, empty and blank texts have no shingles and are
linked with nothing; equal sets are one class, whose size does not matter;
rows that repeat an id are documents of their own with the same id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from xxhash import xxh3_64_intdigest

from ..sources.staging import staged
from .components import components, stars
from .text import table

SHINGLE = 5
COORDINATES = 64
MISSED = 3e-5
#: Rows of a tile of full sets, and of signatures.
TILE = 512
LIST_TILE = 2048
#: Signatures that one call counts, in many short lists or a few long ones.
CHUNK = 16_384

_RNG = np.random.default_rng(20)
FACTORS = _RNG.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
STEPS = _RNG.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def matches_needed(similarity: int) -> int:
    """The most coordinates, at least one, in which two sets of this similarity
    (per cent) agree but for a probability of ``MISSED``."""
    p, below = similarity / 100, 0.0
    for n in range(COORDINATES):
        below += math.comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if below > MISSED:
            return max(n, 1)
    return COORDINATES


def postings_shared(matches: int) -> tuple[int, int]:
    """How many coordinates make up a posting, and how many postings two sets
    share at least if they agree in ``matches`` coordinates."""
    width = 2 if 2 * matches > COORDINATES else 1
    return width, COORDINATES // width - (COORDINATES - matches)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles."""
    words = (text or b"").lower().split()
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(h):
        return h
    n = max(len(h) - SHINGLE + 1, 1)
    mixed = np.full(n, len(h) if len(h) < SHINGLE else SHINGLE, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        mixed = _mix(mixed + h[k:k + n] * STEPS[k])
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value under each coordinate's hash function."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2048):
        np.minimum(low, (found[at:at + 2048, None] * FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(20)).astype(np.uint32)


def _set_rows(keep: tuple[str, ...]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key, sig = [], [], []
            for t in batch.column("_text"):
                found = shingles(t.as_buffer() and t.as_buffer().to_pybytes() if t.is_valid else None)
                size.append(len(found))
                # Two sums over a set's mixed hashes name the set.
                key.append(np.array([found.sum(), _mix(found + np.uint64(7)).sum()], np.uint64).tobytes() if len(found) else None)
                sig.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                                              pa.array(sig, pa.binary())], names=[*keep, "n_shingles", "set_key", "signature"])
    return rows


def _posting_lists(sets: DataFrame, matches: int) -> DataFrame:
    """``posting, rep, size``: where sets meet that may agree in ``matches``
    coordinates. ``sets`` has one row (rep, signature) per distinct set."""
    width, least = postings_shared(matches)
    value = lambda k: F.xxhash64(F.substring("signature", 4 * width * k + 1, 4 * width), F.lit(k))
    posted = sets.select("rep", F.explode(F.array(*[value(k) for k in range(COORDINATES // width)])).alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    ranked = F.sort_array(F.collect_list(F.struct("n", "posting")))
    rare = (posted.join(shared, "posting").groupBy("rep").agg(ranked.alias("p")).where(F.size("p") >= least)
            .select("rep", F.explode(F.slice("p", 1, F.size("p") - (least - 1))).alias("p"))
            .select("rep", F.col("p.posting").alias("posting")))
    rare = staged(rare, "postings")
    members = [F.bit_xor(F.xxhash64("rep", F.lit(k))).alias(f"members_{k}") for k in (0, 1)]
    lists = rare.groupBy("posting").agg(F.count("*").alias("size"), *members).where("size > 1")
    return rare.join(lists.groupBy("size", "members_0", "members_1").agg(F.min("posting").alias("posting"))
                     .select("posting", "size"), "posting")


def _collisions(matches: int):
    """Links that connect the sets of each list that agree in ``matches``
    coordinates, directly or by way of others in the list. Lists with the same
    sets add no links of their own."""
    def links(table: pa.Table) -> pa.Table:
        parts = np.stack([table.column(c).to_numpy() for c in ("posting", "lo", "hi")])
        order = np.lexsort(parts)
        reps = table.column("rep").to_numpy()[order]
        sigs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(parts[:, order]) != 0).any(axis=0), True])
        pairs = starts[:-1][np.diff(starts) == 2]
        pairs = pairs[(sigs[pairs] == sigs[pairs + 1]).sum(axis=1) >= matches]
        a, b = [reps[pairs]], [reps[pairs + 1]]
        for lo, hi in zip(starts[:-1], starts[1:]):
            left, reached = np.arange(lo, hi), []
            while hi - lo > 2 and (len(left) > 1 or reached and len(left)):
                if not reached:
                    reached, left = [left[0]], left[1:]
                i = reached.pop()
                near = (sigs[left] == sigs[i]).sum(axis=1) >= matches
                a.append(np.full(near.sum(), reps[i]))
                b.append(reps[left[near]])
                reached.extend(left[near])
                left = left[~near]
        return pa.table(dict(zip("ab", stars(np.concatenate(a), np.concatenate(b)))))
    return links


def _candidate_groups(sets: DataFrame, matches: int) -> DataFrame:
    """``node, component``: groups of sets that agree in ``matches`` coordinates."""
    lists = staged(_posting_lists(sets, matches).withColumn("tiles", F.ceil(F.col("size") / LIST_TILE)), "lists")
    tile = F.pmod(F.xxhash64("rep", "posting"), "tiles")

    def counted(tiled: DataFrame) -> DataFrame:
        chunks = F.lit(tiled.count() // CHUNK + 1)
        return (tiled.join(sets.select("rep", "signature"), "rep")
                .groupBy(F.pmod(F.xxhash64("posting", "lo", "hi"), chunks).alias("chunk"))
                .applyInArrow(_collisions(matches), "a long, b long"))

    links = staged(counted(lists.select("posting", "rep", tile.alias("lo"), tile.alias("hi"))), "collisions")
    groups = components(links)
    # Tiles of a long list are mostly connected by way of other lists, which are
    # cut elsewhere. Where they are not, each pair of tiles is counted too.
    grouped = lists.where("tiles > 1").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    group = F.coalesce("component", "rep")
    apart = grouped.groupBy("posting").agg(F.min(group).alias("least"), F.max(group).alias("most")).where("least < most")
    rest = lists.join(apart.select("posting"), "posting").select("posting", "rep", "tiles", tile.alias("tile"))
    rest = staged(rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
                  .where("tile <> other").select("posting", "rep", F.least("tile", "other").alias("lo"),
                                                 F.greatest("tile", "other").alias("hi")), "tiles")
    return groups if rest.isEmpty() else components(links.union(counted(rest)))


def _tile_links(similarity: int):
    """Links within a tile, or between two, that connect all that is similar."""
    needed = matches_needed(similarity)

    def links(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("found")]
        sigs = np.stack([signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        tile = table.column("tile").to_numpy()
        top, out = np.arange(len(reps)), []
        by_size = np.argsort(-sizes, kind="stable")
        for rank, i in enumerate(by_size):
            later = by_size[rank + 1:]  # each pair is looked at once
            later = later[(100 * sizes[later] >= similarity * sizes[i]) & (top[later] != top[i])]
            if tile.min() != tile.max():
                later = later[tile[later] != tile[i]]
            matches = (sigs[later] == sigs[i]).sum(axis=1)
            order = np.argsort(-matches, kind="stable")
            for j in later[order][matches[order] >= needed]:
                if top[j] == top[i]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= similarity * (sizes[i] + sizes[j] - both):
                    out.append((reps[i], reps[j]))
                    top[top == top[j]] = top[i]
        return pa.table(dict(zip("ab", stars(*np.array(out, np.int64).reshape(-1, 2).T))))
    return links


def near_duplicates(docs: DataFrame, similarity: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the key, ``n_shingles`` and ``component_id``, the smallest key
    reachable over links of at least ``similarity`` per cent (Jaccard)."""
    source = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("_text"))
    schema = StructType([source.schema[key]]).add("n_shingles", LongType()).add("set_key", BinaryType()).add("signature", BinaryType())
    rows = staged(source.mapInArrow(_set_rows((key,)), schema), "signatures")
    sets = staged(rows.where("set_key is not null").groupBy("set_key")
                  .agg(F.min(key).alias("least"), F.first("signature").alias("signature"))
                  .withColumn("rep", F.monotonically_increasing_id()), "sets")
    near = _candidate_groups(sets, matches_needed(similarity))
    groups = staged(near.join(sets.select(F.col("rep").alias("node"), "set_key", "least"), "node"), "groups")
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    members = staged(groups.join(tiles, "component").select(
        F.col("least").alias(key), "set_key", F.col("node").alias("rep"), "component", "tiles",
        F.pmod(F.xxhash64("node"), "tiles").alias("tile")), "members")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_buffer().to_pybytes()) for t in batch.column("_text")]
            same = [np.array([f.sum(), _mix(f + np.uint64(7)).sum()], np.uint64).tobytes() == k.as_py()
                    for f, k in zip(found, batch.column("set_key"))]
            held = [batch.column(c) for c in ("rep", "component", "tiles", "tile")]
            whole = pa.RecordBatch.from_arrays([*held, pa.array([f.tobytes() for f in found], pa.binary())],
                                               names=["rep", "component", "tiles", "tile", "found"])
            yield whole.filter(pa.array(same, pa.bool_()))

    # Few texts are in groups. The others are left out by their keys alone, before texts are shuffled.
    grouped = source.where("_text is not null").join(members.select(key), key, "left_semi")
    wanted = members.join(grouped, key)
    full = wanted.mapInArrow(with_sets, "rep long, component long, tiles long, tile long, found binary").dropDuplicates(["rep"])
    # A row of tile t takes part in every pair of tiles that holds t.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    paired = full.withColumn("other", other).select(
        "rep", "found", "tile", "component", F.least("tile", "other").alias("lo"), F.greatest("tile", "other").alias("hi"))
    links = paired.groupBy("component", "lo", "hi").applyInArrow(_tile_links(similarity), "a long, b long")
    joined = components(links)
    classes = sets.join(joined.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_key", "component_id")
    return rows.join(named, "set_key", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document at a similarity of 0.85."""
    found = near_duplicates(table(spark, base_dir, "documents"), similarity=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
