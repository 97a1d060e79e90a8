"""Mix sources of documents to target weights.

The documents of each source are dealt by hash into blocks. A source's blocks
are drawn in a random order, and in a new one for each further pass, until the
drawn words are as near the source's target as whole blocks allow. The drawn
blocks are shared out among output shards by a splitting tree: each node
halves its blocks, and the number from each source follows the multivariate
hypergeometric distribution, as if the blocks had been dealt one by one. Each
shard takes the next blocks of every source, so no two shards share a draw,
and rows are in random order within a shard.

Everything is built-in column functions. Only counts per source and block are
aggregated, so a source with most of the rows is spread over all its blocks.
All randomness is a hash of keys and ``seed``: reruns agree.

Defined cases: a null text has size 0; a null source is a source of its own,
sorted last; a source without words has target 0; repeated rows are documents
of their own; an empty table gives an empty mix. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.staging import staged
from .text import table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS = 512
LEVELS = 6


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(_source, source_size)``.

    Sources share all words by weight, but none gets over ``cap`` times its
    size. With sources in the order in which they reach that cap, the share a
    unit of weight gets is the largest of what is left over the weights left.
    """
    order = F.row_number().over(Window.orderBy("_source")) - 1
    weighed = sizes.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), (order % len(weights)).cast("int")))
    most = F.col("source_size") * cap
    rising = Window.orderBy(most / F.col("_weight"), "_source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum(most).over(rising) + most
    weight_left = F.sum("_weight").over(everything) - F.sum("_weight").over(rising) + F.col("_weight")
    return (weighed.withColumn("_share", left / weight_left)
            .withColumn("target", F.least(most.cast("double"), F.col("_weight") * F.max("_share").over(everything)))
            .drop("_weight", "_share"))


def _deal(node: Column, quotas: Column, seed: int) -> Column:
    """How many blocks of each source go to the left half of a node.

    Blocks are dealt one by one: one goes left with probability (places left
    on the left) / (blocks left). The array holds both numbers after each
    source; the differences are the counts.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q["n"])
    pair = lambda places, blocks: F.struct(places.cast("long").alias("l"), blocks.cast("long").alias("r"))

    def one_source(done: Column, q: Column) -> Column:
        chance = lambda i: F.pmod(F.xxhash64(F.lit(seed), node, q["s"], i), F.lit(1 << 30)) / float(1 << 30)
        each = F.when(q["n"] > 0, F.sequence(F.lit(1).cast("long"), q["n"])).otherwise(F.array().cast("array<bigint>"))
        return F.concat(done, F.array(F.aggregate(each, F.element_at(done, -1), lambda a, i: F.when(
            chance(i) * a["r"] < a["l"], pair(a["l"] - 1, a["r"] - 1)).otherwise(pair(a["l"], a["r"] - 1)))))

    return F.aggregate(quotas, F.array(pair(F.floor(total / 2), total)), one_source)


def split_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Share ``(_source, n)`` blocks among ``2 ** levels`` shards: ``shard,
    _source, n``."""
    tree = quotas.agg(F.sort_array(F.collect_list(F.struct(F.col("_source").alias("s"), F.col("n").cast("long").alias("n")))).alias("q"))
    tree = tree.select(F.lit(0).cast("long").alias("shard"), "q")
    for level in range(levels):
        dealt = tree.select("shard", "q", _deal(F.col("shard"), F.col("q"), seed + level).alias("d"))
        count = lambda i: F.get("d", i)["l"] - F.get("d", i + 1)["l"]
        half = lambda n: F.transform("q", lambda q, i: F.struct(q["s"].alias("s"), n(q, i).alias("n")))
        tree = dealt.select(F.inline(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), half(lambda q, i: count(i)).alias("q")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), half(lambda q, i: q["n"] - count(i)).alias("q")))))
    return tree.select("shard", F.inline("q")).select("shard", F.col("s").alias("_source"), "n").where("n > 0")


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[int, ...] = WEIGHTS, cap: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The rows with ``_size`` (words), ``_source_size``, ``_target`` and
    ``_draws``, an array with the ``shard`` and the random ``position`` there
    of every time that the mix takes the row."""
    rows = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("_size"),
        F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source).cast("string"))).alias("_source"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).alias("_block"))
    blocks = staged(rows.groupBy("_source", "_block").agg(F.sum("_size").alias("_words")), "blocks")
    targets = source_targets(blocks.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, cap)
    turns = (blocks.join(targets, "_source").withColumn("_pass", F.explode(F.array(*map(F.lit, range(cap)))))
             .withColumn("_order", F.xxhash64(F.lit(seed), "_pass", "_block")))
    in_pass = Window.partitionBy("_source", "_pass").orderBy("_order", "_block").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_pass") * F.col("source_size") + F.sum("_words").over(in_pass) - F.col("_words") / 2
    turn = F.row_number().over(Window.partitionBy("_source").orderBy("_pass", "_order", "_block"))
    drawn = staged(turns.withColumn("_middle", middle).where("_middle < target").withColumn("_turn", turn), "draws")
    shares = split_quotas(drawn.groupBy("_source").agg(F.count("*").alias("n")), seed=seed)
    upto = F.sum("n").over(Window.partitionBy("_source").orderBy("shard"))
    placed = shares.withColumn("_upto", upto).select(
        "_source", "shard", F.explode(F.sequence(F.col("_upto") - F.col("n") + 1, "_upto")).alias("_turn"))
    draws = (drawn.join(placed, ["_source", "_turn"]).groupBy("_source", "_block")
             .agg(F.sort_array(F.collect_list(F.struct("_pass", "shard"))).alias("_taken")))
    plan = staged(blocks.select("_source", "_block").join(targets, "_source").join(draws, ["_source", "_block"], "left"), "mixture")
    position = lambda d: F.xxhash64(F.lit(seed), d["_pass"], F.col(key))
    found = F.transform(F.coalesce("_taken", F.array().cast("array<struct<_pass:int,shard:bigint>>")),
                        lambda d: F.struct(d["shard"].alias("shard"), position(d).alias("position")))
    return rows.join(plan, ["_source", "_block"]).select(
        *[rows[f"`{c}`"] for c in docs.columns], "_size", F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), found.alias("_draws"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row as often as it is taken, each shard's rows
    together and in random order, with the input's columns."""
    taken = mix(docs, **options).withColumn("_draw", F.explode("_draws"))
    return taken.repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.position").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size
    and target."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                            F.col("_target").alias("target"), (F.size("_draws") * F.col("_size")).alias("taken"))
