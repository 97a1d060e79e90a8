"""Quality rules: a table of thresholds compiled into one projection.

A rule bounds a ratio of counts taken from a text. All counts and all rules
are built-in column expressions, so a filter by quality is a narrow step: no
shuffle, no Python, one pass over the text.

Defined cases: a null, empty or blank text has no words and is rejected by the
minimum length; repeated rows are judged one by one; texts of any length are
read whole (the repeated-window count sorts a text's windows, so its time is
n log n in the words). Further columns of the input, whatever their names,
are passed through by ``filter_by_quality`` and ignored by ``quality_metrics``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fence import fence
from .text import table, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a al als an and are as at auf aus bei by como con das de del dem den der des die du "
              "ein eine el elle en es est et for from für he il in is ist it la las le les lo los "
              "mit nicht of on or para par pas por pour que qui se sich sont su sur that the this "
              "to un una und une von was with y zu").split()

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``low <= numerator / denominator <= high``; texts of
    fewer than ``min_words`` words are too short for the ratio to tell."""
    name: str
    numerator: str
    denominator: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


#: The default thresholds.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=1.5, high=40.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.02, min_words=50),
    Rule("shouted_words", "n_upper_words", "n_words", high=0.5),
)


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows that occur at least twice.

    Windows are sorted by hash with their positions; equal neighbours repeat.
    Their positions in order then cover ``min(5, distance to the next)`` words
    each, and the last one covers five.
    """
    ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def positions(s: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(s, k)["g"] == x["g"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(k - 1, x) | same(k + 1, x)),
                                        lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    bind = lambda value, f: F.get(F.transform(F.array(value), f), F.lit(0))
    return bind(bind(ordered, positions), covered)


def quality_metrics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: the columns in ``keep``, then the counts the rules use."""
    t = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(*[F.col(c) for c in keep], t.alias("_text"), words(t).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = base.select("*", lines.alias("_lines"), F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    shifted = [F.slice("_hashes", k + 1, F.greatest(F.size("_hashes"), F.lit(1))).alias(f"h{k}") for k in range(WINDOW)]
    windows = F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    arrays = hashed.select("*", F.transform(windows, lambda w: F.xxhash64(w)).alias("_grams"))
    stop = [F.lit(w) for w in STOP_WORDS]
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    long = lambda c: c.cast("long")
    return fence(arrays.select(
        *keep,
        long(F.size("_words")).alias("n_words"),
        long(F.char_length(F.array_join("_words", ""))).alias("word_chars"),
        long(F.regexp_count("_text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size("_lines")).alias("n_lines"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("_grams"))).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        long(F.size(F.filter("_words", lambda w: F.lower(w).isin(*stop)))).alias("n_stop_words"),
        long(F.size(F.filter("_words", lambda w: (F.upper(w) == w) & (F.lower(w) != w)))).alias("n_upper_words")))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules as one condition; a ratio over nothing counts as 0."""
    ok = F.lit(True)
    for r in rules:
        ratio = F.coalesce(F.try_divide(F.col(r.numerator).cast("double"), F.col(r.denominator).cast("double")), F.lit(0.0))
        ok = ok & ((F.col("n_words") < r.min_words) | ratio.between(r.low, r.high))
    return ok


def base_failed() -> Column:
    """Too short, or over a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def filter_by_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass every rule, with their own columns only."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                         F.col(text).alias("_body"))
    judged = quality_metrics(packed, "_body", keep=("_row",))
    return judged.filter(~base_failed() & verdict(rules)).select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    m = quality_metrics(table(spark, base_dir, "documents"), keep=("doc_id",))
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & verdict()).alias("kept"))
