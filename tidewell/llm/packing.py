"""Best-two-fit packing of tokenized documents into sequences of fixed length.

Documents are interchangeable by length, so the bins are planned on the
histogram of lengths, which has no more rows than a sequence has tokens. A bin
is filled greedily from the longest length down. Then its smallest document
gives way to two unpacked ones if they fill the widened gap more tightly. The
same bin is repeated while its lengths last. Each row then looks up its place
by its rank among the rows of its length.

Defined cases: a null text is an empty document, which still has its end
token; only documents longer than a sequence are cut, and their last piece may
be shorter; equal lengths and repeated rows are told apart by their rank; an
empty table gives no sequences; other columns are passed through by ``pack``.
"""

from __future__ import annotations

import functools
import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from ..sources.staging import staged
from .merges import Merges
from .text import table, tokenizer_file

SEQUENCE = 2048
SALTS = 256
LAST = "</w>"
#: Words whose ids a task holds, and the longest that are merged together.
MEMO = 300_000
LONGEST = 48
#: Bytes of text whose words are looked up at once.
SLICE = 1 << 19


class WordIds:
    """Token ids of words, as packed little-endian 32-bit numbers.

    The new words of many texts are encoded together. Short words of Latin
    letters, whose normal form needs no more than lower-casing, are cut into
    pieces and merged at once. Other words, and words that hold a special
    token, are left to the tokenizer itself.
    """

    def __init__(self, model: bytes):
        import regex
        import tokenizers
        self.ids, self.older = {}, {}
        self.library = tokenizers.Tokenizer.from_str(model.decode())
        spec = json.loads(model)
        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # Two borders, between pieces and between words, which hold neither character.
        self.border = max(ids.values()) + 1
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in pairs], self.border)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        symbol = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.symbols = np.array([[ids[symbol[b] + last] for b in range(256)] for last in ("", LAST)])
        self.symbols[:, ord("\n")], self.symbols[:, ord(" ")] = self.border, self.border + 1
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)").search
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ").findall
        self.latin = regex.compile(r"[\x00-\x7e¡-įĲ-ž]*").fullmatch

    def of(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of these words, among others. When too many are held, words
        that do not recur are forgotten."""
        if len(self.ids) > MEMO:
            self.ids, self.older = {}, self.ids
        new = words.difference(self.ids)
        again = self.older.keys() & new
        self.ids.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        special = self.special if self.special(b" ".join(new).decode()) else lambda text: False
        # Words of ASCII letters are one piece each, like other words of letters.
        letters, others = [], []
        if special is not self.special:
            letters = [word for word in filter(bytes.isalpha, new) if len(word) <= LONGEST]
            new.difference_update(letters)
        for word in new:
            text = word.decode()
            if len(text) > LONGEST or not (text.isascii() or self.latin(text)) or special(text):
                self.ids[word] = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                (letters if text.isalpha() else others).append(word)
        text = lambda some: b" ".join(some).decode().lower()
        if letters:
            self.ids.update(zip(letters, self._encode(text(letters))))
        if others:
            self.ids.update(zip(others, self._encode("\n".join(self.pieces(text(others))))))
        return self.ids

    def _encode(self, text: str) -> list[bytes]:
        """The ids of words with a blank between them, whose pieces are on lines of their own."""
        data = np.frombuffer(f"\n{text}\n".encode(), np.uint8)
        border = (data == ord("\n")) | (data == ord(" "))
        last = np.append(border[1:], False).astype(np.int64)
        found = self.merges.apply(self.symbols[last, data])
        found = found[found != self.border]
        blanks, packed = (4 * np.flatnonzero(found > self.border)).tolist(), found.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *(x + 4 for x in blanks)], [*blanks, len(packed)])]


@functools.lru_cache(maxsize=2)
def _word_ids(model: bytes) -> WordIds:
    return WordIds(model)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``SLICE`` bytes of text."""
    ends = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.slice(lo, hi - lo)


def tokenized_pieces(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     size: int = SEQUENCE) -> DataFrame:
    """Each document's token ids and end token 0, cut into pieces of at most
    ``size``: the columns in ``keep``, ``piece``, ``start``, ``length`` and
    ``ids`` (packed little-endian 32-bit numbers)."""
    with open(tokenizer, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = StructType([*source.select(*keep).schema.fields])
    for name, kind in (("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids", BinaryType())):
        schema = schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(model.value)
        for whole in batches:
            for batch in _slices(whole):
                rows, piece, start, length, ids = [], [], [], [], []
                texts = [t.as_buffer().to_pybytes().split() for t in batch.column("_text")]
                ids_of = word_ids.of(set().union(*texts)).__getitem__
                for row, words in enumerate(texts):
                    all_ids = b"".join(map(ids_of, words)) + b"\0\0\0\0"
                    for k, lo in enumerate(range(0, len(all_ids), 4 * size)):
                        part = all_ids[lo:lo + 4 * size]
                        rows.append(row)
                        piece.append(k)
                        start.append(lo // 4)
                        length.append(len(part) // 4)
                        ids.append(part)
                held = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*held, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())], names=[*keep, "piece", "start", "length", "ids"])

    return source.mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[Counter, int]]:
    """Bins as (how often each length occurs, how many such bins)."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = []
    while left.any():
        free = left.copy()
        longest = int(np.flatnonzero(free)[-1])
        free[longest] -= 1
        held, gap = [longest], size - longest
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            held.append(int(fits[-1]))
            free[held[-1]] -= 1
            gap -= held[-1]
        while gap and len(held) > 1:
            smallest = held[-1]
            two = _best_two(free, gap + smallest)
            if sum(two) <= smallest:
                break
            free[smallest] += 1
            held = sorted([*held[:-1], *two], reverse=True)
            for x in two:
                free[x] -= 1
            gap += smallest - sum(two)
        used = Counter(held)
        times = min(int(left[x]) // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * times
        bins.append((used, times))
    return bins


def _best_two(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """The two free lengths with the largest sum of at most ``gap``."""
    have = np.flatnonzero(free[:gap + 1])
    if not have.size:
        return ()
    below = np.zeros(gap + 1, np.int64)
    below[have] = have
    below = np.maximum.accumulate(below)
    second = below[gap - have]
    lone = (second == have) & (free[have] < 2)
    second[lone] = below[have[lone] - 1]
    sums = np.where(second > 0, have + second, 0)
    best = int(sums.argmax())
    return (int(have[best]), int(second[best])) if sums[best] else ()


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    The rows are written once with a number each. Their rank within a length
    is taken in salted groups, so that a length that very many rows share is
    spread over many tasks.
    """
    spark = pieces.sparkSession
    rows = staged(pieces.withColumn("_salt", F.monotonically_increasing_id() % SALTS), "packing")
    groups = rows.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, taken, sequence = [], Counter(), 0
    for used, times in plan_bins(counts, size):
        offset = 0
        for length in sorted(used.elements(), reverse=True):
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")
    by_length = Window.partitionBy("length").orderBy("_salt")
    before = groups.select("length", "_salt", (F.sum("_n").over(by_length) - F.col("_n")).alias("_before"))
    in_group = Window.partitionBy("length", "_salt").orderBy(F.lit(0))
    ranked = (rows.withColumn("_rank", F.row_number().over(in_group) - 1).join(before, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan has a few rows for each length up to the sequence length.
    found = ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                        & (ranked["_rank"] >= places["_from"]) & (ranked["_rank"] < places["_to"]))
    return found.select(*[ranked[c] for c in pieces.columns],
                        (F.col("_shift") + F.col("_rank")).alias("sequence_id"), F.col("offset"))


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = tokenized_pieces(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
