"""Fill-in-the-middle training texts, cut between tokens.

A text's tokens here are runs of ASCII letters and single other characters. A
rolling hash cuts each text into chunks where its content says so, so shared
passages give the same chunks wherever they stand. What a chunk holds (its
tokens and characters, and whether letters touch its borders) is kept in a
memo under the chunk's own bytes, so a hit is a proven one. The summaries add
up along the text; letters on both sides of a border are one token. Two cuts
are then found by the sums, and only the chunks they fall in are read closely.

Defined cases: null and empty texts, and texts that hold a marker, stay as
they are; a null key counts as an empty one; texts of any length are read
whole; rows with equal keys are cut by equal draws; an empty table gives an
empty one; other columns are ignored unless they are kept.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from .automaton import Memo
from .text import table

#: Before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A border falls after about one in so many bytes, chosen by the last eight.
CHUNK = 512
FACTOR = 0x9E3779B1

_LETTER, _OTHER, _WITHIN = b"L", b"X", bytes(range(0x80, 0xC0))
_CLASS = bytes(_LETTER[0] if chr(b).isalpha() and b < 128 else _OTHER[0] for b in range(256))


def borders(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a rolling hash of the eight bytes before
    them cuts; never within a character."""
    h = data.astype(np.uint32)
    for width in (1, 2, 4):  # a polynomial hash of twice as many bytes each time
        h = h[:-width] * np.uint32(pow(FACTOR, width, 1 << 32)) + h[width:]
    at = np.flatnonzero(h * np.uint32(FACTOR) < np.uint32((1 << 32) // CHUNK)) + 8
    at = at[at < len(data)]
    return at[data[at] & 0xC0 != 0x80]


def summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """A chunk's tokens and characters, and whether letters begin and end it."""
    kinds = chunk.translate(_CLASS, _WITHIN)
    runs = kinds.count(_OTHER + _LETTER) + kinds.startswith(_LETTER)
    return kinds.count(_OTHER) + runs, len(kinds), kinds.startswith(_LETTER), kinds.endswith(_LETTER)


class Counted:
    """A text with running sums of its chunks' tokens and characters."""

    def __init__(self, text: bytes, cuts: list[int], known: Memo):
        self.text, self.places, self.tokens, self.chars = text, [0, *cuts, len(text)], [0], [0]
        tokens = chars = 0
        self.open = [False]  # whether letters end what stands before each place
        for a, b in pairwise(self.places):
            n, size, begins, ends = known[text[a:b]]
            tokens += n - (begins and self.open[-1])
            chars += size
            self.tokens.append(tokens)
            self.chars.append(chars)
            self.open.append(ends if size else self.open[-1])

    def start_of(self, token: int) -> tuple[int, int]:
        """Where a token starts, in bytes and in characters."""
        if token >= self.tokens[-1]:
            return len(self.text), self.chars[-1]
        k = bisect_right(self.tokens, token) - 1
        part = np.frombuffer(self.text, np.uint8, self.places[k + 1] - self.places[k], self.places[k])
        heads = np.flatnonzero(part & 0xC0 != 0x80)
        letters = ((part[heads] | 32) - 97) < 26
        starts = ~letters | np.concatenate([[not self.open[k]], ~letters[:-1]])
        char = int(np.flatnonzero(starts)[token - self.tokens[k]])
        return self.places[k] + int(heads[char]), self.chars[k] + char


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: tuple[str, ...] = ("doc_id",),
                   seed: int = 1, share: int = 90, suffix_first: int = 20,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The columns in ``keep`` with ``n`` (tokens), ``form`` (plain, psm or
    spm), ``prefix_chars``, ``middle_chars`` and ``output``.

    Of all texts ``share`` per cent are rearranged, and of these
    ``suffix_first`` per cent with the suffix first. The draws come from the
    SHA-256 of ``seed:key``, so reruns agree."""
    before, after, middle = (m.encode() for m in markers)
    source = docs.select(*keep, F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key"),
                         F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = StructType([*source.select(*keep).schema.fields])
    for name, kind in (("n", LongType()), ("form", StringType()), ("prefix_chars", LongType()),
                       ("middle_chars", LongType()), ("output", StringType())):
        schema = schema.add(name, kind)

    def rearranged(whole: Counted, name: str) -> tuple:
        n, digest = whole.tokens[-1], hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
        one, two, changed, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        data = whole.text
        if not data or changed % 100 >= share or any(m in data for m in (before, after, middle)):
            return n, "plain", None, None, data
        (a, chars), (b, upto) = (whole.start_of(x) for x in sorted((one % (n + 1), two % (n + 1))))
        if order % 100 < suffix_first:
            return n, "spm", chars, upto - chars, b"".join((after, data[b:], before, data[:a], middle, data[a:b]))
        return n, "psm", chars, upto - chars, b"".join((before, data[:a], after, data[b:], middle, data[a:b]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(summary, most=50_000, longest=8 * CHUNK)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(start, 500), []
                for name, t in zip(batch.column("_key").to_pylist(), batch.column("_text")):
                    data = t.as_buffer().to_pybytes()
                    cuts = borders(np.frombuffer(data, np.uint8)).tolist() if len(data) > 8 else []
                    rows.append(rearranged(Counted(data, cuts, known), name))
                n, form, prefix, between, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(between, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())], names=schema.names)

    return source.mapInArrow(cut, schema)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged. No marker can begin inside
    a part and end outside it, so the first match of each is the one set."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    first, second, last = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, last, second)).when(form == "spm", F.concat(second, last, first)).otherwise(output)


def document_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was cut, with checksums of the rearranged text and
    of the text restored from it."""
    made = fill_in_middle(table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
