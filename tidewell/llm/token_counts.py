"""Token counts by a transducer compiled from a tokenizer's vocabulary.

A text is cut where no token can span the cut: before a run of blanks, around
line ends and between letters and other signs. Each chunk then starts in the same state, so its map from
entry state to exit state and emitted tokens is constant, maps compose by
adding their counts, and the prefix sums give the position of every chunk in
the text's token sequence.

Defined cases: a null text counts as empty; an empty text has no tokens;
strings that look like special tokens are ordinary text; texts of any length
are read whole in one pass; repeated rows are counted one by one. Other
columns are ignored.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from .automaton import Memo, Transducer
from .text import table, tokenizer_file

#: Letters with the blanks before them, other signs with theirs, or a line end.
LETTERS = r"[^\W\d_¹²³]"
CHUNKS = re.compile(rf"▁*{LETTERS}+|▁*(?:(?!{LETTERS})[^▁\n])+|▁+|\n")


@functools.lru_cache(maxsize=2)
def _chunk_counts(model: bytes) -> Memo:
    """Tokens of a chunk under a sentencepiece BPE model with byte fallback."""
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(sp.get_piece_size())
    rank = {sp.id_to_piece(i): -sp.get_score(i) for i in ids
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
    if any(CHUNKS.findall(p) != [p] for p in rank):
        raise ValueError("a piece of this model spans the places where texts are cut")
    machine = Transducer(rank, lambda a, b: rank.get(a + b), unknown=lambda c: len(c.encode()))
    return Memo(machine.count)


def token_ends(text: str, counts: Memo) -> list[int]:
    """Tokens up to the end of each chunk: the prefix sums of the chunk maps."""
    return list(accumulate(map(counts.__getitem__, CHUNKS.findall("▁" + text.replace(" ", "▁"))))) if text else []


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = StructType([*source.select(*keep).schema.fields]).add("n_bytes", LongType()).add("n_tokens", LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _chunk_counts(model.value)
        for batch in batches:
            texts = batch.column("_text")
            ends = (token_ends(t.as_py(), counts) for t in texts)
            n = pa.array([e[-1] if e else 0 for e in ends], pa.int64())
            size = pa.compute.cast(pa.compute.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], size, n], names=[*keep, "n_bytes", "n_tokens"])

    return source.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over 4,096 tokens."""
    counted = count_tokens(table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
