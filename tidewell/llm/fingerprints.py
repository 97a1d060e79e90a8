"""Document fingerprints made of prefix hashes.

A polynomial hash is kept for every prefix of a text, modulo a prime. The hash
of any span is then the difference of two of them, so spans of different texts
compare in one step wherever they stand, and the longest stretch that two
texts share from given places on is found by binary search.

A fingerprint keeps the prefix hashes of a few places only. Most are chosen by
content, as the places before the smallest span hashes, so two texts that
share a passage keep the same places in it. Some are evenly spaced, for texts
that repeat themselves. Short texts keep all places. The likeness of two fingerprints is the part of the longer text that lies in
stretches shared with the other one.

Defined cases: null texts count as empty; equal texts have equal fingerprints
and likeness 1, others less; an empty text is unlike all others; a null fingerprint has
likeness 0; texts of any length are read whole, in blocks.
"""

from __future__ import annotations

import base64
import functools
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

PRIME = (1 << 31) - 1
#: Two bases, so that a hash has 62 bits. Their powers stay below the prime.
BASES = (1_000_003_903, 654_188_429)
PLACES = 24
SPAN = 16
BLOCK = 1 << 17
ENTRY = struct.Struct("<IIII")


@functools.cache
def _powers(base: int) -> np.ndarray:
    """Powers of a base for one block and the span behind it, by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) <= BLOCK + SPAN:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME])
    return powers


def prefix_hashes(codes: np.ndarray, base: int) -> np.ndarray:
    """The hash of each prefix of at most a block of code points, none included."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base)[:len(codes)] % PRIME, out=out[1:])
    return out % PRIME


def _blocks(text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Block by block: where it starts, the hash of the span that starts at
    each place (shorter at the end) and both hashes of the prefix before it."""
    before = [0, 0]
    for lo in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[lo:lo + BLOCK + SPAN - 1].encode("utf-32-le"), np.uint32) + np.uint64(1)
        size = min(BLOCK, len(text) - lo)
        local = [prefix_hashes(codes, base) for base in BASES]
        ends = np.minimum(np.arange(SPAN, size + SPAN), len(codes))
        spans = (local[0][ends] + PRIME - local[0][:size]) * _powers(pow(BASES[0], -1, PRIME))[:size] % PRIME
        shift = [pow(base, lo, PRIME) for base in BASES]
        yield lo, spans, *((b + s * p[:size]) % PRIME for b, s, p in zip(before, map(np.uint64, shift), local))
        before = [(b + s * int(p[size])) % PRIME for b, s, p in zip(before, shift, local)]
    yield len(text), np.array([PRIME], np.uint64), *(np.array([b], np.uint64) for b in before)


def _smallest(spans: np.ndarray, most: int) -> np.ndarray:
    """The first places of the ``most`` smallest different hashes."""
    if len(spans) > 8 * most:  # hashes are spread evenly: look at the low ones first
        low = np.flatnonzero(spans < np.uint64(3 * most * PRIME // len(spans)))
        at = np.unique(spans[low], return_index=True)[1]
        if len(at) >= most:
            return low[at[:most]]
    return np.unique(spans, return_index=True)[1][:most]


def fingerprint_of(text: str, places: int = PLACES) -> str:
    """Entries of place, span hash and two prefix hashes: those chosen by
    content, then evenly spaced ones (without a span) up to the text's end."""
    chosen, even = np.empty((4, 0), np.uint64), []
    step = 1 << (2 * len(text) // places).bit_length()
    *blocks, end = _blocks(text)
    for lo, spans, one, two in blocks:
        at = _smallest(spans, places)
        found = np.stack([at.astype(np.uint64) + np.uint64(lo), spans[at], one[at], two[at]])
        chosen = np.concatenate([chosen, found], axis=1) if lo else found
        chosen = chosen[:, _smallest(chosen[1], places)] if lo else chosen
        at = np.arange(-lo % step, len(spans), step)
        even.append(np.stack([at.astype(np.uint64) + np.uint64(lo), np.full(len(at), PRIME, np.uint64), one[at], two[at]]))
    last = np.array([[end[0]], *end[1:]], np.uint64)
    return base64.b64encode(np.concatenate([chosen, *even, last], axis=1).astype("<u4").tobytes(order="F")).decode()


class Prefixes:
    """The prefix hashes that a fingerprint holds."""

    def __init__(self, fingerprint: str):
        entries = list(ENTRY.iter_unpack(base64.b64decode(fingerprint)))
        self.at = {0: (0, 0)} | {place: hashes for place, _, *hashes in entries}
        self.spans = {span: place for place, span, *_ in sorted(entries) if span != PRIME}
        self.size = entries[-1][0]

    def extension(self, i: int, other: Prefixes, j: int) -> int:
        """How far the texts agree from ``i`` here and ``j`` there on, to the
        last place that both hold. They agree up to some place and never
        after it, which a binary search finds."""
        lengths = sorted(p - i for p in self.at if p > i and p - i + j in other.at)
        shift = [(pow(b, max(j - i, 0), PRIME), pow(b, max(i - j, 0), PRIME)) for b in BASES]

        def differ(length: int) -> bool:
            a, b = zip(self.at[i], self.at[i + length]), zip(other.at[j], other.at[j + length])
            return any(((y - x) * here - (v - u) * there) % PRIME for (x, y), (u, v), (here, there) in zip(a, b, shift))

        n = bisect_left(lengths, True, key=differ)
        return lengths[n - 1] if n else 0


def likeness_of(one: str | None, two: str | None) -> float:
    """The part of the longer text in stretches that both share, 0 to 1."""
    if not one or not two or one == two:
        return float(bool(one) and one == two)
    a, b = Prefixes(one), Prefixes(two)
    shared = upto = 0
    for i, j in [(0, 0), *((i, b.spans[s]) for s, i in a.spans.items() if s in b.spans)]:
        if i >= upto and (length := a.extension(i, b, j)):
            shared, upto = shared + length, i + length
    # Texts made of the same stretches in another order are not equal.
    return min(shared, max(a.size, b.size) - 1) / max(a.size, b.size)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column."""
    return pa.array([fingerprint_of(t.as_py() or "") for t in text], pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """How alike the texts of two fingerprint columns are."""
    return pa.array(map(likeness_of, one.to_pylist(), two.to_pylist()), pa.float64())
