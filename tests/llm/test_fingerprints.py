"""Fingerprints against plain comparison of texts."""

from __future__ import annotations

import os.path
import random

import numpy as np
import pytest

from tidewell.llm import fingerprints
from tidewell.llm.fingerprints import Prefixes, fingerprint_of, likeness_of

from .conftest import invented


def test_extensions_are_the_longest():
    r, texts = random.Random(3), []
    for i in range(40):
        texts.append("".join(r.choice("ab漢") for _ in range(20)))
    every = [Prefixes(fingerprint_of(t, places=64)) for t in texts]  # all places of short texts
    for _ in range(3000):
        a, b, i, j = r.randrange(40), r.randrange(40), r.randrange(20), r.randrange(20)
        expected = len(os.path.commonprefix([texts[a][i:], texts[b][j:]]))
        if i in every[a].at and j in every[b].at:
            lengths = [n for n in range(expected + 1) if i + n in every[a].at and j + n in every[b].at]
            assert every[a].extension(i, every[b], j) == max(lengths)


def test_blocks_do_not_show(monkeypatch):
    text = invented(8, 3000) + "é漢"
    whole = fingerprint_of(text)
    monkeypatch.setattr(fingerprints, "BLOCK", 1000)
    assert fingerprint_of(text) == whole


def test_likeness_is_the_shared_part():
    a, b = invented(1, 900), invented(2, 900)
    near = lambda x, y: likeness_of(fingerprint_of(x), fingerprint_of(y))
    assert near(a, a) == near("", "") == 1 and near("", a) == 0 and near(a, b) < 0.02
    assert near(a, a[:len(a) // 2] + b) == pytest.approx(0.5 * len(a) / (0.5 * len(a) + len(b)), abs=0.12)
    assert near(a, "A new beginning. " + a) > 0.85
    assert near(a, a.replace(a.split()[450], "changed", 1)) > 0.8
    assert near("ab" * 4000, "ab" * 4000 + "c") > 0.9


def test_columns(odd_docs, odd_rows, no_docs):
    made = odd_docs.select("text", fingerprints.fingerprint("text").alias("f"))
    got = made.select("text", "f", fingerprints.likeness("f", "f").alias("same")).collect()
    assert {r.same for r in got} == {1.0}
    assert len({r.f for r in got}) == len({r[1] or "" for r in odd_rows})
    assert no_docs.select(fingerprints.fingerprint("text")).count() == 0


def test_prefix_hashes_follow_their_definition():
    codes = np.array([5, 0, 1_114_112, 7], np.uint64)
    for base in fingerprints.BASES:
        total, expected = 0, [0]
        for i, c in enumerate(codes.tolist()):
            total = (total + c * base ** i) % fingerprints.PRIME
            expected.append(total)
        assert fingerprints.prefix_hashes(codes, base).tolist() == expected
