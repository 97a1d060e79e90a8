"""Fill-in-the-middle texts against a plain cut by regular expression."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tidewell.llm import infilling
from tidewell.llm.automaton import Memo

from .conftest import invented


def plain_cut(doc_id, text):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_plain_scan(spark, odd_docs, odd_rows, no_docs):
    shared = invented(50, 400)
    texts = ["É" * 3000, "a" * 5000, "<S", "x<P>y", "漢字 " * 900, "a1b2 " * 700, "\n", "<S>" * 2, "😀b" * 400, shared[7:], "é" + shared]
    rows = odd_rows + [(100 + i, t, None, None, None, None) for i, t in enumerate(texts * 6)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, odd_docs.schema))
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    expected = [(r[0], *plain_cut(r[0], r[1] or "")) for r in rows]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(no_docs).count() == 0


def test_shared_passages_give_shared_chunks():
    import numpy as np
    shared = invented(3, 3000).encode()
    seen = []

    def noted(chunk):
        seen.append(chunk)
        return infilling.summary(chunk)

    known = Memo(noted, longest=8 * infilling.CHUNK)
    for head in (b"", b"another beginning "):
        data = head + shared
        infilling.Counted(data, infilling.borders(np.frombuffer(data, np.uint8)).tolist(), known)
    assert len(seen) > 20 and len(seen) == len(set(seen))
