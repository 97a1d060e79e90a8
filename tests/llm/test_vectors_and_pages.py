"""Embeddings against all pairs, and archives through an exact round trip."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from tidewell.llm import embeddings, warc
from tidewell.session import new_run_folder


@pytest.mark.parametrize("tile", [3072, 16])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(240)]
    rows = list(enumerate([*points, points[0], None, [], [0.0] * 16, [float("nan")] * 16, [1.0] + [None] * 15, [1.0, 2.0], [2.0, 4.0]]))
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    links = {i: {j for j in usable if i != j and i in usable and near(usable[i], usable[j])} for i, _ in rows}
    top = {i: i for i, _ in rows}
    for _ in rows:
        top = {i: min([top[i], *(top[j] for j in links[i])]) for i in top}
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(i, len(links[i]), top[i]) for i, _ in rows]
    assert embeddings.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_round_trip(spark):
    html = [f"<p>page {i} with the same words as the others é" * 20 for i in range(60)]
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate([*html, html[3], html[3], None, "", "x" * 200_000])] + [(3, None, html[3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_folder(spark, "archives")
    archives = warc.write_archives(pages, folder)
    got = warc.read_archives(archives, folder).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (i, len((h or "").encode()), digest(h)) for i, _, h in rows)
    full = {r.payload_digest: r for r in got if r.record_type == "response"}
    assert len(full) == len({digest(h) for _, _, h in rows}) == sum(r.record_type == "response" for r in got)
    assert all(r.refers_to == full[r.payload_digest].page_id for r in got if r.record_type == "revisit")
    assert {bytes(r.payload).decode() for r in full.values()} == {h or "" for _, _, h in rows}
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_dictionary_knows_the_heads_of_records(spark):
    rows = [(i, f"http://a.example/{i}", " ".join(str(i * k * k % 9973) for k in range(200))) for i in range(1, 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    words = warc.train_dictionary(pages, "2024-01-01T00:00:00Z")
    assert b"WARC-Payload-Digest: sha1:" in words and b"Content-Type: text/html" in words
