"""Document operators against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tidewell.llm import language, mixture, neardup, packing, quality, token_counts, toxicity
from tidewell.llm.components import components, stars
from tidewell.llm.text import tokenizer_file

from .conftest import invented

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_quality_counts(odd_docs, odd_rows):
    def expected(text):
        words = (text or "").encode().split()
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen, covered = Counter(grams), set()
        for i, g in enumerate(grams):
            covered |= set(range(i, i + 5)) if seen[g] > 1 else set()
        lines = [x for x in (text or "").split("\n") if x.split()]
        return len(words), len(covered), len(lines) - len(set(lines)), sum((text or "").count(c) for c in "#*$%&|<>")

    repeated = [(1, invented(7, 20) + "\n" + invented(7, 20) + "\nx " + invented(7, 20), None, None, None, None)]
    docs = odd_docs.union(odd_docs.sparkSession.createDataFrame(repeated, odd_docs.schema))
    got = quality.quality_metrics(docs).select("n_words", "n_repeat_words", "n_dup_lines", "n_symbols").collect()
    assert sorted(map(tuple, got)) == sorted(expected(r[1]) for r in odd_rows + repeated)


def test_quality_filter_keeps_columns(odd_docs, no_docs):
    kept = quality.filter_by_quality(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2, 9} and kept.where("text is null").count() == 0
    assert quality.filter_by_quality(no_docs).count() == 0


@needs_tokenizers
def test_token_counts_match_the_library(odd_docs, odd_rows, no_docs):
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = token_counts.count_tokens(odd_docs, tokenizer_file("piece_bpe_32k.model"), keep=()).collect()
    expected = [(len((r[1] or "").encode()), len(sp.encode(r[1] or ""))) for r in odd_rows]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert token_counts.count_tokens(no_docs, tokenizer_file("piece_bpe_32k.model")).count() == 0


@needs_tokenizers
def test_packing_round_trip(odd_docs, odd_rows, no_docs):
    import tokenizers
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    docs = odd_docs.withColumn("row", F.xxhash64("doc_id", F.rand(1)))
    pieces = packing.pack(packing.tokenized_pieces(docs.select("doc_id", "text"), path, size=64), 64).collect()
    bins, ids = defaultdict(list), defaultdict(list)
    for p in pieces:
        bins[p.sequence_id].append((p.offset, p.length))
        if p.doc_id not in (9, None):
            ids[p.doc_id].append((p.start, bytes(p.ids)))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    for r in odd_rows:
        if r[0] in ids:
            expected = np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
            assert b"".join(x for _, x in sorted(ids[r[0]])) == expected
    assert packing.pack(packing.tokenized_pieces(no_docs, path)).count() == 0


def test_two_documents_replace_the_smallest():
    bins = packing.plan_bins({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    assert sorted(bins[0][0]) == [15, 25, 60]
    assert sum(n * k for used, k in bins for n in used.values()) == 4


@pytest.mark.parametrize("similarity, tile", [(80, 512), (85, 512), (80, 7)])
def test_near_duplicates_match_all_pairs(spark, odd_docs, odd_rows, similarity, tile, monkeypatch):
    for size in ("TILE", "LIST_TILE", "CHUNK"):
        monkeypatch.setattr(neardup, size, tile)
    original = invented(11, 200).split()
    rows = list(odd_rows)
    for i in range(60):  # copies with more and more words changed
        words = list(original)
        for k in range(i // 6):
            words[(k * 23 + i) % 200] = f"new{i}"
        rows.append((100 + i, " ".join(words), None, None, None, None))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, top = [shingles(r[1]) for r in rows], list(range(len(rows)))
    key = lambda i: -1 if rows[i][0] is None else rows[i][0]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= similarity * len(a | b) and key(top[j]) < key(top[i]):
                    top[i], changed = top[j], True
    got = neardup.near_duplicates(spark.createDataFrame(rows, odd_docs.schema), similarity).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (rows[i][0], len(sets[i]), rows[top[i]][0]) for i in range(len(rows)) if rows[i][0] is not None)


def test_similar_texts_with_few_equal_minima_are_linked(spark, odd_docs):
    # Two changed words in a hundred: similarity 0.81, and by bad luck fewer equal minima than most such pairs.
    def pair(i):
        words = [f"w{i}x{k}" for k in range(100)]
        return " ".join(words), " ".join("new" if k in (30, 60) else w for k, w in enumerate(words))

    agree = lambda a, b: (neardup.signature(neardup.shingles(a.encode())) == neardup.signature(neardup.shingles(b.encode()))).sum()
    a, b = next(p for p in map(pair, range(100_000)) if 37 <= agree(*p) < 42)
    rows = [(1, a, None, None, None, None), (2, b, None, None, None, None)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, odd_docs.schema), 80).collect()
    assert [r.component_id for r in got] == [1, 1]
    assert (neardup.matches_needed(85), neardup.matches_needed(80)) == (42, 37)


def test_dropping_copies_goes_by_rows_not_ids(spark, odd_docs):
    import corpus_pipeline
    one, two, three = (invented(i, 80) for i in (21, 22, 23))
    rows = [(7, one), (7, two), (5, two), (None, three), (None, three), (None, one), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], odd_docs.schema)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (5, two), (None, three), (8, None), (8, None)], key=str)


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rows = [(i, invented(i, 5 + i % 40), None, ["a", "b", None][i % 3], None, None) for i in range(900)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    got = mixture.mix(docs).selectExpr("source", "_size", "_source_size", "_target", "size(_draws) as n", "_draws").collect()
    total = sum(r._size for r in got)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in got if r.source == source]
        assert own[0]._target == pytest.approx(total * weight / 8)
        assert sum(r.n * r._size for r in own) == pytest.approx(own[0]._target, rel=0.02)
    assert max(r.n for r in got) <= 3
    again = mixture.mix(docs.repartition(7)).selectExpr("sum(hash(doc_id, _draws)) as h").first()
    assert again == mixture.mix(docs).selectExpr("sum(hash(doc_id, _draws)) as h").first()
    assert mixture.mixed_rows(odd_docs).columns == odd_docs.columns
    assert mixture.mixed_rows(no_docs).count() == 0


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    other = lambda i: invented(i, 40).replace("ba", "sch").replace("ke", "ung")
    rows = [(i, invented(i, 40) if i % 2 else other(i), "aa" if i % 2 else "bb", None, None, None) for i in range(200)]
    model = language.train(spark.createDataFrame(rows[:150], odd_docs.schema))
    got = language.identify(spark.createDataFrame(rows[150:], odd_docs.schema), model, keep=("lang",)).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert found[3] == found[4] == found[5] == "und" != found[6]
    assert language.identify(odd_docs, language.train(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    # Made-up insults, one of them never seen in this form in training.
    text = lambda i: invented(i, 60) + (f" {['vexgob', 'zwurp'][i % 2]} vexgob zwurp" if i % 4 == 0 else "")
    model = toxicity.fit([text(i) for i in range(400)], np.arange(400) % 4 == 0)
    rows = [(i, text(i).replace("vexgob", "vexigob"), None, None, None, None) for i in range(400, 480)]
    got = toxicity.score(spark.createDataFrame(rows, odd_docs.schema), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd_docs, model).collect())
    nothing = toxicity.train(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(odd_docs, nothing).where("score >= 0.5").count() == 0


def _grouped(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.chunk].append((r.part, r.n, bytes(r.counts)))
    return groups


def test_folds_follow_crc32(spark):
    row = spark.range(5).select("id", language.held_out(F.col("id")).alias("h")).collect()
    assert [r.h for r in row] == [zlib.crc32(str(r.id).encode()) % 3 == 1 for r in row]


def test_common_passages_bring_no_unrelated_texts_together(spark):
    # Every text is made of passages that other texts have too, but no two texts are alike.
    passages = [invented(i, 30) for i in range(100)]
    texts = [" ".join(random.Random(i).sample(passages, 8)) for i in range(200)]
    signatures = [bytearray(neardup.signature(neardup.shingles(t.encode())).tobytes()) for t in texts]
    sets = spark.createDataFrame(list(enumerate(signatures)), "rep long, signature binary")
    assert neardup._posting_lists(sets, neardup.matches_needed(85)).count() < 200
    assert [neardup.postings_shared(n) for n in (42, 37, 20)] == [(2, 10), (2, 5), (1, 20)]


@needs_tokenizers
def test_new_words_are_encoded_as_by_the_library(monkeypatch):
    import tokenizers
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "MEMO", 50)
    with open(path, "rb") as f:
        ids = packing.WordIds(f.read())
    # Made-up words with odd characters, and some that come again after being forgotten.
    odd = ["it's", "<|endoftext|>", "a<|endoftext|>b", "x" * 60, "Ñandú,", "漢字", "\x1c", "\x7f", "a b", "İx", "¡42!?", "'s's", "aaaaaaa", "½²"]
    for i in range(12):
        words = {w.encode() for w in [*odd[i % 2::2], *invented(i % 5, 40).split()]}
        found = ids.of(words)
        assert len(found) < 200
        for w in words:
            assert np.frombuffer(found[w], "<u4").tolist() == library.encode(w.decode(), add_special_tokens=False).ids, w


def test_lists_of_the_same_sets_give_each_link_once():
    same = np.zeros(neardup.COORDINATES, np.uint32).tobytes()
    rows = [(posting, 0, 0, rep, same) for posting in range(20) for rep in random.Random(posting).sample(range(10), 10)]
    links = neardup._collisions(42)(pa.table(dict(zip(("posting", "lo", "hi", "rep", "signature"), map(list, zip(*rows))))))
    assert links.to_pydict() == {"a": [0] * 9, "b": list(range(1, 10))}
    a, b = stars(np.array([5, 9, 3, 7, 2]), np.array([9, 3, 4, 8, 2]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 4), (3, 5), (3, 9), (7, 8)]


def test_texts_are_not_shuffled_to_find_few_copies(spark, odd_docs, monkeypatch, capsys):
    import corpus_pipeline
    monkeypatch.setattr(neardup, "components", lambda links: (links.explain(), components(links))[1])
    texts = [invented(i, 80) for i in range(100)]
    rows = [(i, t + end, None, None, None, None) for i, t in enumerate(texts) for end in ("", " more")]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "100k")
    try:
        kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, odd_docs.schema), "")
        kept.explain()
        assert kept.count() == 100
    finally:
        spark.conf.set(threshold, before)
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert "LeftSemi" in plans[-2] and "LeftAnti" in plans[-1]
    assert "SortMergeJoin" not in plans[-2] + plans[-1]
