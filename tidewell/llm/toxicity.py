"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel of two words counts the letter subsequences they share, within
short windows and with a penalty for each letter left out. So an insult with a
letter inserted, a new ending or a sign between its letters still resembles
the plain one. A sentence is as toxic as the words in it, and labels stand for
whole texts. Training therefore first looks for witnesses: words with
subsequences that toxic texts have far more often. The machine separates these
from the words of clean texts, in the space of a few landmark words (Nyström's
method). For scoring, landmarks and their coefficients are folded into one
weight for each subsequence. A text's score follows from the number and the
share of its words on the toxic side.

Defined cases: null, empty and blank texts get the score of a text without
toxic words; texts of any length are read whole; with labels of one kind only,
nothing is toxic; repeated rows get equal scores; other columns are ignored.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from .neardup import shingles, signature
from .text import fold, table

#: Positions of the letters of a subsequence. Each one skipped costs DECAY.
PATTERNS = ((0, 1, 2), (0, 2, 3), (0, 1, 3), (0, 2, 4), (0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4), (0, 2, 4, 6))
DECAY = 0.7
BITS = 20
LANDMARKS = 160
SAMPLE_TOXIC = 1500
SAMPLE_CLEAN = 3000
#: The longest text that is learned from.
SAMPLE_CHARS = 30_000
#: Log-likelihood ratio from which a subsequence marks toxic texts. Chance
#: reaches it once in some ten million subsequences.
EVIDENCE = 28.0
#: How much more often toxic texts must have it among their distinct words.
RATIO = 6.0
CLEAN_WORDS = 1000
KNOWN_WORDS = 400_000
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[]_`{|}~¡¿"


def subsequences(words: list[str], heads: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern: the index of the word, the subsequence's hash and the
    weight of the pattern. A blank before and after a word marks its ends.
    Equal letters have equal hashes whatever was skipped. With ``heads``, only
    four signs from a word's start on count, and what was skipped matters."""
    c = np.frombuffer(f" {' '.join(words)}      ".encode("utf-32-le"), np.uint32)
    blank = c == 32
    upto = np.concatenate([[0], np.cumsum(blank)])
    n = len(c) - 6
    for k, p in enumerate(PATTERNS):
        inside = upto[p[-1]:n + p[-1]] == upto[1:n + 1]  # no blank but at the ends
        if heads:
            inside &= blank[:n] & (len(p) == 4)
        at = np.flatnonzero(inside)
        h = np.full(len(at), (0x3C6EF372 * (9 + k if heads else len(p))) & 0xFFFFFFFF, np.uint32)
        for i in p:
            h = (h + c[at + i]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        yield upto[at + 1] - 1, h, DECAY ** (p[-1] + 1 - len(p))


@dataclass
class Toxicity:
    """Weights of the subsequences in a hash table with its keys, the border,
    and the logistic model of a text."""
    keys: np.ndarray
    weights: np.ndarray
    border: float
    text: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        total, norm = np.zeros(len(words)), np.full(len(words), 1e-9)
        for word, h, weight in subsequences(words):
            slot = h >> np.uint32(32 - BITS)
            total += weight * np.bincount(word, np.where(self.keys[slot] == h, self.weights[slot], 0), len(words))[:len(words)]
            norm += weight ** 2 * np.bincount(word, minlength=len(words))[:len(words)]
        return total / np.sqrt(norm) - self.border


def _features(toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    share = toxic / np.maximum(words, 1)
    return np.stack([np.ones(len(toxic)), np.minimum(share, 0.03) * 100, np.log1p(np.minimum(toxic, 8))], axis=1)


def _plain(text: str) -> list[str]:
    """The words of a text; equal words share their memory."""
    return [sys.intern(w) for x in text.lower().split() if (w := x.strip(EDGES))]


def _separate(points: np.ndarray, side: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A linear support vector machine by averaged subgradient steps; both
    sides weigh the same."""
    w, mean, cost = np.zeros(points.shape[1]), np.zeros(points.shape[1]), 1e-4
    weight = np.where(side > 0, 0.5 / (side > 0).mean(), 0.5 / (side < 0).mean())
    for step in range(1, 3001):
        i = rng.integers(0, len(points), 256)
        wrong = side[i] * (points[i] @ w) < 1
        w = w * (1 - 1 / (step + 10)) + (points[i][wrong] * (side[i] * weight[i])[wrong, None]).sum(axis=0) / (256 * cost * (step + 10))
        w *= min(1.0, 1 / np.sqrt(cost) / max(np.linalg.norm(w), 1e-12))
        mean += w if step > 1500 else 0
    return mean / 1500


def _originals(texts: list[str]) -> list[int]:
    """The texts that are no near copy of an earlier one. Copies would make
    the rare words of their original look typical of its label."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        minima = set(enumerate(signature(shingles(text.encode())).tolist()))
        if 3 * len(minima & seen) < len(minima):
            kept.append(i)
        seen |= minima
    return kept


def _telling(split: list[list[str]], toxic: np.ndarray) -> np.ndarray:
    """Hashes of the subsequences that toxic texts have far more often. Only
    those that several toxic texts have are counted in the clean ones."""
    def counted(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes = [h for _, h, _ in subsequences(sorted(set(words)), heads=True)]
        return np.unique(np.concatenate(hashes) >> np.uint32(8), return_counts=True)

    sides = [[t for t, label in zip(split, toxic) if t and label == side] for side in (False, True)]
    if not sides[1]:
        return np.empty(0, np.uint32)
    often, texts = np.unique(np.concatenate([counted(t)[0] for t in sides[1]]), return_counts=True)
    often = often[texts > 3]
    seen, rate = np.zeros((2, len(often))), np.zeros((2, len(often)))
    for side in (0, 1):
        for words in sides[side]:
            found, times = counted(words)
            _, at, among = np.intersect1d(often, found, assume_unique=True, return_indices=True)
            seen[side, at] += 1
            rate[side, at] += times[among]
    variety = [sum(len(set(t)) for t in side) for side in sides]
    n = np.array([(~toxic).sum(), toxic.sum()])
    share, expected = seen[1] / seen.sum(axis=0), n[1] / n.sum()
    gain = lambda count, part, base: count * np.log(np.maximum(part, 1e-12) / base)
    sure = 2 * (gain(seen[1], share, expected) + gain(seen[0], 1 - share, 1 - expected)) * (share > expected)
    sure = often[(sure > EVIDENCE) & (rate[1] * variety[0] > RATIO * rate[0] * variety[1])]
    # Full hashes of the subsequences with evidence, so that none of the many
    # rare words is a witness by a shared slot.
    marked = [h[np.isin(h >> np.uint32(8), sure)] for words in sides[1] for _, h, _ in subsequences(sorted(set(words)), heads=True)]
    full, times = np.unique(np.concatenate(marked), return_counts=True)
    return full[times > 3]


def fit(texts: list[str], toxic: np.ndarray) -> Toxicity:
    """Learn from texts and their labels (a bounded sample, on the driver)."""
    kept = _originals(texts)
    texts, toxic = [texts[i] for i in kept], toxic[kept]
    none = Toxicity(np.zeros(1 << BITS, np.uint32), np.zeros(1 << BITS, np.float32), 1.0, np.array([-4.0, 0.0, 0.0]))
    rng, split = np.random.default_rng(0), [_plain(t) for t in texts]
    if toxic.all() or not toxic.any():
        return none
    index = {w: i for i, w in enumerate(sorted({w for t in split for w in t}))}
    vocabulary = list(index)
    telling = _telling(split, toxic)
    worst = np.zeros(len(vocabulary), bool)
    for word, h, _ in subsequences(vocabulary, heads=True):
        worst[word[np.isin(h, telling) & (word < len(vocabulary))]] = True
    held, n = np.zeros((2, len(vocabulary))), np.array([(~toxic).sum(), toxic.sum()])
    for words, label in zip(split, toxic):
        held[int(label), [index[w] for w in set(words)]] += 1
    worst &= held[1] / n[1] > RATIO * held[0] / n[0]
    bad = [i for words, label in zip(split, toxic) if label for w in sorted(set(words)) if worst[i := index[w]]]
    clean = np.array([index[w] for words, label in zip(split, toxic) if not label for w in words])
    if not bad or not len(clean):
        return none
    good = [i for i in rng.choice(clean, min(12000, len(clean)), replace=False) if not worst[i]]
    common = [i for i, _ in Counter(bad).most_common(LANDMARKS // 2)]
    bad = list(rng.choice(bad, min(3000, len(bad)), replace=False))
    words, side = [vocabulary[i] for i in bad + good], np.array([1] * len(bad) + [-1] * len(good))
    marks = [vocabulary[i] for i in [*common, *rng.permutation(good)[:LANDMARKS // 2]]]

    columns = np.unique(np.concatenate([h for w, h, _ in subsequences(marks)]))

    def dense(part: list[str]) -> np.ndarray:
        out, norm = np.zeros((len(part), len(columns)), np.float32), np.full(len(part), 1e-9)
        for word, h, weight in subsequences(part):
            at = np.minimum(np.searchsorted(columns, h), len(columns) - 1)
            hit = (columns[at] == h) & (word < len(part))
            np.add.at(out, (word[hit], at[hit]), weight)
            norm += weight ** 2 * np.bincount(word, minlength=len(part))[:len(part)]
        return out / np.sqrt(norm)[:, None]

    landmarks = dense(marks)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))  # the kernel's inverse root spans the landmarks
    points = np.concatenate([dense(words[k:k + 500]) @ landmarks.T for k in range(0, len(words), 500)]) @ root
    w = _separate(np.hstack([points, np.ones((len(points), 1))]), side, rng)
    keys, weights, found = none.keys.copy(), none.weights.copy(), landmarks.T @ (root @ w[:-1])
    by_size = np.argsort(np.abs(found), kind="stable")  # of two in one slot the larger stays
    keys[columns[by_size] >> np.uint32(32 - BITS)] = columns[by_size]
    weights[columns[by_size] >> np.uint32(32 - BITS)] = found[by_size]
    model = Toxicity(keys, weights, -w[-1], none.text)
    # The border leaves at most one in CLEAN_WORDS words of clean texts above it.
    scores = model.word_scores(vocabulary)
    above = max(0.0, float(np.quantile(scores[clean], 1 - 1 / CLEAN_WORDS)))
    model.border += above
    flagged = scores > above
    counts = np.array([sum(flagged[index[w]] for w in t) for t in split], float)
    x, y, b = _features(counts, np.array([len(t) for t in split], float)), toxic.astype(float), np.zeros(3)
    for _ in range(25):  # Newton steps of a ridge-bound logistic regression
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * b)
    model.text = b
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> Toxicity:
    """Fit on at most about ``SAMPLE_TOXIC`` toxic and ``SAMPLE_CLEAN`` clean
    labelled texts of up to ``SAMPLE_CHARS`` characters, chosen by hash of the key."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), (F.col(label) == 1).alias("_toxic"))
    n = {r["_toxic"]: r["n"] for r in known.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("_toxic"), min(1.0, SAMPLE_TOXIC / n.get(True, 1))).otherwise(min(1.0, SAMPLE_CLEAN / n.get(False, 1)))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) / float(1 << 20) < share).limit(2 * (SAMPLE_TOXIC + SAMPLE_CLEAN))
    # The sample of keys is bounded by the limit above, and so is the broadcast.
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
            .where(F.length("_text") <= SAMPLE_CHARS).limit(2 * (SAMPLE_TOXIC + SAMPLE_CLEAN)).select("_key", "_text", "_toxic").collect())
    rows.sort(key=lambda r: (r["_key"], r["_text"]))
    return fit([r["_text"] for r in rows], np.array([r["_toxic"] for r in rows], bool))


def score(docs: DataFrame, model: Toxicity, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, ``score`` (0 to 1) and ``toxic_words``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = StructType([*source.select(*keep).schema.fields]).add("score", DoubleType()).add("toxic_words", LongType())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known = shared.value, {}
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                split = [(t.as_py() or "").lower().split() for t in batch.column("_text")]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = list(set().union(*split).difference(known))
                plain = [w.strip(EDGES) for w in new]
                known.update(zip(new, (m.word_scores(plain) > 0).tolist()))
                toxic = np.array([sum(map(known.__getitem__, t)) for t in split], float)
                p = 1 / (1 + np.exp(-_features(toxic, np.array(list(map(len, split)), float)) @ m.text))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(p), pa.array(toxic.astype(np.int64))],
                                                 names=[*keep, "score", "toxic_words"])

    return source.mapInArrow(judge, schema)


def held_out(key: Column) -> Column:
    return fold(key, 5) == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    found = score(docs, train(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words")
