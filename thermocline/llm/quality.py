"""Text quality with naive-Bayes support vectors.

A text is described by which n-grams it contains: byte trigrams of the raw
text, and n-grams of word shapes (case, last character, length, whether a word
repeats one just before). Each indicator is scaled by how much more often it
occurs in good than in bad texts (the log-count ratio of naive Bayes), and a
linear classifier with hinge loss is fitted to the scaled rows by dual
coordinate descent. A logistic curve fitted to held-back margins turns the
result into a score from 0 (bad) to 1 (good).

The classifier is fitted on a bounded sample of labelled texts (``max_texts``
per label); scoring is one pass over whole texts.

Defined results: null and empty texts have no n-grams and get the score of a
text about which nothing is known; if the labels hold a single value, every
text gets it; without labels every score is 1, so nothing is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from thermocline.llm.words import SPACED, find_words, map_texts, mix, text_bytes

# Buckets that n-grams are hashed into.
BITS = 15
# Texts scored below this count as bad.
THRESHOLD = 0.3
# Words looked back for repeats.
BACK = (1, 2, 3)


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct buckets of the n-grams of each text."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, SPACED)
    wide = data.astype(np.uint32)
    grams = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    shapes = rhythm = np.zeros(0, dtype=np.uint64)
    if len(words.hashes):
        first, last = data[words.starts], data[words.ends - 1]
        length = np.minimum(words.ends - words.starts, 20) // 4
        repeats = np.zeros(len(first), dtype=np.uint64)
        for back in BACK:
            repeats[back:] |= (words.hashes[back:] == words.hashes[:-back]).astype(np.uint64) << np.uint64(back)
        shapes = (
            KIND[first].astype(np.uint64) << np.uint64(8)
            | KIND[last].astype(np.uint64) << np.uint64(16)
            | length.astype(np.uint64) << np.uint64(24)
            | repeats << np.uint64(32)
        )
        # Which of three words in a row repeat one just before, whatever their form.
        before = np.concatenate([np.zeros(2, np.uint64), repeats])
        rhythm = before[2:] | before[1:-1] << np.uint64(4) | before[:-2] << np.uint64(8)
    pairs = shapes[:-1] * np.uint64(31) + shapes[1:]
    shapes = (mix(shapes + np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.uint32)
    rhythm = (mix(rhythm + np.uint64(3 << 40)) >> np.uint64(64 - BITS)).astype(np.uint32)
    pairs = (mix(pairs + np.uint64(2)) >> np.uint64(64 - BITS)).astype(np.uint32)
    seen = np.zeros(1 << BITS, dtype=bool)
    rows = []
    for i in range(len(texts)):
        a, b = bounds[i], bounds[i + 1]
        c, d = words.first[i], words.first[i + 1]
        seen[:] = False
        seen[grams[a : max(a, b - 2)]] = True
        seen[shapes[c:d]] = True
        seen[rhythm[min(c + 2, d) : d]] = True
        seen[pairs[c : max(c, d - 1)]] = True
        rows.append(np.flatnonzero(seen).astype(np.int32))
    return rows


# Kinds of a byte at a word's edge: lower case, upper case, digit, non-ASCII; other characters stand for themselves.
KIND = np.arange(256, dtype=np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 1, 2, 3, 4


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score_rows(self, rows: list[np.ndarray]) -> np.ndarray:
        margin = np.array([margin_of(self.weights, r) for r in rows]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -40, 40)))

    def score(self, docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if at least ``THRESHOLD``) to each text."""

        def compute(texts: pa.Array) -> list[pa.Array]:
            score = self.score_rows(indicators(texts))
            return [pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))]

        added = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
        return map_texts(docs, compute, added, text=text, keep=keep)


def margin_of(weights: np.ndarray, row: np.ndarray) -> float:
    return float(weights[row].sum() / np.sqrt(max(len(row), 1)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_texts: int = 2500
) -> QualityModel:
    """Learn from about ``max_texts`` texts of each label (1 good, 0 bad).

    ``labels`` gives the label of documents by ``key``. They are picked by a hash
    of the key, so that reruns pick the same, and before the texts are read, so
    that only the picked labels travel.
    """
    rows = labels.select(F.col(key), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        sure = -40.0 if 0 in counts else 40.0
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, sure)
    bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000))
    share = {k: min(1.0, max_texts / n) for k, n in counts.items()}
    limit = F.when(F.col("label") == 1, int(1e6 * share[1]) + 1).otherwise(int(1e6 * share[0]) + 1)
    picked = docs.select(key, text).join(F.broadcast(rows.where(bucket < limit)), key)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(indicators(texts), pa.list_(pa.int32()))]

    added = [StructField("grams", ArrayType(IntegerType()))]
    sample = map_texts(picked, compute, added, text=text, keep=["label"]).toArrow()
    grams = [np.asarray(v.values) for v in sample.column("grams")]
    y = sample.column("label").to_numpy() * 2.0 - 1
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, 40.0)
    order = np.random.default_rng(1).permutation(len(y))
    # Margins of texts that the classifier has not seen, in two folds, for the curve.
    margins = np.zeros(len(y))
    for fold in (0, 1):
        held = order[fold::2]
        seen = order[1 - fold :: 2]
        w, b = fit_support_vectors([grams[i] for i in seen], y[seen])
        margins[held] = [margin_of(w, grams[i]) + b for i in held]
    # Each label counts by its share of all labelled texts, not of the sample.
    weight = np.where(y > 0, 1 / share[1], 1 / share[0])
    slope, shift = fit_curve(margins, y, weight)
    w, b = fit_support_vectors(grams, y)
    return QualityModel(w, b, slope, shift)


def fit_support_vectors(grams: list[np.ndarray], y: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Log-count ratios and the linear classifier on them, as one weight per bucket."""
    size = 1 << BITS
    good = 1.0 + sum((np.bincount(g, minlength=size) for g, v in zip(grams, y) if v > 0), np.zeros(size))
    bad = 1.0 + sum((np.bincount(g, minlength=size) for g, v in zip(grams, y) if v < 0), np.zeros(size))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    rows = [ratio[g] / np.sqrt(max(len(g), 1)) for g in grams]
    norms = [float(r @ r) + 1.0 for r in rows]
    w, b, alpha = np.zeros(size), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(y)):
            slope = y[i] * (w[grams[i]] @ rows[i] + b) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            step = (new - alpha[i]) * y[i]
            if step:
                alpha[i] = new
                w[grams[i]] += step * rows[i]
                b += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return (w * ratio).astype(np.float32), b


def fit_curve(margin: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic curve through (margin, label) by Newton steps, with a weak pull to slope 0."""
    x = np.column_stack([margin, np.ones(len(margin))])
    target = (y > 0).astype(float)
    found = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -40, 40)))
        gradient = x.T @ (weight * (p - target)) + 1e-2 * found
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        step = np.linalg.solve(curve, gradient)
        found -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(found[0], 0.0)), float(found[1])
