"""Language identification with error-correcting output codes.

Every language gets a codeword, a row of bits. One binary classifier per bit
(logistic regression on hashed byte n-grams of the lower-cased text) predicts
that bit. Decoding adds up, for each language, the loss of all classifiers
against its codeword, each weighted by how reliable the classifier was in
training; the language with the least loss wins. A text whose two best
languages lie close together is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts
(``max_texts``); prediction is one pass over whole texts.

Defined results: a null text, or one without any letter, is ``und`` with score
0; so is every text when there was nothing to learn from. Rows with a null
label are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, StringType, StructField

from thermocline.llm.words import map_texts, text_bytes

UNKNOWN = "und"
# Buckets that n-grams are hashed into.
DIMENSIONS = 2048
# Bits of a codeword where all distinct splits of the languages would be more.
MAX_BITS = 63


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Normalised square-root counts of byte 1- to 3-grams, one row per text."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    codes = data.astype(np.uint32)
    pairs = codes[:-1] << np.uint32(8) | codes[1:] | np.uint32(1 << 24)
    triples = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:] | np.uint32(2 << 24)
    hashed = [((g * np.uint32(0x9E3779B1)) >> np.uint32(21)).astype(np.int64) for g in (codes, pairs, triples)]
    rows = np.zeros((len(bounds) - 1, DIMENSIONS), dtype=np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for k, grams in enumerate(hashed):
            if b - k > a:
                rows[i] += np.bincount(grams[a : b - k], minlength=DIMENSIONS)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language, far from all others in Hamming distance."""
    if languages <= 6:
        # Every split of the languages into two sides, once.
        splits = np.arange(1, 2 ** (languages - 1)) if languages > 1 else np.array([0])
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(languages)
    best, distance = None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (languages, MAX_BITS)) * 2.0 - 1
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        nearest = ((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * MAX_BITS).min()
        if nearest > distance:
            best, distance = code, nearest
    return best


@dataclass
class LanguageModel:
    """Codewords and classifiers; ``languages`` is empty if nothing was learned."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """Probability-like score of each language (columns) for each text."""
        margins = rows @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return near / near.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each text."""

        def compute(texts: pa.Array) -> list[pa.Array]:
            values = texts.to_pylist()
            known = np.array([bool(self.languages and v and any(map(str.isalpha, v))) for v in values], dtype=bool)
            names = np.full(len(values), UNKNOWN, dtype=object)
            score = np.zeros(len(values))
            close = np.zeros(len(values), dtype=bool)
            if known.any():
                near = self.decode(ngram_features(texts.filter(pa.array(known))))
                ranked = np.sort(near, axis=1)
                names[known] = np.array(self.languages, dtype=object)[near.argmax(axis=1)]
                score[known] = ranked[:, -1]
                if len(self.languages) > 1:
                    close[known] = ranked[:, -1] < AMBIGUOUS_RATIO * ranked[:, -2]
            return [pa.array(names, pa.string()), pa.array(score), pa.array(close)]

        added = [
            StructField("lang_pred", StringType()),
            StructField("score", DoubleType()),
            StructField("ambiguous", BooleanType()),
        ]
        return map_texts(docs, compute, added, text=text, keep=keep)


# The best language must be so many times as likely as the next.
AMBIGUOUS_RATIO = 2.0


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", max_texts: int = 3000) -> LanguageModel:
    """Learn the languages in ``label`` from about ``max_texts`` of its texts.

    Each language gives up to an equal share of the sample, picked by a hash of
    the text, so that reruns pick the same texts.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    languages = sorted(counts)
    share = max(20, max_texts // len(languages))
    chosen = F.lit(False)
    bucket = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    for language in languages:
        chosen |= (F.col("label") == language) & (bucket < int(1_000_000 * min(1.0, share / counts[language])) + 1)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(ngram_features(texts)), pa.list_(pa.float32()))]

    added = [StructField("features", ArrayType(FloatType()))]
    sample = map_texts(rows.where(chosen), compute, added, keep=["label"]).toArrow()
    x = sample.column("features").combine_chunks().values.to_numpy().reshape(-1, DIMENSIONS)
    place = {language: k for k, language in enumerate(languages)}
    y = np.array([place[v] for v in sample.column("label").to_pylist()])
    code = codewords(len(languages))
    weights, bias = fit_bits(x, code[y])
    # A classifier counts as much as it beats guessing.
    right = ((x @ weights + bias) * code[y] > 0).mean(axis=0)
    trust = np.maximum(2 * right - 1, 0.01)
    return LanguageModel(languages, code, weights, bias, trust / trust.mean())


def fit_bits(x: np.ndarray, bits: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression of every column of ``bits`` (+1 or -1), by accelerated gradient steps."""
    target = bits.astype(np.float32)
    w = np.zeros((x.shape[1] + 1, bits.shape[1]), dtype=np.float32)
    ahead = w.copy()
    ridge, rate = np.float32(1e-5), np.float32(2.0)
    for step in range(steps):
        margin = target * (x @ ahead[:-1] + ahead[-1])
        slope = -target / (1 + np.exp(np.clip(margin, -30, 30))) / len(x)
        gradient = np.vstack([x.T @ slope + ridge * ahead[:-1], slope.sum(axis=0, keepdims=True)])
        new = ahead - rate * gradient
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w[:-1], w[-1]
