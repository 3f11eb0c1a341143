"""Importance resampling of a corpus towards a target collection of texts.

Texts are described by their n-grams, dealt over a fixed number of buckets. A
bucket's gain says how much more frequent its n-grams are in the target than in the
corpus; a text's weight is the mean gain of its n-grams. Adding Gumbel noise, which
depends on the text's id alone, to the weights and taking the highest sums draws
texts without replacement, each with odds that grow with its weight.

Tasks look up n-grams in a table of their batch (:mod:`thermocline.llm.ngram_table`),
so the work of a frequent n-gram is done once. Between tasks only one number per bucket
is added up. Ranks are counted by score, so no task orders all texts.

Defined results: null and empty texts have no words and weight 0; without target texts
the weights only tell how common a text's n-grams are; equal scores go to the smaller
id; a null id counts as an empty one. Input columns named like an added one are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from thermocline.llm.ngram_table import find_ngrams
from thermocline.llm.words import by_size, map_texts, quoted
from thermocline.operators.ordered import number_rows
from thermocline.session import materialize

BUCKETS = 10_000
LONGEST = 2
# Gains and noise are whole numbers, thousandths of a natural logarithm.
UNIT = 1000
SHARE_PERCENT = 25
LEAST_WORDS = 20


def count_buckets(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in by_size(batch):
                found = find_ngrams(part.column(0), longest, buckets)
                np.add.at(total, found.bucket, found.count)
        here = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(total[here])], names=["bucket", "n"])

    counted = docs.select(F.col(quoted(text)).cast("string")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row["bucket"]] = row["n"]
    return out


@dataclass
class Importance:
    """Gain of every bucket, for n-grams of up to ``longest`` words."""

    gains: np.ndarray
    longest: int

    def weigh(self, docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) to each text."""
        shared = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = find_ngrams(texts, self.longest, len(shared.value))
            n_features = sum(np.diff(b) for b in found.spans)
            weight = found.per_text(shared.value[found.bucket]) // np.maximum(n_features, 1)
            return [pa.array(found.n_words), pa.array(n_features), pa.array(weight)]

        added = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
        return map_texts(docs, compute, added, text=text, keep=keep)


def fit_importance(
    docs: DataFrame, target: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS
) -> Importance:
    """Compare the n-grams of all ``docs`` with those of all ``target`` texts."""
    here, there = (count_buckets(d, text, longest, buckets) for d in (docs, target))
    all_here, all_there = float(here.sum() + buckets), float(there.sum() + buckets)
    ratio = ((there + 1.0) * all_here) / ((here + 1.0) * all_there)
    return Importance(np.array([math.floor(UNIT * math.log(r)) for r in ratio], dtype=np.int64), longest)


def draw(
    weighed: DataFrame,
    doc_id: str = "doc_id",
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Draw a share of the texts that have enough words.

    Adds ``score`` (weight and noise) and ``rank``, 1 for the highest score and null
    for texts that are not drawn. The same seed draws the same texts again.
    """
    kept = [c for c in weighed.columns if c.lower() not in ("score", "rank")]
    key = F.coalesce(F.col(quoted(doc_id)).cast("string"), F.lit(""))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(UNIT) * F.log(-F.log(even)))
    rows = materialize(
        weighed.select(
            F.struct(*[F.col(quoted(c)) for c in kept]).alias("row"),
            F.col(quoted(doc_id)).alias("id"),
            (F.col("n_words") >= least_words).alias("enough"),
            (F.col("weight") + noise).alias("score"),
        )
    )
    # Noise spreads the scores, so no score holds more than a small share of the texts.
    placed = number_rows(rows, ["enough"], [F.desc("score"), "id"], -F.col("score"), pos="place", total="n")
    drawn = F.col("enough") & (F.col("place") < F.floor(F.col("n") * share_percent / 100))
    return placed.select("row.*", "score", F.when(drawn, F.col("place") + 1).alias("rank"))
