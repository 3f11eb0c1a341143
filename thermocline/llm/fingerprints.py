"""Document fingerprints (SimHash) and the search for near ones.

Every term of a text, a pair of adjacent words, votes with its weight on each
bit of the fingerprint: for the bit if its own hash has it, against it if not.
Texts that share most of their weighted terms agree in most bits; the share of
differing bits estimates the angle between their term vectors.

Fingerprints within a Hamming radius are found with block tables. The bits are
cut into more blocks than the radius. However the differing bits fall, some
choice of ``blocks - radius`` blocks is free of them, so there is one table per
choice, keyed by those blocks, and near fingerprints meet in one of them.

Defined results: null and empty texts, and texts without words, have the
fingerprint 0; equal texts have equal fingerprints; white space and the case of
A-Z do not matter.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from thermocline.llm.words import SPACED, find_words, map_texts, mix, shingles, text_bytes

BITS = 128
# For every byte value, +1 for each bit it has and -1 for each it lacks.
VOTES = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1).astype(np.float32)


def simhash(texts: pa.Array, term_words: int = 2) -> np.ndarray:
    """Fingerprints as rows of ``BITS / 8`` bytes."""
    data, bounds = text_bytes(texts)
    terms, first = shingles(find_words(data, bounds, SPACED), term_words)
    count = len(first) - 1
    out = np.zeros((count, BITS // 8), dtype=np.uint8)
    if not len(terms):
        return out
    # Repeats of a term in a text count with the logarithm of their number.
    doc = np.repeat(np.arange(count), np.diff(first))
    order = np.lexsort((terms, doc))
    terms, doc = terms[order], doc[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])))
    weight = 1 + np.log(np.diff(np.append(new, len(terms)))).astype(np.float32)
    terms, doc = terms[new], doc[new]
    first = np.searchsorted(doc, np.arange(count + 1))
    wide = np.column_stack([terms, mix(terms + np.uint64(1))]).view(np.uint8)
    for i in range(count):
        a, b = first[i], first[i + 1]
        if b > a:
            votes = np.zeros(BITS, dtype=np.float32)
            for k in range(BITS // 8):
                votes[8 * k : 8 * k + 8] = np.bincount(wide[a:b, k], weight[a:b], 256).astype(np.float32) @ VOTES
            out[i] = np.packbits(votes > 0)
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of each text as a hexadecimal string."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([row.tobytes().hex() for row in simhash(texts)], pa.string())]

    return map_texts(docs, compute, [StructField(name, StringType())], text=text, keep=keep)


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    parts = [
        F.bit_count(
            F.conv(F.substring(a, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 8), 16, 10).cast("long"))
        )
        for at in range(1, BITS // 4, 8)
    ]
    return sum(parts[1:], parts[0])


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the term vectors of two texts: 1 for equal ones, 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int | None = None, name: str = "fingerprint") -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    Copies share one fingerprint, so they are joined to the result through it
    rather than paired with each other. Returns ``low``, ``high`` (as strings,
    ``low`` first) and ``bits``. More ``blocks`` give longer keys and more tables.
    """
    blocks = blocks or radius + 2
    edges = [BITS // 4 * k // blocks for k in range(blocks + 1)]
    distinct = prints.select(F.col(name).alias("print")).where("print is not null").distinct()
    keys = []
    for table, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        parts = [F.substring("print", edges[k] + 1, edges[k + 1] - edges[k]) for k in chosen]
        keys.append(F.concat(F.lit(f"{table}:"), *parts))
    keyed = distinct.select("print", F.explode(F.array(*keys)).alias("key"))
    left, right = keyed.withColumnRenamed("print", "low"), keyed.withColumnRenamed("print", "high")
    bits = distance(F.col("low"), F.col("high"))
    near = left.join(right, "key").where((F.col("low") < F.col("high")) & (bits <= radius))
    return near.select("low", "high", bits.cast("int").alias("bits")).distinct()
