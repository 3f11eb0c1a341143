"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive from Spark as Arrow string columns, whose values lie behind one
another in one UTF-8 buffer. Words are found and hashed on that buffer without
a Python object per word: a polynomial prefix sum over the bytes (modulo 2^64)
gives the hash of every word as a difference of two entries.

Two different words share a hash with probability about 2^-64, which is taken
as never.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Bytes hashed at a time: the tables of powers stay in the processor's cache.
PIECE = 1 << 16
# Bytes and number of texts worked on at a time; a longer text is taken alone.
GROUP_BYTES = 1 << 21
GROUP_ROWS = 2048

_BASE = 0x9E3779B97F4A7C15
_MOD = 1 << 64
_INVERSE = pow(_BASE, -1, _MOD)


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Alphabet:
    """Which bytes belong to words, and the number each stands for in a hash.

    Bytes from 0x80 up are parts of non-ASCII characters and belong to words.
    With ``fold`` the letters A-Z count as a-z.
    """

    def __init__(self, separators: bytes, fold: bool = True):
        letters = np.arange(256)
        if fold:
            letters[65:91] += 32
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        self.codes = mix(letters.astype(np.uint64) + np.uint64(0x1234567))
        self.codes[~self.inside] = 0


# Words between white space (space, tab, line feed, vertical tab, form feed, return).
SPACED = Alphabet(b" \t\n\x0b\x0c\r")
# Runs of ASCII letters and digits and non-ASCII characters.
ALPHANUMERIC = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of consecutive texts; ``first[i]:first[i+1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its values; null is empty."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i+1]]`` with their byte positions."""
    opening = np.zeros(len(data) + 1, dtype=bool)
    opening[bounds] = True
    starts, ends, low, high, scale = [], [], [], [], []
    carry, up, down, before = 0, 1, 1, False
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE]
        n = len(piece)
        inside = alphabet.inside[piece]
        previous = np.empty(n, dtype=bool)
        previous[0], previous[1:] = before, inside[:-1]
        breaks = opening[at : at + n]
        begin = np.flatnonzero(inside & (~previous | breaks))
        end = np.flatnonzero(previous & (~inside | breaks))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(alphabet.codes[piece] * _UP[:n], out=sums[1:])
        sums = sums * np.uint64(up) + np.uint64(carry)
        starts.append(begin + at)
        ends.append(end + at)
        low.append(sums[begin])
        high.append(sums[end])
        scale.append(_DOWN[begin] * np.uint64(down))
        carry = int(sums[n])
        up = up * int(_UP[n]) % _MOD
        down = down * int(_DOWN[n]) % _MOD
        before = bool(inside[-1])
    if before:
        ends.append(np.array([len(data)]))
        high.append(np.array([carry], dtype=np.uint64))
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    begin = np.concatenate(starts)
    hashes = mix((np.concatenate(high) - np.concatenate(low)) * np.concatenate(scale))
    return Words(hashes, begin, np.concatenate(ends), np.searchsorted(begin, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and their bounds.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    count = np.diff(words.first)
    total = len(words.hashes)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], made)
    stop = np.repeat(words.first[1:], made)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    out = np.zeros(first[-1], dtype=np.uint64)
    for k in range(size):
        step = np.where(at + k < stop, padded[np.minimum(at + k, total)], np.uint64(0))
        out = out * np.uint64(_BASE) + step
    return mix(out), first


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added: Sequence[StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from the text column, batch by batch.

    ``keep`` names the input columns to carry along (default: all). An input
    column whose name equals that of an added one is replaced. ``compute``
    gets at most ``GROUP_BYTES`` of text in ``GROUP_ROWS`` rows at a time, or one
    longer text.
    """
    taken = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(
        F.col(quoted(text)).cast("string").alias("__text"), *[F.col(quoted(c)) for c in kept if c != text]
    )
    order = ["__text" if c == text else c for c in kept]
    schema = StructType(
        [StructField(c, source.schema[o].dataType, True) for c, o in zip(kept, order, strict=True)] + list(added)
    )
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                new = compute(part.column(0))
                old = [part.column(o) for o in order]
                yield pa.RecordBatch.from_arrays([*old, *new], names=names)

    return source.mapInArrow(run, schema)


def by_size(batch: pa.RecordBatch, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose first column is text into slices of at most ``limit`` bytes."""
    _, bounds = text_bytes(batch.column(0))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        to = min(to, at + GROUP_ROWS)
        yield batch.slice(at, to - at)
        at = to


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
