"""Distinct n-grams of a batch of texts in an open-addressed numpy table.

N-grams are runs of consecutive words, A-Z lower-cased and joined by one space.
Their 64-bit hashes (XXH64) choose the slots. An n-gram that finds its slot taken
by another one, which a comparison of the bytes tells, goes on to the next slot,
so two n-grams with one hash stay apart. Every occurrence remembers its slot:
whatever is worked out once per distinct n-gram is fetched for all its occurrences.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash

from thermocline.llm.words import ALPHANUMERIC, Alphabet, Words, find_words, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = 32
# The five constants of XXH64.
PRIMES = [
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
]
# Keys of so many bytes and more are hashed and compared one by one; they are few.
LONG = 32


class Ngrams(NamedTuple):
    """Occurrences (``slot`` of each, all lengths of a text in ``spans``) and the slots' n-grams."""

    slot: np.ndarray
    # Per length, the bounds of every text among the occurrences.
    spans: list[np.ndarray]
    bucket: np.ndarray
    count: np.ndarray
    n_words: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a whole number per slot over all occurrences in each text."""
        sums = np.concatenate([[0], np.cumsum(values[self.slot])])
        return sum(sums[b[1:]] - sums[b[:-1]] for b in self.spans)


def join_words(data: np.ndarray, words: Words, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words lower-cased with one space after each, and where each begins and ends."""
    size = words.ends - words.starts
    letters = LOWER[data[alphabet.inside[data]]]
    # Eight more spaces, so that whole numbers can be read from any byte.
    out = np.full(len(letters) + len(size) + 8, SPACE, dtype=np.uint8)
    out[np.arange(len(letters)) + np.repeat(np.arange(len(size)), size)] = letters
    starts = np.cumsum(size + 1) - size - 1
    return out, starts, starts + size


def numbers_at(data: np.ndarray, kind: str) -> np.ndarray:
    """A view of the number that begins at each byte."""
    width = np.dtype(kind).itemsize
    return np.ndarray(len(data) - width + 1, dtype=kind, buffer=data, strides=(1,))


def turned(h: np.ndarray, by: int) -> np.ndarray:
    return h << np.uint64(by) | h >> np.uint64(64 - by)


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 of ``data[start:start + size]`` for every slice; ``data`` has eight bytes to spare."""
    p1, p2, p3, p4, p5 = PRIMES
    eight, four = numbers_at(data, "<u8"), numbers_at(data, "<u4")
    out = sizes.astype(np.uint64) + p5
    at = starts.copy()
    for k in range(LONG // 8 - 1):
        here = np.flatnonzero(sizes >= 8 * (k + 1))
        h = out[here] ^ turned(eight[at[here]] * p2, 31) * p1
        out[here] = turned(h, 27) * p1 + p4
        at[here] += 8
    here = np.flatnonzero(sizes & 4)
    out[here] = turned(out[here] ^ four[at[here]].astype(np.uint64) * p1, 23) * p2 + p3
    at[here] += 4
    for k in range(3):
        here = np.flatnonzero(sizes % 4 > k)
        out[here] = turned(out[here] ^ data[at[here] + k].astype(np.uint64) * p5, 11) * p1
    out = (out ^ out >> np.uint64(33)) * p2
    out = (out ^ out >> np.uint64(29)) * p3
    out ^= out >> np.uint64(32)
    view = memoryview(data)
    for k in np.flatnonzero(sizes >= LONG):
        out[k] = xxhash.xxh64_intdigest(view[starts[k] : starts[k] + sizes[k]])
    return out


def crc_steps() -> np.ndarray:
    """What CRC-32 adds for each value of a byte."""
    out = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        out = np.where(out & 1, out >> 1 ^ np.uint32(0xEDB88320), out >> 1)
    return out


CRC_STEPS = crc_steps()


def crc_of_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice, one byte of all slices at a time."""
    order = np.argsort(-sizes, kind="stable")
    start, size = starts[order], sizes[order]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    first = int(np.searchsorted(-size, -LONG, "right"))
    for k in range(LONG - 1):
        here = slice(first, int(np.searchsorted(-size, -k, "left")))
        crc[here] = CRC_STEPS[(crc[here] ^ data[start[here] + k]) & 255] ^ crc[here] >> np.uint32(8)
    crc ^= np.uint32(0xFFFFFFFF)
    view = memoryview(data)
    for k in range(first):
        crc[k] = crc32(view[start[k] : start[k] + size[k]])
    out = np.empty(len(order), dtype=np.int64)
    out[order] = crc
    return out


def equal_slices(data: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``size`` bytes from ``one`` are those from ``other``, for every pair."""
    eight = numbers_at(data, "<u8")
    same = np.ones(len(one), dtype=bool)
    for k in range(0, LONG, 8):
        here = np.flatnonzero((sizes > k) & (sizes < LONG))
        unlike = eight[one[here] + k] ^ eight[other[here] + k]
        beyond = np.maximum(8 - (sizes[here] - k), 0).astype(np.uint64) * np.uint64(8)
        same[here] &= unlike << beyond == 0
    view = memoryview(data)
    for k in np.flatnonzero(sizes >= LONG):
        same[k] = view[one[k] : one[k] + sizes[k]] == view[other[k] : other[k] + sizes[k]]
    return same


def intern_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each slice, the same for equal ones, and one occurrence of each number."""
    keys = hash_slices(data, starts, sizes)
    mask = (1 << (2 * len(keys)).bit_length()) - 1
    owner = np.full(mask + 1, -1, dtype=np.int64)
    slot = (keys & np.uint64(mask)).astype(np.int64)
    rest = np.arange(len(keys))
    while len(rest):
        wanted = slot[rest]
        free = owner[wanted] < 0
        owner[wanted[free]] = rest[free]
        held = owner[wanted]
        same = (keys[held] == keys[rest]) & (sizes[held] == sizes[rest])
        alike = np.flatnonzero(same & (held != rest))
        same[alike] = equal_slices(data, starts[held[alike]], starts[rest[alike]], sizes[rest[alike]])
        rest = rest[~same]
        slot[rest] = slot[rest] + 1 & mask
    taken = np.flatnonzero(owner >= 0)
    number = np.empty(mask + 1, dtype=np.int64)
    number[taken] = np.arange(len(taken))
    return number[slot], owner[taken]


def find_ngrams(texts: pa.Array, longest: int, buckets: int) -> Ngrams:
    """All runs of 1 to ``longest`` words of each text; a bucket is the n-gram's CRC-32 modulo ``buckets``."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, ALPHANUMERIC)
    data, begin, end = join_words(data, words, ALPHANUMERIC)
    first, count = words.first, np.diff(words.first)
    starts, ends, spans, before = [], [], [], 0
    for k in range(longest):
        made = np.maximum(count - k, 0)
        bounds = np.concatenate([[0], np.cumsum(made)])
        at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], made)
        starts.append(begin[at])
        ends.append(end[at + k])
        spans.append(bounds + before)
        before += bounds[-1]
    start = np.concatenate(starts)
    size = np.concatenate(ends) - start
    slot, owner = intern_slices(data, start, size)
    bucket = crc_of_slices(data, start[owner], size[owner]) % buckets
    return Ngrams(slot, spans, bucket, np.bincount(slot, minlength=len(owner)), count)
