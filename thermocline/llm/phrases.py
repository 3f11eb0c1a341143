"""Collocations: phrases whose words stand together more often than their parts explain.

Phrases of one to five words are counted exactly. A phrase can only be frequent if the
phrases it contains are, so the lengths up to ``FILTERED`` are first counted by 64-bit hash,
one after the other, and the frequent ones open a filter for all longer ones. The filter has
a fixed size; when it fills up it lets more phrases pass, and the exact counts still decide.

Tasks count what passes in a burst trie: a node for each first word, below it hash containers
of phrases, which burst into containers by the second word as they grow. When the trie is
full, its largest subtrees leave as sorted runs, and the shuffle adds up the runs of each
phrase. So memory is bounded and frequent words arrive as one row per run.

Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line ends, and into words
at blanks and tabs. Languages are counted apart. Defined results: null and empty texts have
no words; a null language counts as ``und``; repeated rows count each; without a frequent
phrase the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.ngram_table import hash_slices, intern_slices, join_words
from thermocline.llm.words import Alphabet, by_size, find_words, mix, quoted, text_bytes
from thermocline.session import materialize

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORDS = Alphabet(PIECE_ENDS + b" \t")
ENDS_PIECE = np.zeros(256, dtype=np.int64)
ENDS_PIECE[list(PIECE_ENDS)] = 1
UNKNOWN = "und"

LONGEST = 5
LEAST = 100
REPORTED = 2000
# Bits of the filter of frequent phrases, sent to every task (16 MB).
FILTER_BITS = 1 << 27
# Lengths that are first counted by hash.
FILTERED = 4
# Hashes that a task holds at most before it hands on their counts.
KEY_ROOM = 1 << 22
# Bytes of text whose phrases one task counts.
TASK_BYTES = 1 << 28
# Phrases that a task's trie holds at most, and a container before it bursts.
ROOM = 1 << 20
BURST = 1 << 12
COUNTS = "lang string, phrase string, n long"


def second(words: list[bytes]) -> bytes:
    """The second word of a phrase, empty for a single word."""
    return words[1] if len(words) > 1 else b""


class BurstTrie:
    """Counts of phrases below their first word and, where there are many, their second."""

    def __init__(self, room: int = ROOM, burst: int = BURST):
        self.room, self.burst = room, burst
        self.size = 0
        # First word: its container, or containers by second word once it has burst.
        self.first: dict[tuple[str, bytes], dict] = {}
        self.opened: set[tuple[str, bytes]] = set()

    def add(self, lang: str, phrase: bytes, n: int) -> None:
        words = phrase.split(b" ", 2)
        root = (lang, words[0])
        container = self.first.setdefault(root, {})
        if root in self.opened:
            container = container.setdefault(second(words), {})
        if phrase in container:
            container[phrase] += n
            return
        container[phrase] = n
        self.size += 1
        if len(container) > self.burst and root not in self.opened:
            deeper: dict[bytes, dict[bytes, int]] = {}
            for key, count in container.items():
                deeper.setdefault(second(key.split(b" ", 2)), {})[key] = count
            self.first[root] = deeper
            self.opened.add(root)

    def subtree(self, root: tuple[str, bytes]) -> dict[bytes, int]:
        """All phrases that begin with a word."""
        below = self.first[root]
        if root not in self.opened:
            return below
        return {phrase: n for container in below.values() for phrase, n in container.items()}

    def spill(self, down_to: int) -> Iterator[pa.RecordBatch]:
        """Give up the largest subtrees, each as a sorted run, until so many phrases are left."""
        sizes = {r: sum(map(len, b.values())) if r in self.opened else len(b) for r, b in self.first.items()}
        run: list[tuple[str, bytes, int]] = []
        for root in sorted(sizes, key=lambda r: (-sizes[r], r)):
            if self.size <= down_to:
                break
            run += [(root[0], phrase, n) for phrase, n in sorted(self.subtree(root).items())]
            self.size -= sizes[root]
            del self.first[root]
            self.opened.discard(root)
            if len(run) >= 1 << 16:
                yield as_counts(run)
                run = []
        if run:
            yield as_counts(run)


def as_counts(rows: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
    lang, phrase, n = zip(*rows, strict=True)
    columns = [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def hash_names(names: pa.Array) -> np.ndarray:
    """A hash of each short text as a whole."""
    data, bounds = text_bytes(names)
    return hash_slices(np.append(data, np.zeros(8, np.uint8)), bounds[:-1], np.diff(bounds))


class Pieces:
    """Words of a batch with columns text and lang, and the phrases they form within pieces."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, bounds = text_bytes(batch.column(0))
        self.words = find_words(self.raw, bounds, WORDS)
        named = batch.column(1).dictionary_encode()
        self.langs = named.dictionary.to_pylist()
        text = np.repeat(np.arange(batch.num_rows), np.diff(self.words.first))
        self.lang = named.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text]
        self.lang_hash = mix(hash_names(named.dictionary))[self.lang]
        # A piece and a text have a number of their own together.
        self.piece = np.cumsum(ENDS_PIECE[self.raw])[self.words.starts] + text

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of the phrase of ``size`` words, and of its language, from each place."""
        out = self.lang_hash[at]
        for k in range(size):
            out = mix(out + self.words.hashes[at + k])
        return out

    def open_places(self, passed: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the places of phrases all of whose parts, and they themselves, may be frequent."""
        at = np.arange(len(self.words.hashes))
        for size in range(1, longest + 1):
            if size <= FILTERED:
                bits = (self.keys(at, size) % np.uint64(FILTER_BITS)).astype(np.int64)
                at = at[passed[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0]
            yield size, at
            at = self.longer(at, size)

    def longer(self, at: np.ndarray, size: int) -> np.ndarray:
        """Places of phrases of one more word whose both parts of ``size`` words are among ``at``."""
        at = at[np.flatnonzero(at[1:] == at[:-1] + 1)]
        return at[self.piece[at] == self.piece[at + size]]


def count_keys(source: DataFrame, size: int, passed: np.ndarray) -> DataFrame:
    """Occurrences by hash of all phrases of ``size`` words whose parts pass the filter."""
    shared = source.sparkSession.sparkContext.broadcast(passed)

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[new], np.add.reduceat(n[order], new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in by_size(batch):
                pieces = Pieces(part)
                at = np.arange(len(pieces.words.hashes))
                if size > 1:
                    *_, (_, at) = pieces.open_places(shared.value, size - 1)
                    at = pieces.longer(at, size - 1)
                if len(at):
                    held.append((pieces.keys(at, size), np.ones(len(at), dtype=np.int64)))
                if sum(len(keys) for keys, _ in held) > KEY_ROOM:
                    held = [merged(held)]
                    if len(held[0][0]) > KEY_ROOM // 2:
                        yield as_keys(*held.pop())
        if held:
            yield as_keys(*merged(held))

    return source.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def as_keys(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def find_frequent(source: DataFrame, least: int, longest: int) -> np.ndarray:
    """The filter of all phrases that may occur ``least`` times, a bit for each hash."""
    passed = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    # Hashes are unsigned; the filter's size is a power of two, so their last bits are the place.
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    for size in range(1, min(FILTERED, longest) + 1):
        frequent = count_keys(source, size, passed).where(F.col("n") >= least)
        bit = F.expr("shiftleft(1L, cast(key & 31 as int))")
        opened = frequent.groupBy(F.shiftright(place, 5).alias("place")).agg(F.bit_or(bit).alias("bits"))
        found = opened.toArrow()  # at most one row for 32 bits of the filter
        if not found.num_rows:
            break
        words = passed.view("<u4").copy()
        words[found.column("place").to_numpy()] |= found.column("bits").to_numpy().astype(np.uint32)
        passed = words.view(np.uint8)
    return passed


def count_phrases(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times, per language.

    A row without a phrase holds a language's number of words.
    """
    named = F.coalesce(F.col(quoted(lang)).cast("string"), F.lit(UNKNOWN))
    source = docs.select(F.col(quoted(text)).cast("string").alias("text"), named.alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(find_frequent(source, least, longest))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def phrases_of(pieces: Pieces) -> Iterator[tuple[str, bytes, int]]:
        names = pieces.langs
        data, starts, ends = join_words(pieces.raw, pieces.words, WORDS)
        view = data.tobytes()
        for size, at in pieces.open_places(shared.value, longest):
            if not len(at):
                break
            number, owner = intern_slices(data, starts[at], ends[at + size - 1] - starts[at])
            kinds, n = np.unique(number * len(names) + pieces.lang[at], return_counts=True)
            owner = at[owner[kinds // len(names)]]
            places = (starts[owner].tolist(), ends[owner + size - 1].tolist())
            for k, a, b, m in zip((kinds % len(names)).tolist(), *places, n.tolist(), strict=True):
                yield names[k], view[a:b], m

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = BurstTrie()
        totals: dict[str, int] = {}
        for batch in batches:
            for part in by_size(batch):
                pieces = Pieces(part)
                for lang, phrase, n in phrases_of(pieces):
                    trie.add(lang, phrase, n)
                if trie.size > trie.room:
                    yield from trie.spill(trie.room // 2)
                for lang, n in zip(pieces.langs, np.bincount(pieces.lang, minlength=len(pieces.langs)).tolist(), strict=True):
                    totals[lang] = totals.get(lang, 0) + n
        yield from trie.spill(0)
        if totals:
            yield as_counts([(lang, None, n) for lang, n in totals.items()])

    # Every task meets most frequent phrases, so fewer and longer tasks hand on fewer rows.
    parts = source.coalesce(math.ceil(size / TASK_BYTES))
    counted = parts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counted.where(F.col("phrase").isNull() | (F.col("n") >= least)))


def part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    reported: int = REPORTED,
) -> DataFrame:
    """The strongest collocations of each language.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best: its score is the smallest ``1000 a n / (l r)`` of all cuts,
    ``n`` being the language's number of words. Phrases that only occur within a longer one
    are left out. Returns lang, rank, phrase, a, l, r, n and score.
    """
    found = count_phrases(docs, text, lang, longest, least)
    totals = found.where("phrase is null").select("lang", F.col("n").alias("total"))
    counts = found.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.size(words).alias("size"), F.col("n").alias("a"), words.alias("words"))
    phrases = phrases.where("size > 1")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        part(F.col("words"), 1, F.col("k")).alias("left"),
        part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    for side, n in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    cut = cut.join(F.broadcast(totals), "lang")
    # Products pass 64 bits, so they are worked out as decimals.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide["a"] * wide["total"]), wide["l"] * wide["r"])
    best = F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("best")
    scored = cut.groupBy("lang", "phrase", "a").agg(best)
    # Counts never grow with length, so a phrase one word longer tells as much as any longer one.
    shorter = F.explode(
        F.array(part(F.col("words"), 1, F.col("size") - 1), part(F.col("words"), 2, F.col("size") - 1))
    )
    within = phrases.where("size > 2").select("lang", shorter.alias("phrase"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
    free = free.select("lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of many parts first, so that no language is ordered as a whole.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = free.withColumn("place", F.row_number().over(parts)).where(F.col("place") <= reported)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = first.withColumn("rank", rank).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
